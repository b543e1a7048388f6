"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Texts are normalised with the model's compiled character map while tracking each byte's source offset.
The ``sentencepiece`` library segments each distinct normalised word once, and the piece boundaries are
mapped back to source offsets. The token ids match those from the library's own ``encode``.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from shelfledger.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    as_objects,
    map_batches,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from shelfledger.llm.corpus import select_texts
from shelfledger.llm.tokens.normalizer import SPACE_MARK, CharacterMap, Normalizer
from shelfledger.llm.words import TokenCache, split_at_boundaries, pack_token_ids

# Protobuf field numbers in a SentencePiece model file.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_WHITESPACE_AS_SUFFIX = 24
_USER_DEFINED_SYMBOLS = 31
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
# Appending this to a serialized model clears the three normaliser fields above.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")
_SLICE_BYTES = 2 << 20


class PieceEncoder:
    """Encoder for SentencePiece models that use byte fallback and treat whitespace as a word prefix."""

    def __init__(self, model: bytes) -> None:
        fields = _fields(model)
        trainer_spec, normalizer_spec = (
            dict(_fields(_concat_field_values(fields, field_number)))
            for field_number in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        if not trainer_spec.get(_BYTE_FALLBACK) or trainer_spec.get(
            _WHITESPACE_AS_SUFFIX
        ):
            raise ValueError(
                "the model must have byte fallback, and mark spaces at the start of words"
            )
        if _USER_DEFINED_SYMBOLS in trainer_spec and normalizer_spec.get(
            _CHARACTER_MAP
        ):
            raise ValueError(
                "user-defined symbols cannot be exempted from the character map"
            )
        self._normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            add_dummy_prefix=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(
                normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, True)
            ),
        )
        self._segmenter = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        ids = list(range(self._segmenter.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ").encode()
            for piece in self._segmenter.id_to_piece(ids)
        ]
        self._piece_bytes = np.where(
            self._segmenter.is_byte(ids), 1, list(map(len, pieces))
        )
        self._pieces_stay_in_words = not any(
            b" " in piece.lstrip(b" ") for piece in pieces
        )
        self._cache = TokenCache(self._segment)

    def encode(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray, pa.ListArray]:
        """Return each text's token ids with their start and end UTF-8 byte offsets."""
        normalized_texts, source_offsets = zip(
            *map(self._normalizer.normalize, as_objects(texts.cast(pa.large_binary())))
        )
        data = np.concatenate(normalized_texts)
        source_offsets = np.concatenate(source_offsets)
        is_space = data == ord(" ")
        split_mask = is_space[1:] & ~is_space[:-1] & self._pieces_stay_in_words
        ids, offsets = self._cache.ids_of(
            split_at_boundaries(
                data, lengths_to_offsets(list(map(len, normalized_texts))), split_mask
            )
        )
        lengths = self._piece_bytes[ids]
        # Skip the extra end offset that each preceding text adds to source_offsets.
        ends = lengths.cumsum() + np.repeat(np.arange(len(texts)), np.diff(offsets))
        return (
            to_list_array(ids, offsets),
            to_list_array(source_offsets[ends - lengths], offsets),
            to_list_array(source_offsets[ends], offsets),
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        return pack_token_ids(
            self._segmenter.encode(
                as_objects(words.cast(pa.large_string())), num_threads=1
            )
        )


def encode_pieces(
    docs_df: DataFrame, model_path: str | Path, decode: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, piece ``ids``, and UTF-8 byte offsets ``starts`` and ``ends``.

    No BOS or EOS token is added, so an empty text has no ids. The dummy prefix has an empty span. When several
    pieces share a source character, the last one gets its whole span. Rows are not deduplicated. With ``decode``,
    the same task also adds the ``text`` column that ``decode_pieces`` would return.
    """
    encode_fn = partial(
        _encode_batches, model=_broadcast_model(docs_df, model_path), decode=decode
    )
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return map_batches(
        select_texts(docs_df), encode_fn, f"{schema}, text string" if decode else schema
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row with SentencePiece, returning ``doc_id``, ``ids`` and ``text``. Null ``ids`` are treated as empty."""
    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    decode_fn = partial(_decode_batches, model=_broadcast_model(encoded_df, model_path))
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return map_batches(ids_df, decode_fn, "doc_id long, ids array<int>, text string")


def _broadcast_model(df: DataFrame, model_path: str | Path) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _encode_batches(
    batches: Batches, model: Broadcast, decode: bool
) -> Iterator[Columns]:
    encoder = None
    decoder = SentencePieceProcessor(model_proto=model.value)
    for batch in rebatch_by_bytes(batches, size=_SLICE_BYTES):
        encoder = encoder or PieceEncoder(model.value)
        ids, starts, ends = encoder.encode(batch["text"])
        columns = [batch["doc_id"], ids, starts, ends]
        yield [*columns, _decode_id_lists(decoder, ids)] if decode else columns


def _decode_batches(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    decoder = SentencePieceProcessor(model_proto=model.value)
    for batch in batches:
        yield batch["doc_id"], batch["ids"], _decode_id_lists(decoder, batch["ids"])


def _decode_id_lists(
    decoder: SentencePieceProcessor, id_lists: pa.ListArray
) -> list[str]:
    return [
        decoder.decode(ids.tolist()) if len(ids) else "" for ids in as_objects(id_lists)
    ]


def _fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into ``(field_number, value)`` pairs."""
    fields, offset = [], 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else (8 if wire_type == 1 else 4, offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        fields.append((field_number, value))
    return fields


def _concat_field_values(
    fields: list[tuple[int, int | bytes]], field_number: int
) -> bytes:
    return b"".join(value for number, value in fields if number == field_number)


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
