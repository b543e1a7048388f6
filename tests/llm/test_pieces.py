"""Tests for SentencePiece encoding with byte offsets, using the sentencepiece library as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shelfledger.llm.batches import create_broadcast_df
from shelfledger.llm.jobs import PIECE_MODEL, resolve_tokenizer_path
from shelfledger.llm.tokens.pieces import PieceEncoder, decode_pieces, encode_pieces
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_corpus, prose

_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_TEXTS[1:], *"ae \n▁́　​¨㍿ｶﾞ", "  "]
) | st.text(max_size=3)
# Appending these bytes to a serialized model enables removal of extra whitespace.
_REMOVE_EXTRA_SPACES = bytes.fromhex("1a02 2001")


def build_model_with_normalizer(rule: str | None, proto_suffix: bytes = b"") -> bytes:
    """Return the serialized model, optionally replacing its character map with a built-in SentencePiece rule."""
    normalizer = (
        SentencePieceNormalizer(
            rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True
        )
        if rule
        else None
    )
    return (
        resolve_tokenizer_path(PIECE_MODEL).read_bytes()
        + (normalizer.serialized_model_proto() if rule else b"")
        + proto_suffix
    )


@pytest.mark.parametrize(
    "tail", [b"", _REMOVE_EXTRA_SPACES], ids=["spaces kept", "spaces removed"]
)
@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_match_sentencepiece_for_each_normalizer(rule, tail):
    model = build_model_with_normalizer(rule, tail)
    encoder = PieceEncoder(model)
    processor = SentencePieceProcessor(model_proto=model)

    @settings(deadline=None)
    @given(st.lists(st.lists(_FRAGMENTS).map("".join), min_size=1))
    def check_encoding(texts):
        ids, starts, ends = (
            column.to_pylist() for column in encoder.encode(pa.array(texts))
        )
        assert ids == processor.encode(texts, num_threads=1)
        for text, piece_starts, piece_ends in zip(texts, starts, ends):
            offsets = [0, *piece_starts[:1], *piece_ends, len(text.encode())]
            assert piece_starts[1:] == piece_ends[:-1] and offsets == sorted(offsets)

    check_encoding()


def test_piece_offsets_map_to_original_bytes():
    text = "  Ｈｅｌｌｏ   ﬁne café "
    model = build_model_with_normalizer("nmt_nfkc", _REMOVE_EXTRA_SPACES)
    ids, starts, ends = (
        column[0].as_py() for column in PieceEncoder(model).encode(pa.array([text]))
    )
    assert SentencePieceProcessor(model_proto=model).id_to_piece(ids) == [
        "▁Hello",
        "▁fine",
        "▁café",
    ]
    assert [text.encode()[start:end].decode() for start, end in zip(starts, ends)] == [
        "Ｈｅｌｌｏ",
        "   ﬁne",
        " café",
    ]


def test_corpus_encoding_and_decoding_match_sentencepiece(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(prose(100_000, 0)), "𝔘 is rare"]
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=str(model_path))
    encoded_df = encode_pieces(make_corpus(spark, texts), model_path)
    for text, row, decoded in zip(
        texts,
        collect_sorted_by_id(encoded_df),
        collect_sorted_by_id(decode_pieces(encoded_df, model_path)),
        strict=True,
    ):
        source = (text or "").encode()
        assert row.ids == processor.encode(source)
        assert (
            "".join(
                source[start:end].decode() for start, end in zip(row.starts, row.ends)
            )
            == source.decode()
        )
        assert decoded.text == (processor.decode(row.ids) or "")


def test_decode_handles_empty_input_and_null_token_ids(spark):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    assert (
        decode_pieces(
            encode_pieces(make_corpus(spark, []), model_path), model_path
        ).collect()
        == []
    )
    null_ids_df = create_broadcast_df(spark, [(1, None)], "doc_id long, ids array<int>")
    assert decode_pieces(null_ids_df, model_path).collect() == [(1, [], "")]
