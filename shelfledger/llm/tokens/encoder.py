"""Batch text encoding with the ``tokenizers`` library."""

import json
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shelfledger.llm.batches import to_binary_array, as_objects, get_string_buffers
from shelfledger.llm.words import TokenCache, split_at_boundaries, pack_token_ids

# Preprocessing config shared by lowercasing BPE tokenizers with an end-of-word suffix. With this config, no token
# spans whitespace or the boundary between a letter and a following punctuation mark.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A plain word is a run of Latin-1 letters, which this preprocessing only lowercases and never splits.
_PLAIN_WORD_PATTERN = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
# In UTF-8, an accented Latin-1 letter is this lead byte followed by one continuation byte.
_ACCENTED_LEAD_BYTE = 0xC3
_ACCENTED_LETTERS = [
    chr(code_point) for code_point in range(0xC0, 0x100) if chr(code_point).isalpha()
]
# A byte-level vocabulary maps each byte of those letters to its Latin-1 character, except for these three.
_BYTE_LEVEL_CHAR_MAP = {"\x9f": "Ł", "\xa0": "ł", "\xad": "Ń"}
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 256, 32
_LETTER = 1
_LETTER_ENDING = 2
_PUNCTUATION = 3
_SPACE = 4


class TextEncoder:
    """Encoder that exactly matches the library's ``encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer is known to encode words independently, token ids are cached per distinct word.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = (
            _WordEncoder(self._tokenizer, config)
            if _treats_words_separately(config)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them."""
        if self._by_word:
            return self._by_word.encode(texts)
        data, offsets = get_string_buffers(
            pack_token_ids(_ids(self._tokenizer, as_objects(texts)))
        )
        return data.view(np.int32), offsets // 4


def _treats_words_separately(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        ):
            yield encoding.ids


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        self._tokenizer = tokenizer
        self._unprepared = Tokenizer(tokenizer.model)
        self._unprepared.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = config["model"]["end_of_word_suffix"]
        vocabulary = config["model"]["vocab"]
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

        special_token_chars = set(
            "".join(token["content"] for token in config["added_tokens"])
        )
        char_classes = dict.fromkeys(string.ascii_letters, _LETTER) | dict.fromkeys(
            string.whitespace, _SPACE
        )
        char_classes |= dict.fromkeys(
            set(string.punctuation) - special_token_chars, _PUNCTUATION
        )
        char_classes |= {
            chr(letter.encode()[1]): _LETTER_ENDING for letter in _ACCENTED_LETTERS
        }
        self._byte_classes = bytes(
            char_classes.get(chr(byte), 0) for byte in range(256)
        )
        self._cache = TokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_string_buffers(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(self._byte_classes), np.uint8
        )
        is_letter_end = byte_classes == _LETTER
        is_letter_end[1:] |= (byte_classes[1:] == _LETTER_ENDING) & (
            data[:-1] == _ACCENTED_LEAD_BYTE
        )
        split_mask = (byte_classes[1:] == _SPACE) | (
            byte_classes[1:] == _PUNCTUATION
        ) & is_letter_end[:-1]
        return self._cache.ids_of(split_at_boundaries(data, offsets, split_mask))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._encode_plain(as_objects(words.filter(is_plain)))
        other_ids = pack_token_ids(
            _ids(self._tokenizer, as_objects(words.filter(~is_plain)))
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _encode_plain(self, words: list[str]) -> pa.Array:
        """Encode plain words, preprocessing them in bulk to avoid most of the library's overhead."""
        texts = [
            _preprocess_plain_words(words[start : start + _WORDS_PER_TEXT])
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        ids = np.fromiter(chain.from_iterable(_ids(self._unprepared, texts)), np.int32)
        return to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )


def _preprocess_plain_words(plain_words: list[str]) -> str:
    text = " ".join(plain_words).lower().encode().decode("latin-1")
    for byte, replacement in _BYTE_LEVEL_CHAR_MAP.items():
        text = text.replace(byte, replacement)
    return text
