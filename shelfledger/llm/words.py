"""Dictionary-encoded words for batches of texts, so Python processes each distinct word only once."""

from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfledger.llm.batches import (
    to_binary_array,
    as_objects,
    get_string_buffers,
    expand_group_indices,
    lengths_to_offsets,
)

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced entry by entry, dropping words that become empty."""
        empty_positions = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        )
        offsets = self.offsets - np.searchsorted(empty_positions, self.offsets)
        return replace(
            self,
            vocabulary=vocabulary,
            codes=np.delete(self.codes, empty_positions),
            offsets=offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word in every text."""
        entries = as_objects(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
    )
    return words.respelled(words.vocabulary)


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> Words:
    """Losslessly split concatenated texts between bytes ``i`` and ``i + 1`` wherever ``split_mask[i]`` is true."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, including those that span text boundaries."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + num_ngrams]
        hashes *= HASH_MULTIPLIER
    return hashes


def ngrams_within_texts(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and position in the text of every ``width``-word n-gram within a single text."""
    text_indices, starts = expand_group_indices(
        np.maximum(np.diff(offsets) - width + 1, 0)
    )
    return (
        ngram_hashes(word_hashes, width)[offsets[text_indices] + starts],
        text_indices,
        starts,
    )


class TokenCache:
    """Tokenizes texts word by word, caching up to about ``max_bytes`` of words and their token ids.

    ``tokenize_fn`` takes the uncached words and returns their ids in the ``pack_token_ids`` format.
    """

    def __init__(
        self, tokenize_fn: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ) -> None:
        self._tokenize = tokenize_fn
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        vocab_indices = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        data, byte_offsets = get_string_buffers(
            self._ids.take(cache_indices).take(words.codes)
        )
        return data.view(np.int32), byte_offsets[words.offsets] // 4


def pack_token_ids(id_lists: Iterable[Sequence[int]]) -> pa.Array:
    """Pack each list of token ids into a binary value of 32-bit integers."""
    ids, offsets = array("i"), [0]
    for id_list in id_lists:
        ids.extend(id_list)
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, np.int32), np.array(offsets))
