"""Word n-gram sets, MinHash LSH banding and exact set intersection sizes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfledger.llm.batches import lengths_to_offsets, run_bounds
from shelfledger.llm.words import HASH_MULTIPLIER, ngrams_within_texts, split_words

_GRAMS_IN_CPU_CACHE = 1 << 16
# N-grams that occur in more sets than this are cheaper to count by matrix multiplication than pair by pair.
_RARE_GRAM_THRESHOLD = 16
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: two sets are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at ``threshold`` with at most ``max_hashes`` hashes."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            band_match_prob = threshold**rows
            if (1 - band_match_prob) ** (max_hashes // rows) <= 1 - recall:
                return cls(
                    (
                        1
                        if band_match_prob == 1
                        else math.ceil(
                            math.log1p(-recall) / math.log1p(-band_match_prob)
                        )
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that a pair with the given similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per set and band. All sets must be non-empty."""
        multipliers = (
            np.random.RandomState(0).randint(
                0, 1 << 32, self.bands * self.rows, np.uint32
            )
            | 1
        )
        offsets = lengths_to_offsets([len(ngrams) for ngrams in ngram_sets])
        hashes = (np.concatenate(ngram_sets) >> 32).astype(np.uint32) | 1
        signatures = np.empty((len(multipliers), len(ngram_sets)), np.uint32)
        for start, end in pairwise(run_bounds(offsets[:-1] // _GRAMS_IN_CPU_CACHE)):
            chunk = hashes[offsets[start] : offsets[end]]
            chunk_offsets = offsets[start:end] - offsets[start]
            for row, multiplier in enumerate(multipliers):
                signatures[row, start:end] = np.minimum.reduceat(
                    chunk * multiplier, chunk_offsets
                )
        band_keys = np.arange(self.bands, dtype=np.uint64)[:, None] * HASH_MULTIPLIER
        for row in signatures.reshape(self.rows, self.bands, -1):
            band_keys = (band_keys + row) * HASH_MULTIPLIER
        return band_keys.T.view(np.int64)


def compute_ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct lowercased word n-grams as sorted hashes. Short texts are padded to one n-gram."""
    words = split_words(texts)
    words = words.respelled(pc.utf8_lower(words.vocabulary))
    lengths = np.diff(words.offsets)
    pad_lengths = np.maximum(width - lengths, 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 1
    )
    ngrams, text_indices, _ = ngrams_within_texts(
        padded_hashes, lengths_to_offsets(lengths + pad_lengths), width
    )
    sorted_ngrams = (
        np.sort(ngrams[start:end]) for start, end in pairwise(run_bounds(text_indices))
    )
    return [text_ngrams[run_bounds(text_ngrams)[:-1]] for text_ngrams in sorted_ngrams]


def pairwise_intersection_sizes(ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]``, for ``i < j``, is the intersection size of sets ``i`` and ``j``."""
    num_sets = len(ngram_sets)
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams, kind="stable")
    set_indices = np.repeat(
        np.arange(num_sets), [len(ngram_set) for ngram_set in ngram_sets]
    )[order]
    ngrams = ngrams[order]
    doc_freqs = np.diff(run_bounds(ngrams))
    is_common = np.repeat(doc_freqs > _RARE_GRAM_THRESHOLD, doc_freqs)

    intersection_sizes = np.zeros((num_sets, num_sets), np.int32)
    positions, offset = np.flatnonzero(~is_common), 0
    while len(positions):
        offset += 1
        positions = positions[positions + offset < len(ngrams)]
        positions = positions[ngrams[positions] == ngrams[positions + offset]]
        np.add.at(
            intersection_sizes.ravel(),
            set_indices[positions] * num_sets + set_indices[positions + offset],
            np.int32(1),
        )

    common_freqs = doc_freqs[doc_freqs > _RARE_GRAM_THRESHOLD]
    rows = set_indices[is_common]
    columns = np.repeat(np.arange(len(common_freqs)), common_freqs)
    for start, end in pairwise(run_bounds(columns // _COLUMNS_PER_PRODUCT)):
        incidence_matrix = np.zeros(
            (num_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence_matrix[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int32)
    return intersection_sizes
