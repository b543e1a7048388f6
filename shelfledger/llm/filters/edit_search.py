"""Approximate matching of word sequences in texts within a small edit distance.

The embedding of Chakraborty, Goldenberg and Koucký (CGK, 2016) scans a sequence with a random walk: each step emits
the current word and advances based on a random bit derived from the word and the step. Two walks diverge after an
edit but soon resynchronize, so a small edit distance maps to a small Hamming distance. Sampling a few steps of the
walk gives a locality-sensitive hash (LSH), and hash functions are added until the target recall is reached.

The number of hash functions grows quickly with the number of edits, so very long items are hashed in sections. A
passage within a given edit ratio of the whole item is also within that ratio for at least one section. Candidates
are verified against the whole item.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfledger.llm.batches import expand_group_indices, lengths_to_offsets, run_bounds
from shelfledger.llm.words import HASH_MULTIPLIER, ngram_hashes

_SAMPLED_STEPS = 4
_WIDTH_GROWTH = 1.25
_SECTION_WORDS = 128
_STRIP_WORDS = 4096
_NUM_TRIALS = 500
_MAX_WALKS = 2000
_WINDOWS_PER_BATCH = 8192
_TABLE_SLOTS_PER_PAIR = 64


@dataclass(frozen=True)
class EditTolerance:
    """A passage matches an item if their word edit distance is at most ``edit_share`` times the item's length.

    ``recall`` is the probability of finding a passage at the maximum distance. Exact matches are always found.
    """

    edit_share: float = 0.15
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "the share of edits must lie in [0, 0.5) and the recall in (0, 1)"
            )

    def edits(self, length: int) -> int:
        """Return the maximum number of edits allowed for an item of ``length`` words."""
        return int(self.edit_share * length + 1e-9)


class Match(NamedTuple):
    """A text index, an item index, and the minimum edit distance between the item and a passage of the text."""

    text: int
    item: int
    distance: int


class _Walk(NamedTuple):
    """One LSH function, defined by a random multiplier per step and the set of sampled steps."""

    coins: np.ndarray
    sampled: frozenset[int]

    @classmethod
    def drawn(cls, width: int, rng: np.random.Generator) -> "_Walk":
        sampled_steps = frozenset(rng.integers(2 * width, size=_SAMPLED_STEPS).tolist())
        return cls(_random_words(rng, max(sampled_steps) + 1) | 1, sampled_steps)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the hash key of each row. The walk's position is clamped to the last word."""
        num_windows, width = windows.shape
        words = windows.ravel()
        positions = np.arange(num_windows) * width
        last_positions = positions + width - 1
        keys = np.zeros(num_windows, np.uint64)
        for step, multiplier in enumerate(self.coins):
            current = words.take(positions)
            if step in self.sampled:
                keys = (keys + current) * HASH_MULTIPLIER
            positions = np.minimum(
                positions + (current * multiplier >> 63).view(np.int64), last_positions
            )
        return keys


class _HashTables:
    """LSH tables for the items, or item sections, that share a window width."""

    def __init__(
        self, width: int, items: dict[int, np.ndarray], tolerance: EditTolerance
    ) -> None:
        self.width = width
        max_length = max(map(len, items.values()))
        self.edits = tolerance.edits(max_length)
        item_ids = np.array(list(items))
        windows = np.array([words[:width] for words in items.values()])
        self._tables = []
        for walk in _calibrate_walks(width, max_length, tolerance):
            keys = walk.keys(windows)
            order = np.argsort(keys)
            self._tables.append((walk, keys[order], item_ids[order].astype(np.int32)))

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, item) pairs that collide in at least one table, sorted by row."""
        pairs = []
        for walk, keys, item_ids in self._tables:
            rows, entries = _find_matching_indices(walk.keys(windows), keys)
            pairs.append(rows << 32 | item_ids[entries])
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


class ItemIndex:
    """Search index over items given as arrays of word hashes. Empty items never match."""

    def __init__(self, items: Sequence[np.ndarray], tolerance: EditTolerance) -> None:
        self._items, self._tolerance = items, tolerance
        self._lengths = np.array([len(words) for words in items], np.int64)
        self._owners, self._section_starts, section_ends = _split_into_sections(
            self._lengths
        )
        by_width = defaultdict(dict)
        for section_id, (item_id, start, end) in enumerate(
            zip(self._owners, self._section_starts, section_ends)
        ):
            by_width[_window_width(end - start)][section_id] = items[item_id][start:end]
        self._widths = [
            _HashTables(width, sections, tolerance)
            for width, sections in by_width.items()
        ]
        bits = (_TABLE_SLOTS_PER_PAIR * int(self._lengths.sum()) + 1).bit_length()
        self._pair_shift = 64 - bits
        self._has_pair = np.zeros(1 << bits, bool)
        for words in items:
            self._has_pair[ngram_hashes(words, 2) >> self._pair_shift] = True

    def search(self, words: np.ndarray, offsets: np.ndarray) -> list[Match]:
        """Find matches in concatenated texts, verifying each by its exact edit distance."""
        # Pad the texts so that a full window still fits when a passage is truncated at a text boundary.
        padding = max((tables.edits for tables in self._widths), default=0)
        padded = np.insert(words, np.repeat(offsets, padding), 1)
        text_starts = offsets[:-1] + padding * np.arange(1, len(offsets))
        cum_bigram_hits = lengths_to_offsets(
            self._has_pair.take(
                (ngram_hashes(padded, 2) >> self._pair_shift).view(np.int64)
            )
        )
        min_distances: dict[tuple[int, int], int] = {}
        for tables in self._widths:
            for starts, section_ids in self._candidates(
                tables, padded, cum_bigram_hits
            ):
                text_ids = np.maximum(
                    np.searchsorted(text_starts, starts + tables.width // 2, "right")
                    - 1,
                    0,
                )
                item_starts = (
                    starts - text_starts[text_ids] - self._section_starts[section_ids]
                )
                for text_id, item_id, first, last in self._regions(
                    text_ids, self._owners[section_ids], item_starts
                ):
                    item_words = self._items[item_id]
                    text_words = words[offsets[text_id] : offsets[text_id + 1]]
                    max_edits = self._tolerance.edits(len(item_words))
                    region = text_words[
                        max(first - len(item_words), 0) : last
                        + 2 * len(item_words)
                        + max_edits
                    ]
                    if (
                        len(region) < len(item_words) - max_edits
                        or min_distances.get((text_id, item_id)) == 0
                    ):
                        continue
                    distance = substring_edit_distance(
                        item_words.tolist(), region.tolist()
                    )
                    if distance <= min_distances.get((text_id, item_id), max_edits):
                        min_distances[text_id, item_id] = distance
        return [Match(*pair, distance) for pair, distance in min_distances.items()]

    @staticmethod
    def _candidates(
        tables: _HashTables, words: np.ndarray, cum_bigram_hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of window start offsets and the sections that those windows collide with.

        An edit changes at most two bigrams, so windows with more than two unindexed bigrams per allowed edit
        are pruned before embedding. Duplicate windows in a batch are embedded only once.
        """
        num_bigrams = tables.width - 1
        num_windows = max(len(words) - num_bigrams, 0)
        candidate_starts = np.flatnonzero(
            cum_bigram_hits[num_bigrams : num_bigrams + num_windows]
            - cum_bigram_hits[:num_windows]
            >= num_bigrams - 2 * tables.edits
        )
        for batch_start in range(0, len(candidate_starts), _WINDOWS_PER_BATCH):
            starts = candidate_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            windows = sliding_window_view(words, tables.width)[starts]
            digests = windows @ HASH_MULTIPLIER ** np.arange(
                tables.width, dtype=np.uint64
            )
            _, unique_indices, inverse_indices = np.unique(
                digests, return_index=True, return_inverse=True
            )
            rows, section_ids = tables.collisions(windows[unique_indices])
            window_indices, entries = _find_matching_indices(inverse_indices, rows)
            yield starts[window_indices], section_ids[entries]

    def _regions(
        self, text_ids: np.ndarray, item_ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Cluster nearby candidates and return (text, item, first start, last start) for each cluster."""
        order = np.lexsort((starts, item_ids, text_ids))
        text_ids = text_ids[order]
        item_ids = item_ids[order]
        starts = starts[order]
        is_boundary = (
            (np.diff(text_ids) != 0)
            | (np.diff(item_ids) != 0)
            | (np.diff(starts) > 3 * self._lengths[item_ids[1:]])
        )
        bounds = run_bounds(lengths_to_offsets(is_boundary)[: len(text_ids)])
        first, last = bounds[:-1], bounds[1:] - 1
        return zip(
            text_ids[first].tolist(),
            item_ids[first].tolist(),
            starts[first].tolist(),
            starts[last].tolist(),
        )


def substring_edit_distance(
    item: Sequence, text: Sequence, strip_words: int = _STRIP_WORDS
) -> int:
    """Return the minimum edit distance between ``item`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (1999). The item is processed in strips of ``strip_words`` words to bound
    memory use; the strip size does not affect the result.
    """
    deltas = [0] * len(text)
    for start in range(0, len(item), strip_words):
        deltas = list(
            _propagate_strip_deltas(item[start : start + strip_words], text, deltas)
        )
    return min(accumulate(deltas, initial=len(item)))


def _propagate_strip_deltas(
    strip: Sequence, text: Sequence, prev_deltas: list[int]
) -> Iterator[int]:
    """Yield the horizontal distance delta at each word of the text, given the previous strip's deltas."""
    match_masks = defaultdict(int)
    for position, word in enumerate(strip):
        match_masks[word] |= 1 << position
    high_bit = 1 << (len(strip) - 1)
    full_mask = 2 * high_bit - 1
    vert_pos, vert_neg = full_mask, 0
    for word, delta_in in zip(text, prev_deltas):
        matches = match_masks.get(word, 0) | (delta_in < 0)
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        yield bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos = horiz_pos << 1 | (delta_in > 0)
        horiz_neg = horiz_neg << 1 | (delta_in < 0)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask


def _split_into_sections(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into as few near-equal sections as possible and return each section's item, start and end."""
    counts = -(-lengths // _SECTION_WORDS)
    item_ids, positions = expand_group_indices(counts)
    return (
        item_ids,
        lengths[item_ids] * positions // counts[item_ids],
        lengths[item_ids] * (positions + 1) // counts[item_ids],
    )


def _window_width(length: int) -> int:
    """Round an item's length down by at most 20% so that items fall into a few width buckets."""
    width = 0
    while (next_width := max(width + 1, int(width * _WIDTH_GROWTH))) <= length:
        width = next_width
    return width


def _calibrate_walks(width: int, length: int, tolerance: EditTolerance) -> list[_Walk]:
    """Sample hash functions until they reach the target recall on random items with the maximum allowed edits."""
    rng = np.random.default_rng(width)
    items = _random_words(rng, (_NUM_TRIALS, length))
    passages = _apply_random_edits(items, tolerance.edits(length), rng)[:, :width]
    unmatched = np.stack([items[:, :width], passages])
    walks = []
    while unmatched.shape[1] > _NUM_TRIALS * (1 - tolerance.recall):
        if len(walks) == _MAX_WALKS:
            raise ValueError(
                f"items of {length} words cannot be found with {tolerance}"
            )
        walks.append(_Walk.drawn(width, rng))
        item_keys, passage_keys = (
            walks[-1].keys(unmatched.reshape(-1, width)).reshape(2, -1)
        )
        unmatched = unmatched[:, item_keys != passage_keys]
    return walks


def _apply_random_edits(
    rows: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, substitutions and deletions, truncating or padding rows to their original length."""
    positions = np.arange(rows.shape[1])
    for _ in range(num_edits):
        edit_positions = rng.integers(len(positions), size=(len(rows), 1))
        shift = rng.integers(-1, 2, (len(rows), 1))
        source_indices = positions + shift * (positions >= edit_positions)
        source_indices[(positions == edit_positions) & (shift <= 0)] = len(positions)
        rows = np.take_along_axis(
            np.hstack([rows, _random_words(rng, (len(rows), 1))]),
            source_indices,
            axis=1,
        )
    return rows


def _random_words(rng: np.random.Generator, shape: int | tuple[int, int]) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64)


def _find_matching_indices(
    query_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs at which ``query_keys`` and ``sorted_keys`` hold equal values."""
    first = np.searchsorted(sorted_keys, query_keys)
    rows, offsets = expand_group_indices(
        np.searchsorted(sorted_keys, query_keys, "right") - first
    )
    return rows, first[rows] + offsets
