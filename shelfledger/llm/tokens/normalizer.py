"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The symbol that represents a space within pieces. It is treated as a space in input text.
SPACE_MARK = "▁"

_SPACE = ord(" ")
# Bit fields of a unit in the compiled character map's double-array trie.
_LABEL_MASK = 0x800000FF
_HAS_LEAF_BIT = 0x100
_LONG_OFFSET_BIT = 0x200
_VALUE_MASK = 0x7FFFFFFF


class CharacterMap:
    """A model's compiled replacement rules, stored as the trie size, the trie, and null-terminated replacements."""

    def __init__(self, compiled_map: bytes) -> None:
        trie_size = int.from_bytes(compiled_map[:4], "little")
        self._units = np.frombuffer(compiled_map[4 : 4 + trie_size], "<u4").astype(
            np.int64
        )
        self._offsets = self._units >> 10 << ((self._units & _LONG_OFFSET_BIT) >> 6)
        self._replacements = compiled_map[4 + trie_size :]

    def matches(self, source: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(start, end, replacement)`` for each non-overlapping, leftmost-longest rule match."""
        if not len(self._units):
            return
        ends, replacement_offsets = self._longest_prefixes(source)
        last_end = 0
        for start in np.flatnonzero(ends).tolist():
            if start >= last_end:
                last_end = int(ends[start])
                offset = replacement_offsets[start]
                yield start, last_end, self._replacements[
                    offset : self._replacements.index(0, offset)
                ]

    def _longest_prefixes(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match at every byte position with a vectorized trie traversal."""
        ends, replacement_offsets = np.zeros((2, len(source)), np.int32)
        starts = np.arange(len(source))
        nodes = np.full(len(source), self._offsets[0])
        depth = 0
        while len(starts):
            labels = source[starts + depth]
            nodes ^= labels
            depth += 1
            matched = self._units[nodes] & _LABEL_MASK == labels
            starts, nodes = starts[matched], nodes[matched]
            has_leaf = self._units[nodes] & _HAS_LEAF_BIT != 0
            nodes ^= self._offsets[nodes]
            ends[starts[has_leaf]] = starts[has_leaf] + depth
            replacement_offsets[starts[has_leaf]] = (
                self._units[nodes[has_leaf]] & _VALUE_MASK
            )
            in_bounds = starts + depth < len(source)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return ends, replacement_offsets


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character map and its two whitespace options."""

    character_map: CharacterMap
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised UTF-8 bytes and their offsets into ``text``, plus a trailing end offset.

        Every byte of a character or replacement maps to the start offset of its source.
        """
        data, source_offsets = self._mapped(np.frombuffer(text, np.uint8))
        if self.remove_extra_spaces:
            is_space = data == _SPACE
            data, source_offsets = _delete_positions(
                data,
                source_offsets,
                np.flatnonzero(is_space & np.append(True, is_space)[:-1]),
            )
        if SPACE_MARK.encode() in data.tobytes():
            data, source_offsets = _replace_space_marks(data, source_offsets)
        if self.add_dummy_prefix and text:
            data = np.append(np.uint8(_SPACE), data)
            source_offsets = np.append(source_offsets[0], source_offsets)
        if self.remove_extra_spaces:
            length = len(data.tobytes().rstrip(b" "))
            data = data[:length]
            source_offsets = source_offsets[: length + 1]
        return data, source_offsets

    def _mapped(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        char_starts = np.arange(len(source) + 1, dtype=np.int32)
        char_starts[np.flatnonzero(source & 0xC0 == 0x80)] = 0
        char_starts = np.maximum.accumulate(char_starts)
        data_chunks, offset_chunks, last_end = [], [], 0
        for start, end, replacement in self.character_map.matches(source):
            data_chunks += [
                source[last_end:start],
                np.frombuffer(replacement, np.uint8),
            ]
            offset_chunks += [
                char_starts[last_end:start],
                np.full(len(replacement), start, np.int32),
            ]
            last_end = end
        return np.concatenate([*data_chunks, source[last_end:]]), np.concatenate(
            [*offset_chunks, char_starts[last_end:]]
        )


def _delete_positions(
    data: np.ndarray, source_offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(data, positions), np.delete(source_offsets, positions)


def _replace_space_marks(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, second, third = SPACE_MARK.encode()
    mark_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    data[mark_starts] = _SPACE
    return _delete_positions(
        data, source_offsets, np.concatenate([mark_starts + 1, mark_starts + 2])
    )
