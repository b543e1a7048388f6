"""A word-level suffix automaton that tracks the earliest document containing each substring."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Indexes all contiguous word sequences in a set of passages, using linear space.

    Implements the online construction from Blumer et al., "The smallest automaton recognizing the subwords of
    a text" (1985). Passages must be added in ``doc_id`` order, so a state's first occurrence has its smallest ID.
    """

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._earliest: list[float] = [float("-inf")]
        self._last = 0

    def add(self, doc_id: int, words: Iterable[Hashable]) -> None:
        """Append a passage, followed by a sentinel that matches no word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        earliest = self._earliest
        last = self._last
        if doc_id < earliest[last]:
            raise ValueError("passages must be added by ascending doc_id")
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            earliest.append(doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                target = transitions[state][word]
                links[last] = (
                    target
                    if lengths[target] == lengths[state] + 1
                    else self._split(state, word, target)
                )
        self._last = last

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Clone ``target`` to represent its shorter substrings and return the new state."""
        transitions, links = self._moves, self._links
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        self._lengths.append(self._lengths[state] + 1)
        self._earliest.append(self._earliest[target])
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents below ``before_doc_id``."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        earliest = self._earliest
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and earliest[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def maximal_matches(
        self, words: Iterable[Hashable], before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` span of each maximal match of at least ``min_words`` words."""
        statistics = enumerate(self.matching_statistics(words, before_doc_id), 1)
        return list(
            {
                end - match_length: end
                for end, match_length in statistics
                if match_length >= min_words
            }.items()
        )
