"""Wrapper induction: infer a union-free regular expression that describes a host's pages.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001).
Each page starts as an expression that matches only itself. Aligning two expressions generalises them: differing
texts become a slot, unmatched terms become optional, and consecutive occurrences become a repeated term.
There is no alternation. Wrappers align the same way as pages, so a host's partial wrappers can be merged.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import accumulate
from zlib import crc32

from shelfledger.llm.extraction.markup import Element, Label, Text

SLOT, GROUP = Label("#text"), Label("#group")
# A text must appear with at least this many distinct articles to count as template boilerplate.
MIN_DISTINCT_ARTICLES = 4

_MAX_GROUP_TERMS = 4
_LCS_ROWS_PER_BLOCK = 256
_MAX_CACHED_LABELS = 400
_MIN_INDEXED_TERMS = 32

# Maps ``id(term)`` to the positions of each label among that term's children.
PositionIndex = Mapping[int, Mapping[Label, list[int]]]


@dataclass(slots=True)
class SlotStats:
    """Aggregate statistics for the ``count`` texts in a slot. ``fingerprint`` is None once they differ across pages.

    Until then, ``stories`` collects the fingerprints of their articles, stopping at ``MIN_DISTINCT_ARTICLES``.
    """

    characters: int
    linked: int
    fingerprint: int | None
    count: int = 1
    stories: frozenset[int] = frozenset()


@dataclass(slots=True)
class Term:
    """A text slot, an element, or a group of terms, with the number of ``pages`` that contain it.

    In a single-page expression, each slot also stores its ``texts``.
    """

    label: Label
    terms: list["Term"] = field(default_factory=list)
    usage: SlotStats | None = None
    texts: list[Text] = field(default_factory=list)
    pages: int = 1
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        inner = " ".join(map(str, self.terms))
        name = (
            "" if self.label == GROUP else ".".join([self.label.tag, *self.label.names])
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return (name if self.label == SLOT else f"{name}({inner})") + quantifier

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all of its descendants, depth first."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.terms


def build_expression(node: Element | Text) -> Term:
    """Build the expression for a single page, collapsing consecutive repeats."""
    if isinstance(node, Text):
        return Term(
            SLOT,
            usage=SlotStats(
                len(node.content), node.linked, crc32(node.content.encode())
            ),
            texts=[node],
        )
    terms = [build_expression(child) for child in node.children]
    for width in range(1, min(_MAX_GROUP_TERMS, len(terms) // 2) + 1):
        terms = _collapse_repeats(terms, width)
    return Term(node.label, terms)


def build_page_wrapper(page: Element) -> Term:
    """Build an initial wrapper from a single page.

    Slots record the fingerprint of their marked article, or else the page, so duplicates don't look like a template.
    """
    wrapper = build_expression(page)
    for article in (wrapper, *filter(_is_marked_article, wrapper.walk())):
        slots = [term for term in article.walk() if term.usage]
        article_fingerprints = frozenset(
            [sum(slot.usage.fingerprint for slot in slots)]
        )
        for slot in slots:
            slot.usage.stories = article_fingerprints
            slot.texts.clear()
    return wrapper


def generalise(term: Term, other: Term, same_page: bool = False) -> None:
    """Merge ``other`` into ``term`` in place so it matches both. Labels must be equal; do not reuse ``other``."""
    term.optional |= other.optional
    term.repeated |= other.repeated
    if not same_page:
        term.pages += other.pages
    if term.usage:
        _merge_slot_stats(term.usage, other.usage, same_page)
        term.texts += other.texts
        return
    merged = []
    for own, theirs in _align_terms(term.terms, other.terms):
        if own and theirs:
            generalise(own, theirs, same_page)
        else:
            (own or theirs).optional = True
        merged.append(own or theirs)
    term.terms = merged


def match_slots(
    page: Term, wrapper: Term | None, index: PositionIndex | None = None
) -> Iterator[tuple[Text, Term]]:
    """Yield each text in a page with its matching wrapper slot, falling back to the page's own slot.

    The wrapper's position ``index`` speeds up matching without changing the result.
    """
    for text in page.texts:
        yield text, wrapper or page
    terms = wrapper.terms if wrapper else []
    if index and id(wrapper) in index:
        terms = _candidates(page.terms, terms, index[id(wrapper)])
    for own, theirs in _align_terms(page.terms, terms):
        if own:
            yield from match_slots(own, theirs, index)


def build_position_index(wrapper: Term) -> PositionIndex:
    """Index the long child lists of a fully merged wrapper, so matching can skip branches from other layouts."""
    wide_terms = (
        term for term in wrapper.walk() if len(term.terms) >= _MIN_INDEXED_TERMS
    )
    return {id(term): _positions_by_label(_labels(term.terms)) for term in wide_terms}


def _positions_by_label(labels: Sequence[Label]) -> dict[Label, list[int]]:
    positions: dict[Label, list[int]] = {}
    for pos, label in enumerate(labels):
        positions.setdefault(label, []).append(pos)
    return positions


def _candidates(
    own: list[Term], theirs: list[Term], positions: Mapping[Label, list[int]]
) -> list[Term]:
    """Return the terms in ``theirs`` that ``own`` could match, plus neighbours so no group forms across a gap."""
    labels = {
        GROUP,
        *_labels(own),
        *(child.label for term in own if term.label == GROUP for child in term.terms),
    }
    selected = {
        pos + offset
        for label in labels
        for pos in positions.get(label, ())
        for offset in (-1, 0, 1)
    }
    return [theirs[pos] for pos in sorted(selected) if 0 <= pos < len(theirs)]


def _is_marked_article(term: Term) -> bool:
    tag = term.label.tag
    return (
        tag == "main"
        or tag == "article"
        and any(descendant.label.tag == "h1" for descendant in term.walk())
    )


def _merge_slot_stats(stats: SlotStats, other: SlotStats, same_page: bool) -> None:
    stats.count += other.count
    stats.characters += other.characters
    stats.linked += other.linked
    if same_page:
        stats.fingerprint += other.fingerprint
    elif stats.fingerprint != other.fingerprint:
        stats.fingerprint, stats.stories = None, frozenset()
    elif len(stats.stories) < MIN_DISTINCT_ARTICLES:
        stats.stories |= other.stories


def _collapse_repeats(terms: list[Term], width: int) -> list[Term]:
    """Replace consecutive repeats of a sequence of ``width`` terms with a single repeated term."""
    labels, collapsed, pos = _labels(terms), [], 0
    while pos < len(terms):
        pattern, end = labels[pos : pos + width], pos + width
        while labels[end : end + width] == pattern:
            end += width
        if end == pos + width:
            collapsed.append(terms[pos])
            pos += 1
            continue
        first, *others = (
            _group_terms(terms[start : start + width])
            for start in range(pos, end, width)
        )
        for other in others:
            generalise(first, other, same_page=True)
        first.repeated = True
        collapsed.append(first)
        pos = end
    return collapsed


def _group_terms(terms: list[Term]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(GROUP, terms, pages=max(term.pages for term in terms))
    )


def _labels(terms: Sequence[Term]) -> tuple[Label, ...]:
    return tuple([term.label for term in terms])


def _align_terms(
    own: list[Term], theirs: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences by label, in order. Unmatched terms are paired with None."""
    if _labels(own) == _labels(theirs):
        return zip(own, theirs)
    own, theirs = _wrap_matching_groups(own, theirs), _wrap_matching_groups(theirs, own)
    align = (
        _cached_lcs
        if len(own) + len(theirs) <= _MAX_CACHED_LABELS
        else _longest_common_subsequence
    )
    return _pair_reordered_terms(
        _interleave_terms(own, theirs, align(_labels(own), _labels(theirs)))
    )


def _pair_reordered_terms(
    aligned: Iterable[tuple[Term | None, Term | None]],
) -> Iterator[tuple[Term | None, Term | None]]:
    """Pair optional, named elements that occur once in each sequence but at different positions.

    A wrapper stores branches from different layouts in the order it first saw them. Merging by that order alone
    would duplicate the branches and split their counts.
    """
    pairs = list(aligned)
    unmatched = {
        theirs.label: pos
        for pos, (own, theirs) in enumerate(pairs)
        if not own and theirs.label.names
    }
    if not unmatched:
        return iter(pairs)
    counts = Counter((own or theirs).label for own, theirs in pairs)
    for pos, (own, theirs) in enumerate(pairs):
        if own and not theirs and own.label in unmatched and counts[own.label] == 2:
            _, other = pairs[unmatched[own.label]]
            if own.optional or other.optional:
                pairs[pos], pairs[unmatched[own.label]] = (own, other), (None, None)
    return filter(any, pairs)


def _wrap_matching_groups(terms: list[Term], others: list[Term]) -> list[Term]:
    """Wrap each run of ``terms`` that matches a repeated group in ``others`` in a group of its own."""
    patterns = {
        _labels(other.terms)
        for other in others
        if other.label == GROUP and len(other.terms) > 1
    }
    for width in sorted(set(map(len, patterns)), reverse=True):
        labels, grouped, pos = _labels(terms), [], 0
        while pos < len(terms):
            group_size = width if labels[pos : pos + width] in patterns else 1
            grouped.append(_group_terms(terms[pos : pos + group_size]))
            pos += group_size
        terms = grouped
    return terms


def _interleave_terms(
    own: list[Term], theirs: list[Term], matches: Sequence[tuple[int, int]]
) -> Iterator[tuple[Term | None, Term | None]]:
    own_next = their_next = 0
    for own_pos, their_pos in (*matches, (len(own), len(theirs))):
        yield from ((term, None) for term in own[own_next:own_pos])
        yield from ((None, term) for term in theirs[their_next:their_pos])
        yield from zip(own[own_pos : own_pos + 1], theirs[their_pos : their_pos + 1])
        own_next, their_next = own_pos + 1, their_pos + 1


def _longest_common_subsequence(
    own: tuple[Label, ...], theirs: tuple[Label, ...]
) -> list[tuple[int, int]]:
    """Return the position pairs of a longest common subsequence (LCS). Exact for inputs of any length.

    Each DP table row is a bit vector marking where the LCS length increases (Allison and Dix, 1986). As in
    Hirschberg's algorithm, the full table is never stored: the traceback halves ``own`` and recomputes the rows.
    """
    positions = _positions_by_label(theirs)

    @lru_cache(_LCS_ROWS_PER_BLOCK)
    def build_match_mask(label: Label) -> int:
        bits = bytearray(positions[label][-1] // 8 + 1)
        for pos in positions[label]:
            bits[pos // 8] |= 1 << pos % 8
        return int.from_bytes(bits, "little")

    def compute_next_row(row: int, own_pos: int) -> int:
        combined = row | build_match_mask(own[own_pos])
        return combined & ~(combined - (row << 1 | 1))

    def iter_rows_reversed(
        initial_row: int, own_positions: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        if len(own_positions) <= _LCS_ROWS_PER_BLOCK:
            rows = list(
                accumulate(own_positions, compute_next_row, initial=initial_row)
            )
            yield from reversed(list(zip(own_positions, rows, rows[1:])))
        else:
            first_half = own_positions[: len(own_positions) // 2]
            second_half = own_positions[len(own_positions) // 2 :]
            yield from iter_rows_reversed(
                reduce(compute_next_row, first_half, initial_row), second_half
            )
            yield from iter_rows_reversed(initial_row, first_half)

    matches, column_mask = [], (1 << len(theirs)) - 1
    for own_pos, prev_row, row in iter_rows_reversed(
        0, [pos for pos, label in enumerate(own) if label in positions]
    ):
        increments = row & column_mask
        if increments.bit_count() > (prev_row & column_mask).bit_count():
            their_pos = increments.bit_length() - 1
            matches.append((own_pos, their_pos))
            column_mask = (1 << their_pos) - 1
    return matches[::-1]


# Only short sequences are cached: they recur across pages, while long ones would just fill the cache.
_cached_lcs = lru_cache(maxsize=1024)(_longest_common_subsequence)
