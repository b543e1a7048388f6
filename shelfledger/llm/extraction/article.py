"""Extract a page's article text using slot statistics aggregated across its host."""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

from shelfledger.llm.extraction.markup import HEADING_TAGS, Element, Label, Text
from shelfledger.llm.extraction.wrappers import (
    MIN_DISTINCT_ARTICLES,
    SLOT,
    PositionIndex,
    Term,
    build_expression,
    build_position_index,
    match_slots,
)

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    """.split())
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
_HEADLINE_TAGS = frozenset({"h1", "h2"})
# Tags that can wrap a user reply, and tags that can contain its signature and message fields.
_REPLY_TAGS = frozenset("article div li".split())
_REPLY_FIELD_TAGS = frozenset(
    "address article blockquote div footer header p".split()
) | {SLOT.tag}

# Text that never varies and appears on at least this fraction of a layout's pages is template text.
_MIN_TEMPLATE_SHARE = 0.1
# An h1 or h2 with varying text that appears on at least this fraction of a layout's pages is the headline.
_MIN_HEADLINE_SHARE = 0.9
# A repeated element that always has one field within this length and one longer is a signed reply, and is down-weighted.
_MAX_SIGNATURE_CHARACTERS, _REPLY_WEIGHT = 40, 0.1
_MAX_LINK_DENSITY = 0.6
# Share of its parent's prose that a container needs to count as holding the article; lower if it has a title.
_DOMINANT_SHARE, _TITLED_SHARE = 0.6, 0.2


class _Part(NamedTuple):
    """A scored text or element node. ``prose`` measures its slots' mean non-heading text per page across the host."""

    tag: str
    prose: float
    parts: list["_Part"]
    content: str = ""
    has_title: bool = False
    has_article: bool = False
    is_surely_main: bool = False
    has_headline: bool = False
    is_reply: bool = False


class _TextWeight(NamedTuple):
    """A text node's share of its slot's mean characters per page, plus host-level features of the slot."""

    characters: float
    is_linked: bool
    is_reply: bool
    varies_on_every_page: bool


class WrapperIndex(NamedTuple):
    """Wrapper lookups shared across pages: label positions and the ``id`` of each term inside a reply."""

    places: PositionIndex
    in_replies: set[int]


def build_wrapper_index(wrapper: Term | None) -> WrapperIndex:
    """Build the index for a finalized wrapper. It is valid only for that exact instance."""
    return (
        WrapperIndex(build_position_index(wrapper), _find_reply_term_ids(wrapper))
        if wrapper
        else WrapperIndex({}, set())
    )


def article_text(
    page: Element, wrapper: Term | None, index: WrapperIndex | None = None
) -> str:
    """Return the article's text blocks in document order, space-separated. Pages with the same wrapper can reuse ``index``."""
    page_expression, index = build_expression(page), index or build_wrapper_index(
        wrapper
    )
    slots = list(match_slots(page_expression, wrapper, index.places))
    num_layout_pages = (
        _count_same_layout_pages(page, slots) or (wrapper or page_expression).pages
    )
    # Text with no matching wrapper slot falls back to the slot from the page's own expression.
    reply_term_ids = _find_reply_term_ids(page_expression) | {
        id(slot) for _, slot in slots if id(slot) in index.in_replies
    }
    content_slots = [
        (text, slot) for text, slot in slots if not _is_template(slot, num_layout_pages)
    ]
    # If every page on a host has the same article, it looks like template text, so fall back to all slots.
    root = _score_element(
        page, _compute_text_weights(content_slots, num_layout_pages, reply_term_ids)
    ) or _score_element(
        page, _compute_text_weights(slots, num_layout_pages, reply_term_ids)
    )
    return (
        " ".join(
            text.content
            for text in _drop_trailing_replies(
                list(_iter_texts(_find_article_region(root)))
            )
        )
        if root
        else ""
    )


def _count_same_layout_pages(
    page: Element, slots: list[tuple[Text, Term]]
) -> int | None:
    """Count the host's pages with this page's layout, or return None if there are too few to infer a template.

    Pages have the same layout if they share a slot in the innermost element with an h1 or h2 and most of this page's text.
    """
    page_counts_by_position = {text.place: slot.pages for text, slot in slots}
    half_text_length = sum(len(text.content) for text, _ in slots) / 2
    candidate_counts = []

    def collect_stats(element: Element) -> tuple[int, int, bool]:
        num_chars = 0
        num_pages = 0
        has_headline = element.label.tag in _HEADLINE_TAGS
        for child in element.children:
            child_stats = (
                collect_stats(child)
                if isinstance(child, Element)
                else (len(child.content), page_counts_by_position[child.place], False)
            )
            num_chars = num_chars + child_stats[0]
            num_pages = max(num_pages, child_stats[1])
            has_headline = has_headline or child_stats[2]
        if num_pages >= MIN_DISTINCT_ARTICLES and (
            element is page or has_headline and num_chars > half_text_length
        ):
            candidate_counts.append(num_pages)
        return num_chars, num_pages, has_headline

    collect_stats(page)
    return min(candidate_counts, default=None)


def _is_template(slot: Term, num_layout_pages: int) -> bool:
    return (
        len(slot.usage.stories) >= MIN_DISTINCT_ARTICLES
        and slot.pages >= _MIN_TEMPLATE_SHARE * num_layout_pages
    )


def _compute_text_weights(
    slots: list[tuple[Text, Term]], num_layout_pages: int, reply_term_ids: set[int]
) -> dict[int, _TextWeight]:
    slot_counts = Counter(id(slot) for _, slot in slots)
    return {
        text.place: _TextWeight(
            slot.usage.characters / slot.pages / slot_counts[id(slot)],
            slot.usage.linked > _MAX_LINK_DENSITY * slot.usage.characters,
            id(slot) in reply_term_ids,
            slot.usage.fingerprint is None
            and slot.pages >= _MIN_HEADLINE_SHARE * num_layout_pages,
        )
        for text, slot in slots
    }


def _find_reply_term_ids(expression: Term) -> set[int]:
    return {
        id(term)
        for reply in filter(_is_reply, expression.walk())
        for term in reply.walk()
    }


def _is_reply(term: Term) -> bool:
    if not term.repeated or term.label.tag not in _REPLY_TAGS:
        return False
    short_field_flags = {
        length <= _MAX_SIGNATURE_CHARACTERS for length in _field_lengths(term)
    }
    return short_field_flags == {True, False} and not any(
        descendant.label.tag in HEADING_TAGS for descendant in term.walk()
    )


def _field_lengths(term: Term) -> Iterator[float]:
    """Yield the mean length of each text field present in every occurrence of the term."""
    if term.usage:
        yield term.usage.characters / term.usage.count
    for child in term.terms:
        if child.label.tag in _REPLY_FIELD_TAGS and not child.optional:
            yield from _field_lengths(child)


def _score_element(
    element: Element, weights: dict[int, _TextWeight], in_article: bool = False
) -> _Part | None:
    """Score an element, pruning boilerplate, template text and link lists. Return None if nothing remains."""
    tag, parts = element.label.tag, []
    links_are_content = tag == "h1" or in_article and tag in _PARAGRAPH_TAGS
    for child in element.children:
        if isinstance(child, Element):
            parts.append(_score_element(child, weights, in_article or tag == "article"))
        elif (weight := weights.get(child.place)) and (
            links_are_content or not weight.is_linked
        ):
            parts.append(_score_text(child, weight, tag, in_article))
    parts = list(filter(None, parts))
    has_title = tag == "h1" or any(part.has_title for part in parts)
    # Protect the main content: a form, or a class such as "has-sidebar", may wrap the whole page.
    has_main_content = (
        tag == "main"
        or tag == "article"
        and has_title
        or any(part.is_surely_main for part in parts)
    )
    if _is_boilerplate(element.label) and not has_main_content:
        parts = [
            part for part in parts if in_article and (part.has_title or tag == "h1")
        ]
    if not parts:
        return None
    has_article = tag == "article" or any(part.has_article for part in parts)
    has_headline = any(part.has_headline for part in parts)
    prose_score = sum(part.prose for part in parts)
    is_reply = {part.is_reply for part in parts if part.prose} == {True}
    return _Part(
        tag,
        prose_score,
        parts,
        "",
        has_title,
        has_article,
        has_main_content,
        has_headline,
        is_reply,
    )


def _score_text(text: Text, weight: _TextWeight, tag: str, in_article: bool) -> _Part:
    if tag in HEADING_TAGS:
        return _Part(
            "",
            0,
            [],
            text.content,
            has_headline=tag in _HEADLINE_TAGS and weight.varies_on_every_page,
        )
    # Inside an <article>, reply-like blocks are article content, such as speaker turns in an interview.
    if weight.is_reply and not in_article:
        return _Part(
            "", _REPLY_WEIGHT * weight.characters, [], text.content, is_reply=True
        )
    return _Part("", weight.characters, [], text.content)


@lru_cache(maxsize=4096)
def _is_boilerplate(label: Label) -> bool:
    return label.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(
        label.names
    )


def _find_article_region(part: _Part) -> list[_Part]:
    """Return the innermost container that holds the whole article, preceded by any standalone headlines above it."""
    headlines = []
    while part.tag != "article" and (
        candidates := [child for child in part.parts if _contains_article(child, part)]
    ):
        container = max(
            candidates,
            key=lambda child: (
                *_markup_signals(child),
                child.has_headline,
                child.prose,
            ),
        )
        if not any(_markup_signals(container)):
            preceding_siblings = takewhile(
                lambda sibling: sibling is not container, part.parts
            )
            headlines += [
                sibling
                for sibling in preceding_siblings
                if sibling.has_headline and not sibling.prose
            ]
        part = container
    return _find_uncontained_article(part) if part.tag == "html" else [*headlines, part]


def _find_uncontained_article(page: _Part) -> list[_Part]:
    """Return the top-level parts from the first h1 up to any trailing divs if they hold most of the prose, else all parts."""
    tags = [part.tag for part in page.parts]
    if "h1" not in tags:
        return page.parts
    article_parts = page.parts[
        tags.index("h1") : max(end for end, tag in enumerate(tags, 1) if tag != "div")
    ]
    return (
        article_parts
        if sum(part.prose for part in article_parts) >= _DOMINANT_SHARE * page.prose
        else page.parts
    )


def _markup_signals(part: _Part) -> tuple[bool, bool, bool]:
    """Return the markup signals used to rank article containers, strongest first."""
    return part.is_surely_main, part.has_title, part.has_article


def _contains_article(child: _Part, parent: _Part) -> bool:
    if child.is_surely_main:
        return True
    if child.tag not in _CONTAINER_TAGS or child.prose <= _TITLED_SHARE * parent.prose:
        return False
    if child.has_title or child.has_article:
        return True
    if any(sibling.tag in _PARAGRAPH_TAGS for sibling in parent.parts):
        return False
    has_unique_headline = (
        child.has_headline
        and sum(sibling.has_headline for sibling in parent.parts) == 1
    )
    return has_unique_headline or child.prose >= _DOMINANT_SHARE * parent.prose


def _iter_texts(
    parts: list[_Part], in_reply_container: bool = False
) -> Iterator[_Part]:
    """Yield text nodes in document order. Headings inside a reply container are also marked as replies."""
    for part in parts:
        if part.content:
            yield part._replace(is_reply=True) if in_reply_container else part
        yield from _iter_texts(part.parts, in_reply_container or part.is_reply)


def _drop_trailing_replies(texts: list[_Part]) -> list[_Part]:
    """Drop trailing replies. If replies are the only prose, keep them as the article."""
    if all(text.is_reply for text in texts if text.prose):
        return texts
    return texts[: max(end for end, text in enumerate(texts, 1) if not text.is_reply)]
