"""Lenient HTML parser that builds a tree of block elements and text nodes."""

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level elements. All other elements are treated as inline.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
    """.split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS_PATTERN = (
    "button|iframe|noscript|script|select|style|svg|template|textarea|title"
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "thead", "tr"},
}
# Blocks nested deeper than this still split text nodes, but are flattened into their ancestor.
_MAX_DEPTH = 100

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |[!?][^<>]*+>
          |({_SKIPPED_TAGS_PATTERN})(?![\w:-]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)
          |(/?)([a-z][\w:-]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']*))?""")
# Valid code points have at most seven decimal digits, and Python refuses to parse very long integers.
_LONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Label(NamedTuple):
    """Key for matching an element across pages: its tag and its class, id and role tokens, without digits."""

    tag: str
    names: tuple[str, ...] = ()


class Text(NamedTuple):
    """A text node with its position in document order and its approximate number of link characters."""

    place: int
    content: str
    linked: int


class Element(NamedTuple):
    """A block element and its child nodes."""

    label: Label
    children: list["Element | Text"]


def parse(html: str) -> Element:
    """Parse HTML into a tree of non-empty blocks, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    tokens = _MARKUP_RE.split(html)
    builder.characters(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if tag:
            builder.tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            builder.characters(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element(Label("html"), [])]
        self._pending: list[str] = []
        self._places = self._linked = 0
        self._in_link = False

    def characters(self, raw: str) -> None:
        self._pending.append(
            unescape(_LONG_CHARREF_RE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        if self._in_link:
            self._linked += len(raw.strip())

    def tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            if is_closing:
                self._end_element(tag)
            else:
                self._start_element(_build_label(tag, attributes))
        elif tag == "a":
            self._in_link = not is_closing
        elif tag in ("br", "hr"):
            self._pending.append(" ")

    def finish(self) -> Element:
        self._end_text()
        self._close_from(1)
        return self._open[0]

    def _start_element(self, label: Label) -> None:
        while (
            current_tag := self._open[-1].label.tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(label.tag, ()):
            self._close_from(len(self._open) - 1)
        if len(self._open) <= _MAX_DEPTH:
            self._open.append(Element(label, []))

    def _end_element(self, tag: str) -> None:
        self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].label.tag == tag:
                self._close_from(depth)
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            if element.children:
                self._open[-1].children.append(element)

    def _end_text(self) -> None:
        if self._pending:
            if content := " ".join("".join(self._pending).split()):
                self._open[-1].children.append(
                    Text(self._places, content, min(self._linked, len(content)))
                )
                self._places += 1
            self._pending, self._linked = [], 0


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> Label:
    values = {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)}
    names = {
        part.lower()
        for name in ("class", "id", "role")
        for part in _NAME_PART_RE.findall(values.get(name, ""))
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        names.add("hidden")
    return Label(tag, tuple(sorted(names)))
