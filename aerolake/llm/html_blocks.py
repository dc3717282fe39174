"""Parse HTML into leaf blocks: runs of visible text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block tags start a new block, void tags have no end tag, and non-content tags render no text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element.

    Attributes:
        names: Lowercase tokens from the class, id and role attributes.
        start, end: Half-open index range of the leaf blocks the element contains.
    """

    tag: str
    names: list[str]
    parent: "Element | None"
    start: int
    end: int = 0


class Block(NamedTuple):
    """A run of text with its link density and innermost enclosing element."""

    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """A page's leaf blocks in document order and its elements in pre-order (parents first)."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str | None) -> Page:
    """Parse HTML into a page, tolerating malformed markup and treating ``None`` as empty.

    Character references are decoded, and whitespace is collapsed and trimmed.
    A single ``<br>`` counts as whitespace; two consecutive ones end the block.
    """
    parser = _Parser()
    parser.feed(html or "")
    return parser.finish()


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_link: bool
    is_unseen: bool


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._page = Page([], [Element("html", [], None, 0)])
        self._stack = [_OpenElement("", self._page.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def finish(self) -> Page:
        self.close()
        self._end_block()
        for entry in self._stack:
            entry.element.end = len(self._page.blocks)
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            while (innermost := self._stack[-1].element.tag) in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._pop_to(innermost)
        parent = self._stack[-1]
        if (is_block or tag == "br" and self._after_break) and not parent.is_unseen:
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS:
            return

        attributes, element = dict(attrs), parent.element
        if is_block:
            attr_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            names = [name.lower() for name in _NAME.findall(attr_text)]
            element = Element(tag, names, element, len(self._page.blocks))
            self._page.elements.append(element)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_invisible = (
            parent.is_unseen or tag in NON_CONTENT_TAGS or is_hidden and tag != "body"
        )
        is_link = parent.is_link or tag == "a" and "href" in attributes
        self._stack.append(_OpenElement(tag, element, is_link, is_invisible))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element. Ignore unmatched tags and inline tags that cross a block."""
        if not self._open_tags[tag]:
            return
        if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS or self._is_open_inline(tag):
            self._pop_to(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._stack[-1].is_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _is_open_inline(self, tag: str) -> bool:
        open_tags = (entry.tag for entry in reversed(self._stack))
        return (
            next(name for name in open_tags if name == tag or name in BLOCK_TAGS) == tag
        )

    def _pop_to(self, tag: str) -> None:
        while True:
            entry = self._stack[-1]
            if entry.tag in BLOCK_TAGS:
                if not entry.is_unseen:
                    self._end_block()
                entry.element.end = len(self._page.blocks)
            self._open_tags[self._stack.pop().tag] -= 1
            if entry.tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._linked / len(text), 1.0)
            self._page.blocks.append(Block(text, link_density, self._stack[-1].element))
        self._pieces, self._linked = [], 0
