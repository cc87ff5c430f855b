"""Parse an HTML page into blocks of visible text, each with its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from stockwire.llm.html_roles import HEADINGS, Role, classify_element

OUTSIDE, UNMARKED, INSIDE = -1, 0, 1

# Tags by their effect on text: inline, void (no content) and ignored (content is not extracted).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math "
    "mfrac mi mn mo mrow msqrt msub msubsup msup mtext nobr picture q rp rt ruby s samp semantics "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "annotation audio button canvas iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_REGION_BY_ROLE = dict.fromkeys(Role, OUTSIDE) | {
    Role.PLAIN: UNMARKED,
    Role.ARTICLE: INSIDE,
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A run of text between block-level tags.

    `region` is derived from the markup: `INSIDE` the article, `OUTSIDE` it, or `UNMARKED`.
    `parent` and `grandparent` are the indices of the containing element's block-level ancestors.
    """

    text: str
    link_chars: int
    is_heading: bool
    region: int
    parent: int
    grandparent: int


@dataclass(eq=False)
class _Element:
    tag: str
    number: int
    parent: "_Element | None" = None
    role: Role = Role.PLAIN
    unseen: bool = False
    chars: int = 0
    has_headline: bool = False
    has_article: bool = False
    heads_article: bool = False
    region: int = UNMARKED
    holder: "_Element | None" = None


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, whereas browsers skip them.
    parser.feed(html.replace("<![", "<!_"))
    parser.close()
    return parser.blocks()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = _Element("", 0)
        root.parent = root.holder = root
        self._elements = [root]
        self._current = root
        self._open_tags = Counter()
        self._parts = []
        self._writers = []
        self._link_chars = 0
        self._runs = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif self._breaks_text(tag):
            while (
                open_tag := self._current.holder.tag
            ) == "p" or tag in _IMPLIED_END_TAGS.get(open_tag, ()):
                self.handle_endtag(open_tag)
            self._break_visibly()
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._current, dict(attrs)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_invisible = parent.unseen or tag in _IGNORED_TAGS or bool(hidden)
        # Inside code blocks, class names such as `comment` are only syntax highlighting.
        in_code_block = self._open_tags["pre"] or self._open_tags["code"]
        role = (
            Role.PLAIN
            if in_code_block and tag in _INLINE_TAGS
            else classify_element(tag, attributes)
        )
        element = _Element(tag, len(self._elements), parent, role, is_invisible)
        element.holder = parent.holder if tag in _INLINE_TAGS else element
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag, self._current = self._current.tag, self._current.parent
                self._open_tags[closed_tag] -= 1
            if self._breaks_text(tag):
                self._break_visibly()

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._parts.append(data)
            if num_chars := len(data.strip()):
                self._writers.append(self._current)
                self._link_chars += num_chars if self._open_tags["a"] else 0

    def blocks(self) -> list[Block]:
        """Return all blocks. Call this after the whole page has been parsed."""
        self._end_run()
        _assign_regions(self._elements)
        return [_build_block(*run) for run in self._runs]

    def _breaks_text(self, tag: str) -> bool:
        return tag == "hr" or not (
            tag in _INLINE_TAGS or tag in _IGNORED_TAGS or tag in _VOID_TAGS
        )

    def _break_visibly(self) -> None:
        """End the run only in visible content, so tags in icons or buttons don't split sentences."""
        if not self._current.unseen:
            self._end_run()

    def _end_run(self) -> None:
        if self._writers:
            text = " ".join("".join(self._parts).split())
            self._runs.append((text, min(self._link_chars, len(text)), self._writers))
            self._writers[0].holder.chars += len(text)
        self._parts, self._writers, self._link_chars = [], [], 0


def _build_block(text: str, link_chars: int, text_elements: list[_Element]) -> Block:
    """Build a block from text directly inside `text_elements`. It is boilerplate if they all are."""
    element = text_elements[0].holder
    is_heading = element.tag in HEADINGS
    if is_heading and element.heads_article:
        region = INSIDE
    elif all(text_element.region == OUTSIDE for text_element in text_elements):
        region = OUTSIDE
    else:
        region = element.region
    parent = element.parent.holder
    return Block(
        text, link_chars, is_heading, region, parent.number, parent.parent.holder.number
    )


def _assign_regions(elements: list[_Element]) -> None:
    """Propagate regions down the tree.

    Anything nested in boilerplate stays boilerplate, such as a user comment marked as an article.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        parent = element.parent
        parent.chars += element.chars
        parent.has_headline |= element.has_headline or element.tag in ("h1", "main")
        if _REGION_BY_ROLE[element.role] != OUTSIDE:
            parent.has_article |= element.has_article or element.tag == "article"
    for element in descendants:
        parent = element.parent
        own_region = (
            UNMARKED
            if _is_page_wrapper(element, root.chars)
            else _REGION_BY_ROLE[element.role]
        )
        element.region = (
            OUTSIDE if parent.region == OUTSIDE else own_region or parent.region
        )
        if element.role is Role.HEADER:
            element.heads_article = parent.heads_article or parent.region == INSIDE
        else:
            element.heads_article = parent.heads_article and own_region != OUTSIDE


def _is_page_wrapper(element: _Element, page_chars: int) -> bool:
    """Return whether a form, or an element named like `sidebar-layout`, wraps most of the page."""
    if 2 * element.chars <= page_chars:
        return False
    if element.role is Role.FORM:
        return element.has_headline or element.has_article
    return element.role is Role.NAMED_FRAME and element.has_headline
