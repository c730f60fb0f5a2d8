"""Parse HTML into blocks of visible text with their tag paths. Malformed markup is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Text structure tags and page layout tags. Both kinds end the current block.
_TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
_BLOCK_TAGS = _TEXT_TAGS | _LAYOUT_TAGS

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(("body", "head", "html"))
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to an open <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not its role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# The title container is the title's nearest ancestor with at least this fraction of the non-heading text.
_TITLE_CONTAINER_SHARE = 0.1

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python rejects integers with thousands of digits. Eight digits already exceed the maximum code point.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Path:
    """The tag path from the root to an element. Elements with the same path share one instance."""

    tag: str = ""
    parent: Path | None = None
    in_article: bool = False
    container: Path | None = None
    children: dict[tuple, Path] = field(default_factory=dict)

    @property
    def region(self) -> Path:
        """The path of the enclosing article or, outside articles, of the nearest layout element."""
        return self.container or self

    def child(self, tag: str, classes: tuple[str, ...]) -> Path:
        if (tag, classes) not in self.children:
            same_region = tag != "article" and (
                tag not in _LAYOUT_TAGS or self.region.tag == "article"
            )
            in_article = self.in_article or tag in ("article", "main")
            self.children[tag, classes] = Path(
                tag, self, in_article, self.region if same_region else None
            )
        return self.children[tag, classes]


class Block(NamedTuple):
    text: str
    path: Path
    link_length: int
    under_title: bool = False


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    path: Path
    parent: _Element | None = None
    invisible: bool = False
    furniture: bool = False
    linked: bool = False
    holds_title: bool = False
    text_length: int = 0


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> tuple[str, ...]:
    words_per_name = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return tuple(
        word
        for words in words_per_name
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    # Ignore the id of a heading or paragraph: it is a link anchor, usually derived from the element's text.
    attr_names = (
        ("class", "role") if tag in HEADINGS or tag == "p" else ("class", "role", "id")
    )
    words = [
        word
        for name in attr_names
        for word in _tokenize_names(attributes.get(name) or "")
    ]
    if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words):
        return True
    belongs_to_article = in_article or not _ARTICLE_WORDS.isdisjoint(words)
    return (tag == "header" or "header" in words) and not belongs_to_article


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = _Element("", Path())
        self.elements = [self.current]
        self.blocks: list[tuple[Block, _Element]] = []
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self.end_block()
            self._close_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        parent, attributes = self.current, dict(attrs)
        element = _Element(
            tag, parent.path, parent, linked=parent.linked or "href" in attributes
        )
        element.invisible = (
            parent.invisible or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        is_boilerplate = _is_boilerplate(tag, attributes, parent.path.in_article)
        if tag in _BLOCK_TAGS:
            names = attributes.get("class") or attributes.get("id") or ""
            element.path = parent.path.child(tag, _tokenize_names(names))
            element.furniture, element.holds_title = is_boilerplate, tag in (
                "h1",
                "main",
            )
        elif is_boilerplate and not (self._open["pre"] or self._open["code"]):
            element.invisible = True
        self.current = element
        self.elements.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.current.invisible:
            self._pending.append(data)
            self._link_length += len(data.strip()) if self.current.linked else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may fail on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            block = Block(text, self.current.path, min(self._link_length, len(text)))
            self.blocks.append((block, self.current))
            self.current.text_length += len(text) - block.link_length
        self._pending, self._link_length = [], 0

    def _close(self) -> str:
        tag = self.current.tag
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._open[tag] -= 1
        self.current = self.current.parent
        return tag

    def _close_implied(self, tag: str) -> None:
        tags_to_close = ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
        while any(self._open[name] for name in tags_to_close):
            element = self.current
            while element.tag not in _BLOCK_TAGS and element.tag not in _INVISIBLE_TAGS:
                element = element.parent
            if element.tag not in tags_to_close:
                return
            self.handle_endtag(element.tag)


def _mark_boilerplate(root: _Element, elements: list[_Element]) -> None:
    """Propagate boilerplate flags down, except from the title's article or a page wrapper such as a form."""
    for element in reversed(elements):
        element.parent.text_length += element.text_length
        element.parent.holds_title |= element.holds_title
    for element in elements:
        is_page_wrapper = (
            element.tag in ("div", "form", "section")
            and 2 * element.text_length > root.text_length
        )
        wraps_content = element.holds_title and (
            is_page_wrapper or element.tag in ("article", "main")
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_content
        )


def _find_title_container_elements(
    elements: list[_Element], blocks: list[tuple[Block, _Element]]
) -> set[_Element]:
    """Return the page title's container and its descendants, preferring a title inside an article."""
    titles = [element for block, element in blocks if block.path.tag == "h1"]
    if not titles:
        return set()
    text_lengths: Counter[_Element | None] = Counter()
    for block, element in blocks:
        text_lengths[element] += (
            0 if block.path.tag in HEADINGS else len(block.text) - block.link_length
        )
    min_length = _TITLE_CONTAINER_SHARE * text_lengths.total()
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
    container = max(titles, key=lambda title: title.path.in_article)
    while text_lengths[container] < min_length and container.tag != "article":
        container = container.parent
    subtree = {container}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def extract_text_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, excluding those marked up as boilerplate."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    parser.end_block()
    root, *elements = parser.elements
    _mark_boilerplate(root, elements)
    blocks = [
        (block, element) for block, element in parser.blocks if not element.furniture
    ]
    title_subtree = _find_title_container_elements(elements, blocks)
    return [
        block._replace(under_title=element in title_subtree)
        for block, element in blocks
    ]
