"""Parse a web page into text blocks attached to a tree of block-level elements.

The tree without its text is the page's *layout*. Consecutive paragraphs or list items with the same structure collapse
into one node, so pages sharing a template have few layouts regardless of article length. Node IDs follow document order.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

FURNITURE = "furniture"
ARTICLE = "article"
MAIN = "main"

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption section hgroup address".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = frozenset("div article main center details summary fieldset".split())
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _TABLE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg iframe object video audio button select textarea".split()
)
_REPEATABLE_TAGS = frozenset("p li dd tr".split())

# Open elements that each start tag implicitly closes, and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_SCOPE_TAGS = frozenset("ul ol menu dl table".split())

# Keywords in a class, id or ARIA role that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion footer header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Text in more deeply nested elements is assigned to the ancestor at this depth.
_MAX_DEPTH = 100


class Layout(NamedTuple):
    """A layout node with its tag, a name derived from its class or id, its semantic role and its children."""

    tag: str
    name: str
    role: str
    children: tuple["Layout", ...]

    @classmethod
    def from_lists(cls, serialized: list) -> "Layout":
        """Deserialize a layout from the nested lists of its JSON representation."""
        return cls(*serialized[:-1], tuple(map(cls.from_lists, serialized[-1])))

    def size(self) -> int:
        """Return the number of nodes in this subtree."""
        return 1 + sum(child.size() for child in self.children)


class TextBlock(NamedTuple):
    """A block of text without line breaks, with its layout node ID and the number of characters inside links."""

    node: int
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[Layout, list[TextBlock]]:
    """Return the layout and visible text blocks in document order, with entities decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    _prune_and_assign_layouts(builder.root)
    _assign_node_ids(builder.root, 0)
    return builder.root.layout, [
        TextBlock(element.number, text, link_chars)
        for element, text, link_chars in builder.blocks
    ]


@dataclass(slots=True)
class _Element:
    tag: str
    name: str = ""
    role: str = ""
    children: list["_Element"] = field(default_factory=list)
    has_text: bool = False
    layout: Layout | None = None
    number: int = 0


class _OpenElement(NamedTuple):
    tag: str
    element: _Element
    muted: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    """Builds the element tree, tolerating missing and unmatched end tags as browsers do.

    Inline elements are tracked only to detect links and hidden text.
    """

    def __init__(self) -> None:
        super().__init__()
        self.root = _Element("body")
        self.blocks: list[tuple[_Element, str, int]] = []
        self._stack = [_OpenElement("", self.root, muted=False, linked=False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].muted:
                self.end_block()
            return
        self._close_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        identifiers = f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}"
        role = _infer_role(tag, identifiers, attributes.get("itemprop"))
        hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        _, element, parent_hidden, in_link = self._stack[-1]
        if tag in ("html", "head", "body"):
            return
        if tag not in _BLOCK_TAGS:
            hidden = hidden or role == FURNITURE
            if not (hidden or parent_hidden or tag == "a"):
                return
        elif not (hidden or parent_hidden):
            self.end_block()
            if len(self._stack) < _MAX_DEPTH:
                name = re.sub(r"\d+", "", next(iter(identifiers.split()), ""))
                element.children.append(_Element(tag, name, role))
                element = element.children[-1]
        self._stack.append(
            _OpenElement(
                tag,
                element,
                parent_hidden or hidden,
                in_link or tag == "a" and "href" in attributes,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS and not self._stack[-1].muted:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].muted:
            self._parts.append(data)
            self._link_chars += len(data) * self._stack[-1].linked

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on this input."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush buffered text into a block attached to the current element."""
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1].element
            element.has_text = True
            self.blocks.append((element, text, min(self._link_chars, len(text))))
        self._parts, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        if (
            tag == "a"
            and self._stack[-1].tag == "a"
            or tag in _BLOCK_TAGS
            and self._stack[-1].tag in HEADING_TAGS
        ):
            self._pop()
        if (
            tag in _BLOCK_TAGS
            and self._open_tags["p"]
            and not any(self._open_tags[skipped] for skipped in _SKIPPED_TAGS)
        ):
            self.handle_endtag("p")
        if any(self._open_tags[sibling] for sibling in _IMPLIED_END_TAGS.get(tag, ())):
            nearest = next(
                item.tag
                for item in reversed(self._stack)
                if item.tag in _IMPLIED_END_TAGS[tag] | _SCOPE_TAGS
            )
            if nearest in _IMPLIED_END_TAGS[tag]:
                self.handle_endtag(nearest)

    def _pop(self) -> str:
        if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].muted:
            self.end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _infer_role(tag: str, identifiers: str, itemprop: str | None) -> str:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)} - (
        {"header"} if tag in HEADING_TAGS else set()
    )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_KEYWORDS:
        return FURNITURE
    if tag == "article" or itemprop == "articleBody":
        return ARTICLE
    return MAIN if tag == "main" or "main" in words else ""


def _prune_and_assign_layouts(element: _Element) -> set[str]:
    """Prune elements without text, assign layouts to the rest, and return the tags in the subtree."""
    tags = {element.tag}.union(*map(_prune_and_assign_layouts, element.children))
    element.children = [
        child for child in element.children if child.has_text or child.children
    ]
    role = element.role
    # Avoid classifying content wrappers, such as <div class="has-sidebar"> or a page-wide <form>, as boilerplate.
    if (
        role == FURNITURE
        and element.tag not in _BOILERPLATE_TAGS - {"form"}
        and ("main" in tags or {"h1", "p"} <= tags)
    ):
        role = _infer_role("div" if element.tag == "form" else element.tag, "", None)
    children = tuple(
        child.layout
        for child, is_repeat in _mark_sibling_runs(element)
        if not is_repeat
    )
    element.layout = Layout(element.tag, element.name, role, children)
    return tags if element.has_text or element.children else set()


def _assign_node_ids(element: _Element, first_id: int) -> int:
    """Assign each element in the subtree its layout node ID, and return the next unused ID."""
    element.number, child_id, next_id = first_id, first_id, first_id + 1
    for child, is_repeat in _mark_sibling_runs(element):
        child_id = child_id if is_repeat else next_id
        next_id = _assign_node_ids(child, child_id)
    return next_id


def _mark_sibling_runs(element: _Element) -> list[tuple[_Element, bool]]:
    """Pair each child with a flag for whether it has a repeatable tag and the same layout as its previous sibling."""
    prev_layouts = [None, *(child.layout for child in element.children)]
    return [
        (child, child.tag in _REPEATABLE_TAGS and child.layout == prev_layout)
        for child, prev_layout in zip(element.children, prev_layouts)
    ]
