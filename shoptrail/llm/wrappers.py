"""Wrapper induction: identify the article nodes of a layout from how their text varies across a site.

The article is the container with the most non-repeated prose, plus its headline. Inside it, only text that recurs on
nearly all pages counts as template; outside it, so does any node with frequently repeated text. Nodes marked up as
menus, ads or comments are excluded even if their text varies. On a single-page site, markup is the only signal.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from shoptrail.llm.dom import ARTICLE, FURNITURE, HEADING_TAGS, MAIN, PROSE_TAGS, Layout

# A slot counts as template if its novelty is at most this fraction of the article's.
_TEMPLATE_NOVELTY_THRESHOLD = 0.5
_LINK_DENSITY_THRESHOLD = 0.5
_MIN_PAGES = 5
MIN_RECURRING_SHARE = 0.9

# Content score multipliers for a container marked up as the article, and for one containing the headline.
_MARKED_BONUS, _HEADLINE_BONUS = 8, 3


class RecurringText(NamedTuple):
    """A text, identified by its hash, that appears in a slot on nearly all pages with that slot."""

    hash: int
    length: int
    pages: int


@dataclass(frozen=True)
class SlotStats:
    """Site-wide text statistics for one template slot. ``comment_pages`` counts pages where it introduces comments."""

    pages: int = 1
    chars: int = 0
    distinct_chars: int = 0
    link_chars: int = 0
    comment_pages: int = 0
    recurring: Sequence[RecurringText] = ()

    @property
    def novelty(self) -> float:
        """The fraction of the text that is distinct: 1 if it always differs, ``1 / pages`` if it is constant."""
        return self.distinct_chars / self.chars if self.chars else 1.0

    @property
    def prose(self) -> float:
        """The number of characters per page, excluding duplicate text and links."""
        return self.novelty * (self.chars - self.link_chars) / self.pages


@dataclass(eq=False)
class _Node:
    layout: Layout
    number: int
    slot: SlotStats
    parent: "_Node | None"
    children: list["_Node"] = field(default_factory=list)

    def lineage(self) -> Iterator["_Node"]:
        node = self
        while node:
            yield node
            node = node.parent

    def subtree(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.subtree()


def induce_wrapper(
    layout: Layout, slots: Mapping[int, SlotStats]
) -> tuple[list[bool], list[list[int]]]:
    """Return, for each node, whether it is content and the hashes of the template texts to strip from it."""
    nodes = _build_nodes(layout, slots)
    candidates = [
        node
        for node in nodes
        if all(ancestor.layout.role != FURNITURE for ancestor in node.lineage())
    ]
    top_candidate = max(candidates, key=_content_score)
    body_stats = max(
        (node.slot for node in top_candidate.subtree()), key=lambda slot: slot.prose
    )
    if not body_stats.prose:
        return [False] * len(nodes), [[] for _ in nodes]
    root = next(
        (
            ancestor
            for ancestor in top_candidate.lineage()
            if ancestor.layout.role == ARTICLE
        ),
        top_candidate,
    )
    protected = set(top_candidate.lineage())
    article_parts, leads = _parts(root, nodes, body_stats)
    content_nodes = {
        node
        for part in article_parts
        for node in _iter_content_nodes(part, body_stats, protected)
    }
    content_nodes |= {
        node
        for lead in leads
        for node in _iter_content_nodes(lead, body_stats, protected)
        if not _is_template(node, body_stats)
    }
    variable_nodes = {
        node for node in content_nodes if _has_variable_text(node, body_stats)
    }
    template_texts = {
        node: _template_texts(node, body_stats)
        for node in content_nodes
        if not _is_subheading(node, variable_nodes)
    }
    return [node in content_nodes for node in nodes], [
        sorted(text.hash for text in template_texts.get(node, ())) for node in nodes
    ]


def _build_nodes(layout: Layout, slots: Mapping[int, SlotStats]) -> list[_Node]:
    nodes = []

    def add_subtree(subtree: Layout, parent: _Node | None) -> _Node:
        node = _Node(subtree, len(nodes), slots.get(len(nodes), SlotStats()), parent)
        nodes.append(node)
        node.children = [add_subtree(child, node) for child in subtree.children]
        return node

    add_subtree(layout, None)
    return nodes


def _content_score(node: _Node) -> float:
    if node.layout.tag in PROSE_TAGS - {"section"}:
        return 0.0
    has_content_role = any(
        ancestor.layout.role in (ARTICLE, MAIN) for ancestor in node.lineage()
    )
    has_headline = any(
        child.layout.tag == "h1" and child.slot.novelty > _TEMPLATE_NOVELTY_THRESHOLD
        for child in node.children
    )
    return (
        _prose_score(node)
        * (_MARKED_BONUS if has_content_role else 1)
        * (_HEADLINE_BONUS if has_headline else 1)
    )


def _prose_score(node: _Node) -> float:
    """Sum the prose of a node, its paragraphs and lists, and any repeated sections or leaf divs in it."""
    sibling_counts = Counter(child.layout[:2] for child in node.children)
    total = node.slot.prose
    for child in node.children:
        tag, name, role, grandchildren = child.layout
        is_repeated_block = sibling_counts[tag, name] > 1 and (
            tag == "section" or tag == "div" and not grandchildren
        )
        if role != FURNITURE and (is_repeated_block or tag in PROSE_TAGS - {"section"}):
            total += _prose_score(child)
    return total


def _parts(
    root: _Node, nodes: list[_Node], body_stats: SlotStats
) -> tuple[list[_Node], list[_Node]]:
    """Return the article's parts and any lead nodes between its headline and its container.

    The parts are the container, its siblings with the same tag and name, and the nearest headline with variable text.
    """
    siblings = root.parent.children if root.parent else []
    include_siblings = root.layout.name and root.layout.role != ARTICLE
    parts = [
        root,
        *(
            sibling
            for sibling in siblings
            if include_siblings and sibling.layout[:2] == root.layout[:2]
        ),
    ]
    subtree_end = root.number + root.layout.size()
    headlines = [
        node
        for node in nodes[:subtree_end]
        if _is_headline(node, root) and _has_variable_text(node, body_stats)
    ]
    if not headlines:
        return parts, []
    headline = max(
        headlines, key=lambda node: (not _is_template(node, body_stats), node.number)
    )
    leads = [
        sibling
        for sibling in siblings
        if headline.number < sibling.number < root.number
    ]
    shares_container = (
        root.parent in headline.lineage() and root.parent.parent is not None
    )
    return [*parts, headline], leads if shares_container else []


def _is_headline(node: _Node, root: _Node) -> bool:
    """Check for an ``h1`` outside boilerplate, or in a header that shares a container with the article."""
    if node.layout.tag != "h1":
        return False
    *ancestors, _ = node.lineage()
    return (
        root in ancestors
        or root.parent in ancestors
        or all(ancestor.layout.role != FURNITURE for ancestor in ancestors)
    )


def _iter_content_nodes(
    node: _Node, body_stats: SlotStats, protected: set[_Node]
) -> Iterator[_Node]:
    if node not in protected and (
        node.layout.role == FURNITURE or _is_embedded_boilerplate(node, body_stats)
    ):
        return
    yield node
    for child in node.children:
        yield from _iter_content_nodes(child, body_stats, protected)


def _is_embedded_boilerplate(node: _Node, body_stats: SlotStats) -> bool:
    """Check for a container or list that has high link density or starts with a template comment-section heading."""
    if node.layout.tag not in ("div", "section", "ul", "ol"):
        return False
    text_nodes = [descendant for descendant in node.subtree() if descendant.slot.chars]
    is_link_dense = sum(
        descendant.slot.link_chars for descendant in text_nodes
    ) > _LINK_DENSITY_THRESHOLD * sum(
        descendant.slot.chars for descendant in text_nodes
    )
    return (
        is_link_dense
        or bool(text_nodes)
        and _is_comment_heading(text_nodes[0])
        and _is_template(text_nodes[0], body_stats)
    )


def _is_comment_heading(node: _Node) -> bool:
    return (
        node.layout.tag in HEADING_TAGS
        and node.slot.comment_pages >= MIN_RECURRING_SHARE * node.slot.pages
    )


def _is_subheading(node: _Node, variable_nodes: set[_Node]) -> bool:
    """Check for a heading above variable content. Such a heading is part of the article even if all articles have it."""
    if node.layout.tag not in HEADING_TAGS - {"h1"} or _is_comment_heading(node):
        return False
    for sibling in node.parent.children[node.parent.children.index(node) + 1 :]:
        if sibling.layout.tag in HEADING_TAGS and sibling.layout.tag <= node.layout.tag:
            break
        if not variable_nodes.isdisjoint(sibling.subtree()):
            return True
    return False


def _is_template(node: _Node, body_stats: SlotStats) -> bool:
    """Check whether a node's slot is frequent and repetitive enough to count as template.

    Novelty is measured relative to the article's, so that duplicate pages do not get the article classified as template.
    """
    slot = node.slot
    is_frequent = (
        2 * slot.pages >= body_stats.pages
        or slot.pages >= _MIN_PAGES
        and node.layout.tag not in PROSE_TAGS
    )
    return (
        is_frequent and slot.novelty <= _TEMPLATE_NOVELTY_THRESHOLD * body_stats.novelty
    )


def _template_texts(node: _Node, body_stats: SlotStats) -> list[RecurringText]:
    """Return a node's template texts, excluding those that recur only because a page has many duplicates."""
    slot = node.slot
    if _is_template(node, body_stats):
        min_pages = slot.pages * (1 - (1 - MIN_RECURRING_SHARE) * body_stats.novelty)
        return [text for text in slot.recurring if text.pages >= min_pages]
    return [
        text
        for text in slot.recurring
        if text.pages >= _MIN_PAGES and slot.novelty > _TEMPLATE_NOVELTY_THRESHOLD
    ]


def _has_variable_text(node: _Node, body_stats: SlotStats) -> bool:
    return node.slot.distinct_chars > sum(
        text.length for text in _template_texts(node, body_stats)
    )
