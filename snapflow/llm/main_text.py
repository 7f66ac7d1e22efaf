"""Main text extraction: match a page against its site's wrapper and read the article's slots."""

from collections.abc import Iterator
from typing import NamedTuple

from snapflow.llm.markup import HEADING_TAGS, Page, plain
from snapflow.llm.wrappers import TEXT, Node, match_page

_MAX_LINK_DENSITY = 0.6
_LANDMARK_BONUS = 4.0
_HEADLINE_BONUS = 2.0
# Lists and repeated containers hold comments and teasers more often than they hold an article.
_RECORD_DISCOUNT = 0.25


class _Part(NamedTuple):
    """A candidate content node, weighted by how much text it holds across the site."""

    node: Node
    weight: float
    repeated: bool
    has_headline: bool
    parts: list["_Part"]


def extract_main_text(page: Page, wrapper: Node | None) -> str:
    """Return the text blocks of a page's article, in order and separated by empty lines.

    The wrapper identifies the site's template text and link-heavy slots, and gives the average text
    length of the other slots. The article is the innermost container with most of that text, plus
    any preceding headline. Nodes that the wrapper doesn't match are scored from this page alone.
    """
    part, headlines = _score_node(page.tree, wrapper), []
    while part and part.node.tag != "article":
        index, best_child = max(
            enumerate(part.parts), key=lambda entry: entry[1].weight
        )
        if best_child.node.is_group or not best_child.parts:
            break
        sibling_weight = sum(child.weight for child in part.parts) - best_child.weight
        if part.node is page.tree:
            # An article rarely fills the page, so a third of the weight is enough at the root.
            is_dominant = 2 * best_child.weight > sibling_weight
        else:
            is_dominant = best_child.weight > sibling_weight and not best_child.repeated
        if not (is_dominant or best_child.has_headline):
            break
        headlines += [sibling for sibling in part.parts[:index] if sibling.has_headline]
        part = best_child
    block_ids = sorted(
        block_id
        for selected in [*headlines, part]
        if selected
        for block_id in _blocks(selected)
    )
    return "\n\n".join(plain(page.blocks[block_id]) for block_id in block_ids)


def _score_node(
    node: Node, wrapper_node: Node | None, parent_tag: str = ""
) -> _Part | None:
    if node.furniture:
        return None
    stats = wrapper_node or node
    if node.label == TEXT:
        is_headline = parent_tag == "h1"
        is_link_heavy = (
            stats.link_chars > _MAX_LINK_DENSITY * stats.chars and not is_headline
        )
        # Article headings may come from a small set of values, so keep them unless they are fixed.
        if (
            is_link_heavy
            or stats.is_template
            and (stats.is_fixed or parent_tag not in HEADING_TAGS)
        ):
            return None
        return _Part(node, stats.chars / stats.pages, False, is_headline, [])
    pairs = (
        match_page(wrapper_node, node)
        if wrapper_node
        else ((None, child) for child in node.children)
    )
    tag = parent_tag if node.is_group else node.tag
    parts = [
        part
        for match, child in pairs
        if child and (part := _score_node(child, match, tag))
    ]
    if not parts:
        return None
    weight = sum(part.weight for part in parts)
    if node.tag in ("article", "main"):
        weight *= _LANDMARK_BONUS
    elif any(part.has_headline and part.node.is_group for part in parts):
        weight *= _HEADLINE_BONUS
    if node.tag in ("ul", "ol") or stats.repeated and not node.is_group:
        weight *= _RECORD_DISCOUNT
    return _Part(
        node, weight, stats.repeated, any(part.has_headline for part in parts), parts
    )


def _blocks(part: _Part) -> Iterator[int]:
    yield from part.node.blocks
    for child in part.parts:
        yield from _blocks(child)
