"""Wrappers: union-free regular expressions over a site's tags and texts (Crescenzi et al., 2001).

A single page is the most specific wrapper. Aligning it with another page generalises it at each
mismatch: differing texts become a slot, nodes on only one side become optional, and repetitions
become a repeated group. Because tags nest, the expression is stored as a tree.
"""

import json
import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from zlib import crc32

TEXT = "#text"
# Body text: any sequence of paragraphs, headings and lists, as in `(h2? p? ul?)+`.
PROSE = "#prose"
# Several siblings that repeat together, as in `(div.question div.answer)+`.
TANDEM_REPEAT = "#square"

# A slot is part of the site's template if it has at least this many distinct pages per text.
_PAGES_PER_TEXT = 3
_SKETCH_BITS = 512
_MAX_REPEAT_LENGTH = 4


@dataclass(slots=True)
class Node:
    """An element, group or text node of a wrapper, with statistics from the pages containing it.

    `texts` and `witnesses` are bitmap sketches of a slot's distinct texts and distinct pages, with
    one `sketch_bit` per value. `blocks` is only set on the nodes of a single page. `places` maps
    labels to child indices and is cached by `match_page`.
    """

    label: str
    furniture: bool = False
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    texts: int = 0
    witnesses: int = 0
    children: list["Node"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    places: dict[str, list[int]] | None = field(default=None, compare=False, repr=False)

    @property
    def tag(self) -> str:
        """The label without its CSS class."""
        return self.label.partition(".")[0]

    @property
    def is_group(self) -> bool:
        """Whether this node is a group of siblings rather than an HTML element."""
        return self.label in (PROSE, TANDEM_REPEAT)

    @property
    def is_fixed(self) -> bool:
        """Whether only one distinct text has been seen at this node."""
        return self.texts.bit_count() == 1

    @property
    def is_template(self) -> bool:
        """Whether the same few texts recur here across pages, such as rotating ads."""
        return _estimate_cardinality(
            self.witnesses
        ) >= _PAGES_PER_TEXT * _estimate_cardinality(self.texts)

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.label == TEXT:
            inner = "{fixed}" if self.is_fixed else "{slot}"
        elif not self.label.startswith("#"):
            inner = f"<{self.label}>{inner}</{self.tag}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def sketch_bit(text: str) -> int:
    """Hash `text` to a single-bit mask for a distinct-count sketch."""
    return 1 << crc32(text.encode()) % _SKETCH_BITS


def dumps(wrapper: Node) -> str:
    """Serialise a wrapper to JSON. The output contains counts and hashes, but no page text."""

    def encode_node(node: Node) -> list:
        flags = [node.furniture, node.optional, node.repeated]
        stats = [node.pages, node.chars, node.link_chars, node.texts, node.witnesses]
        return [node.label, *map(int, flags), *stats, node.children]

    return json.dumps(wrapper, default=encode_node, separators=(",", ":"))


def loads(text: str) -> Node:
    """Deserialise a wrapper from the JSON produced by `dumps`."""

    def decode_node(fields: list) -> Node:
        return Node(*fields[:-1], list(map(decode_node, fields[-1])))

    return decode_node(json.loads(text))


def generalise(wrapper: Node, other: Node) -> Node:
    """Merge `other` into `wrapper` so it matches everything either does. Mutates both inputs."""
    wrapper.furniture &= other.furniture
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.pages += other.pages
    if wrapper.label == TEXT:
        wrapper.chars += other.chars
        wrapper.link_chars += other.link_chars
        wrapper.blocks += other.blocks
        wrapper.texts |= other.texts
        wrapper.witnesses |= other.witnesses
        return wrapper
    children = []
    for left, right in align(wrapper, other):
        children.append(generalise(left, right) if left and right else left or right)
        children[-1].optional |= not (left and right)
    wrapper.children, wrapper.places = children, None
    return wrapper


def align(node: Node, other: Node) -> Iterator[tuple[Node | None, Node | None]]:
    """Align the children of two nodes, pairing unmatched children with None."""
    if _labels(node.children) == _labels(other.children):
        return zip(node.children, other.children)
    left = _group_known_repeats(node.children, other)
    right = _group_known_repeats(other.children, node)
    return _pair_moved_nodes(
        list(
            _align_by_keys(left, right, [_structure_signature, lambda node: node.label])
        )
    )


def match_page(wrapper: Node, page: Node) -> Iterator[tuple[Node | None, Node | None]]:
    """Like `align`, but skip the wrapper's children whose labels do not occur in the page."""
    if len(wrapper.children) <= len(page.children):
        return align(wrapper, page)
    if wrapper.places is None:
        wrapper.places = defaultdict(list)
        for index, child in enumerate(wrapper.children):
            wrapper.places[child.label].append(index)
    members = [
        member
        for child in page.children
        if child.label == TANDEM_REPEAT
        for member in child.children
    ]
    labels = {TANDEM_REPEAT, *_labels(page.children), *_labels(members)}
    indices = [index for label in labels for index in wrapper.places.get(label, ())]
    # Also keep each match's next sibling, so non-adjacent children do not become adjacent.
    padded_indices = sorted(
        {*indices, *(index + 1 for index in indices)} - {len(wrapper.children)}
    )
    return align(
        Node(
            wrapper.label,
            children=[wrapper.children[index] for index in padded_indices],
        ),
        page,
    )


def collapse_repeats(siblings: list[Node]) -> list[Node]:
    """Collapse each run of similar siblings or tandem repeats in a page into one repeated node."""
    collapsed = []
    for node in siblings:
        collapsed.append(node)
        for size in range(1, min(len(collapsed) - 1, _MAX_REPEAT_LENGTH) + 1):
            tail = collapsed[-size:]
            prev_node = collapsed[-size - 1]
            if prev_node.label == TANDEM_REPEAT and _have_same_structure(
                prev_node.children, tail
            ):
                collapsed[-size - 1 :] = [
                    generalise(prev_node, Node(TANDEM_REPEAT, children=tail))
                ]
            elif _have_same_structure(prev_group := collapsed[-2 * size : -size], tail):
                merged = list(map(generalise, prev_group, tail))
                collapsed[-2 * size :] = (
                    merged if size == 1 else [Node(TANDEM_REPEAT, children=merged)]
                )
            else:
                continue
            collapsed[-1].repeated = True
            break
    return collapsed


def prune(wrapper: Node, max_nodes: int) -> Node:
    """Limit a wrapper to `max_nodes` by dropping the nodes that occur in the fewest pages."""
    nodes = wrapper.walk()
    if len(nodes) > max_nodes:
        retained_ids = set(
            map(id, sorted(nodes, key=lambda node: -node.pages)[:max_nodes])
        )
        for node in nodes:
            node.children = [
                child for child in node.children if id(child) in retained_ids
            ]
    return wrapper


def _estimate_cardinality(sketch: int) -> float:
    """Estimate a sketch's distinct count using linear counting (Whang et al., 1990)."""
    return -_SKETCH_BITS * math.log1p(-sketch.bit_count() / (_SKETCH_BITS + 1))


def _labels(nodes: list[Node]) -> list[str]:
    return [node.label for node in nodes]


def _structure_signature(node: Node) -> tuple:
    """Return the labels of a node and the two levels below it, to distinguish same-label nodes."""
    return node.label, *(
        (child.label, *_labels(child.children)) for child in node.children
    )


def _have_same_structure(left_nodes: list[Node], right_nodes: list[Node]) -> bool:
    """Compare nodes pairwise, also by signature if they lack a class, as bare `div`s share a label."""
    return len(left_nodes) == len(right_nodes) and all(
        left.label == right.label
        and (
            "." in left.label
            or left.label == PROSE
            or _structure_signature(left) == _structure_signature(right)
        )
        and left.furniture == right.furniture
        for left, right in zip(left_nodes, right_nodes)
    )


def _group_known_repeats(siblings: list[Node], reference: Node) -> list[Node]:
    """Group the siblings that form a single occurrence of a tandem repeat in `reference`."""
    siblings = list(siblings)
    for pattern in (
        _labels(child.children)
        for child in reference.children
        if child.label == TANDEM_REPEAT
    ):
        for start in range(len(siblings) - len(pattern), -1, -1):
            if (
                pattern
                and _labels(members := siblings[start : start + len(pattern)])
                == pattern
            ):
                siblings[start : start + len(pattern)] = [
                    Node(TANDEM_REPEAT, pages=1, children=members)
                ]
    return siblings


def _pair_moved_nodes(
    pairs: list[tuple[Node | None, Node | None]],
) -> Iterator[tuple[Node | None, Node | None]]:
    """Pair unmatched elements that share a tag and class, following the right side's order.

    Each wrapper lists a site's layouts in the order it first saw them. Without this step, the
    statistics for one layout would be split across several nodes.
    """
    unmatched, moved = defaultdict(deque), {}
    for index, (left, right) in enumerate(pairs):
        if not right and "." in left.label:
            unmatched[left.label].append(index)
    for index, (left, right) in enumerate(pairs):
        if not left and unmatched.get(right.label):
            moved[index] = unmatched[right.label].popleft()
    source_indices = set(moved.values())
    for index, (_, right) in enumerate(pairs):
        if index not in source_indices:
            yield pairs[moved.get(index, index)][0], right


def _align_by_keys(
    left_nodes: list[Node],
    right_nodes: list[Node],
    keys: list[Callable[[Node], Hashable]],
) -> Iterator[tuple[Node | None, Node | None]]:
    """Align nodes by the first key, then recursively align the gaps by the remaining keys."""
    if not (keys and left_nodes and right_nodes):
        yield from ((node, None) for node in left_nodes)
        yield from ((None, node) for node in right_nodes)
        return
    matcher = SequenceMatcher(
        None, list(map(keys[0], left_nodes)), list(map(keys[0], right_nodes))
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left = left_nodes[left_start:left_end]
        right = right_nodes[right_start:right_end]
        yield from (
            zip(left, right)
            if opcode == "equal"
            else _align_by_keys(left, right, keys[1:])
        )
