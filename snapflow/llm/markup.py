"""Lenient HTML parsing into a stream of block tags and text that wrappers can align."""

import re
from collections import Counter
from html import unescape
from itertools import groupby
from typing import NamedTuple

from snapflow.llm.wrappers import (
    PROSE,
    TEXT,
    Node,
    collapse_repeats,
    generalise,
    sketch_bit,
)

# Matches a comment, a declaration, an element whose content is skipped, or a tag with attributes.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LETTERS = re.compile("[a-z]+")
_NAME_WORD = re.compile("(?<![a-z0-9])([a-z]+)[0-9]{0,3}(?![a-z0-9])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{99,};?")

# HTML elements, grouped by their role in a page.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = {*HEADING_TAGS, *"p ul ol dl li dt dd blockquote pre".split(), TEXT}
_BOILERPLATE_TAGS = set("nav aside header footer form menu dialog".split())
_CONTAINER_TAGS = set(
    """article main section div center table thead tbody tfoot tr td th caption figure figcaption
    address details summary fieldset hgroup""".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_CONTROL_TAGS = set("button select svg template object video audio canvas".split())
_IGNORED_TAGS = set(
    "html head body area base col embed img input link meta source track wbr".split()
)
# The open elements that each start tag closes. Any block also closes a paragraph or heading.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
_CLOSED_BY_ANY_BLOCK = {"p", *HEADING_TAGS}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement banner promo sponsor sponsored nav navbar navigation menu
    breadcrumb breadcrumbs pager pagination header masthead footer contentinfo side sidebar aside
    complementary widget related share social newsletter subscribe cookie cookies consent notice
    popup modal comment comments replies""".split()
)
_MAX_DEPTH = 64
_MAX_LABEL_CHARS = 48


class Page(NamedTuple):
    """A parsed page: its single-page wrapper tree and the text blocks that its slots index."""

    tree: Node
    blocks: list[str]


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`, dropping inline tags.

    Elements nested deeper than `_MAX_DEPTH` are flattened in the tree, but still close correctly
    and can still mark their text as boilerplate.
    """
    parser, parts = _PageParser(), _MARKUP.split(html)
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            if closing:
                parser.end(tag)
            else:
                parser.start(tag, attributes)
        if text:
            parser.text(text)
    return parser.finish()


def plain(block: str) -> str:
    """Collapse each run of whitespace to a single space and strip both ends."""
    return " ".join(block.split())


class _PageParser:
    """Nests tags as a browser would, and collapses each element's children when it closes."""

    def __init__(self) -> None:
        self._open, self._tags = [Node("#page")], ["#page"]
        self._open_count = Counter()
        self._open_furniture = []
        # Beyond the depth limit: the indices of text nodes not yet marked as boilerplate,
        # and how many of them precede each open element.
        self._deep_texts, self._deep_starts = [], []
        self._blocks = []
        self._own_blocks = []
        self._pieces = []
        self._link_chars, self._in_link = 0, False
        self._muted_by, self._muted_depth = None, 0

    def text(self, text: str) -> None:
        if not self._muted_depth:
            if "&" in text:
                text = unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            self._link_chars += self._in_link * len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag == "br":
            self.text(" ")
        elif tag == "hr":
            self._end_text()
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag in _CONTROL_TAGS or _parse_attributes(attributes)[1]
        ) and not attributes.endswith("/"):
            if not self._open_count["pre"]:
                self._muted_by, self._muted_depth = tag, 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            self._in_link, self._muted_depth = False, 0
            if self._open_count[tag]:
                while self._close() != tag:
                    pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_by
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Page:
        self._end_text()
        root = self._open[0]
        while self._open:
            self._close()
        # Duplicates of an article count only once, even if their menus and adverts differ.
        content_bit = sketch_bit("".join(self._own_blocks))
        for node in root.walk():
            node.pages, node.witnesses = 1, content_bit if node.label == TEXT else 0
        return Page(root, self._blocks)

    def _start_block(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self._end_text()
        while self._tags[-1] in _CLOSED_BY_ANY_BLOCK or self._tags[
            -1
        ] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close()
        if tag in ("main", "h1"):
            # An ancestor of the article is not boilerplate, even with a class like `with-sidebar`.
            for ancestor in self._open_furniture:
                ancestor.furniture = (
                    tag == "h1" and ancestor.tag in _BOILERPLATE_TAGS - {"form"}
                )
            self._open_furniture = [
                ancestor for ancestor in self._open_furniture if ancestor.furniture
            ]
        is_article_header = tag == "header" and self._open_count["article"]
        is_boilerplate |= tag in _BOILERPLATE_TAGS and not is_article_header
        node = Node(f"{tag}.{name}" if name else tag, is_boilerplate)
        if len(self._open) < _MAX_DEPTH:
            self._open[-1].children.append(node)
        else:
            self._deep_starts.append(len(self._deep_texts))
        if is_boilerplate:
            self._open_furniture.append(node)
        self._open.append(node)
        self._tags.append(tag)
        self._open_count[tag] += 1

    def _end_text(self) -> None:
        if not self._pieces:
            return
        if block := "".join(self._pieces).strip():
            text_node = Node(
                TEXT, chars=len(block), link_chars=min(self._link_chars, len(block))
            )
            text_node.texts, text_node.blocks = sketch_bit(block), [len(self._blocks)]
            siblings = self._open[-1 - len(self._deep_starts)].children
            if self._deep_starts:
                self._deep_texts.append(len(siblings))
            siblings.append(text_node)
            self._blocks.append(block)
            if 2 * text_node.link_chars < text_node.chars and not self._open_furniture:
                self._own_blocks.append(block)
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        node, tag = self._open.pop(), self._tags.pop()
        self._open_count[tag] -= 1
        if node.furniture:
            self._open_furniture.pop()
        if self._deep_starts:
            start = self._deep_starts.pop()
            siblings = self._open[_MAX_DEPTH - 1].children
            while node.furniture and len(self._deep_texts) > start:
                index = self._deep_texts.pop()
                siblings[index] = Node(
                    node.label, furniture=True, children=[siblings[index]]
                )
        elif len(node.children) != 1 or node.children[0].label != TEXT:
            node.children = collapse_repeats(_collapse_prose(node.children))
        return tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's first class, id or role without digits, and whether it is boilerplate."""
    if not attributes:
        return "", False
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = "-".join(_LETTERS.findall(next(iter(names.split()), "")))[:_MAX_LABEL_CHARS]
    return name, is_hidden or not _BOILERPLATE_WORDS.isdisjoint(
        _NAME_WORD.findall(names)
    )


def _collapse_prose(siblings: list[Node]) -> list[Node]:
    """Collapse each run of prose nodes into a repeated group with one child per label."""
    collapsed = []
    runs = groupby(siblings, lambda node: node.tag in PROSE_TAGS and not node.furniture)
    for is_prose, run in runs:
        if not is_prose:
            collapsed += run
            continue
        by_label = {}
        for node in run:
            by_label[node.label] = (
                generalise(by_label[node.label], node)
                if node.label in by_label
                else node
            )
        members = [by_label[label] for label in sorted(by_label)]
        for member in members:
            member.optional = len(members) > 1
        collapsed.append(Node(PROSE, repeated=True, children=members))
    return collapsed
