"""Parse an HTML page into an outline: a tree of layout elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tallywell.functions.markup import BLOCK_TAGS, NestingParser

OUTLINE_SCHEMA = (
    "nodes array<struct<key bigint, parent int, kind bigint, style bigint, role string,"
    " titled boolean, furnished boolean>>,"
    " blocks array<struct<node int, text string, link_chars int>>"
)
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
# Siblings with the same label are keyed by position up to this cap. Later ones share a node key.
_MAX_POSITION = 8


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements whose content is excluded from the page text.
_NON_CONTENT_TAGS = _word_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video"
)
# Block elements whose text belongs to the enclosing node, unless they have a class or an id.
_PROSE_TAGS = _word_set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary"
)
# Table elements are treated as prose inside an article, and as layout elsewhere.
_TABLE_TAGS = _word_set("table td th tr")
# Tags, and words in a class, id or ARIA role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = _word_set("aside dialog footer form menu nav")
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies dialog footer masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " share sharing sidebar sponsor sponsored subscribe"
)
_ARTICLE_WORDS = _word_set("article entry post story")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"\b[0-9a-zA-Z]*[0-9][a-zA-Z][0-9a-zA-Z]*")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])[0-9]{2,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def parse_outline(site: str, html: str | None) -> tuple[list[tuple], list[tuple]]:
    """Return the ``nodes`` and ``blocks`` of ``OUTLINE_SCHEMA``, both in document order.

    Node 0 is the page root. A node's ``key`` hashes the site and the node's path, so a site's pages
    can be merged by grouping on it. ``style`` hashes the sequence of its children. Nodes share a
    ``kind`` if they have the same tag and name or, when unnamed, the same style. ``titled`` flags
    nodes that contain an ``h1``, and ``furnished`` flags boilerplate nodes and their descendants.
    """
    parser = _OutlineParser()
    parser.read((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    parser.end_block()
    nodes: list[tuple] = []
    for node in parser.nodes:
        style = " ".join(node.style)
        position_and_count = node.position, parser.siblings[node.parent, node.label]
        path_segment = " ".join(
            [node.label, *(str(min(n, _MAX_POSITION)) for n in position_and_count)]
        )
        key = _hash(path_segment, nodes[node.parent][0]) if nodes else _hash(site)
        kind = _hash(
            node.label + style if node.label in ("div", *_TABLE_TAGS) else node.label
        )
        nodes.append(
            (
                key,
                node.parent,
                kind,
                _hash(style),
                node.role,
                node.titled,
                node.furnished,
            )
        )
    return nodes, parser.blocks


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass
class _Node:
    parent: int
    label: str
    position: int = 0
    role: str | None = None
    furnished: bool = False
    titled: bool = False
    style: list[str] = field(default_factory=list)


class _OpenElement(NamedTuple):
    """Parser state that applies to the text inside an open element."""

    node: int
    unseen: bool
    linked: bool
    breaks: bool


class _OutlineParser(NestingParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.blocks = [_Node(-1, "")], []
        self._open = [_OpenElement(0, False, False, True)]
        self.siblings: Counter[tuple[int, str]] = Counter()
        self._runs: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: Mapping[str, str]) -> None:
        # Ignore page-level classes, which do not describe any specific section.
        attrs = {} if tag in ("html", "body") else attributes
        node_index, is_excluded, in_link, _ = self._open[-1]
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "")
        )
        is_excluded = is_excluded or tag in _NON_CONTENT_TAGS or bool(is_hidden)
        role = None if is_excluded else self._role(tag, attrs)
        is_block = not is_excluded and (tag in BLOCK_TAGS or role is not None)
        if is_block:
            self.end_block()
            names = attrs.get("class", "").split() or attrs.get("id", "").split()
            label = (
                f"{tag}.{_SERIAL_NUMBER_PATTERN.sub('', names[0])}" if names else tag
            )
            if self.nodes[node_index].style[-1:] != [label]:
                self.nodes[node_index].style.append(label)
            is_prose = tag in _PROSE_TAGS or (
                tag in _TABLE_TAGS and self.is_inside(ARTICLE)
            )
            if names or role or not is_prose:
                node_index = self._add_node(node_index, label, role)
            self.nodes[node_index].titled |= tag == "h1"
        elif tag == "br":
            self.handle_data(" ")
        self._open.append(
            _OpenElement(node_index, is_excluded, in_link or "href" in attrs, is_block)
        )

    def end(self) -> None:
        if self._open[-1].breaks:
            self.end_block()
        self._open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.handle_data(" ")
        super().handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._runs.append(data)
            self._link_chars += len(data.strip()) if element.linked else 0

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a new block."""
        if text := " ".join("".join(self._runs).split()):
            self.blocks.append(
                (self._open[-1].node, text, min(self._link_chars, len(text)))
            )
        self._runs, self._link_chars = [], 0

    def _add_node(self, parent: int, label: str, role: str | None) -> int:
        self.siblings[parent, label] += 1
        is_boilerplate = self.nodes[parent].furnished or role == FURNITURE
        self.nodes.append(
            _Node(parent, label, self.siblings[parent, label], role, is_boilerplate)
        )
        return len(self.nodes) - 1

    def _role(self, tag: str, attrs: Mapping[str, str]) -> str | None:
        if MAIN in (tag, attrs.get("role")):
            return MAIN
        words = _name_parts(attrs) if attrs else frozenset()
        # Article headers (which hold the title) and comments in highlighted code are not boilerplate.
        is_header = tag == "header" or "header" in words
        is_page_header = is_header and not (
            words & _ARTICLE_WORDS or self.is_inside(ARTICLE, MAIN)
        )
        has_boilerplate_word = words & _BOILERPLATE_WORDS and not self.is_inside(
            "pre", "code"
        )
        if tag in _BOILERPLATE_TAGS or is_page_header or has_boilerplate_word:
            return FURNITURE
        return ARTICLE if ARTICLE in (tag, attrs.get("role")) else None


def _name_parts(attrs: Mapping[str, str]) -> set[str]:
    attr_text = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    )
    return {
        word.lower()
        for word in _NAME_PART_PATTERN.findall(
            _GENERATED_NAME_PATTERN.sub("", attr_text)
        )
    }
