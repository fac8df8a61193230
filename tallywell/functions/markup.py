"""Extract text from nested HTML elements.

Stored pages are not XML, so Spark's ``xpath`` rejects them, and a regular expression can't handle
nested tags. The standard library parser returns all matches for each selector, which Spark
expressions then filter and clean. For individual tags, :mod:`tallywell.functions.tags` avoids the
Python UDF.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Pickle this module by value so executors can run the UDF without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# From the HTML standard: void elements, and elements that implicitly close an open paragraph.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
# Tags that implicitly close each other, mapped to the containers that start a new scope for them.
_SIBLING_END_RULES = {
    ("a",): ("table",),
    ("li",): ("menu", "ol", "ul"),
    ("dd", "dt"): ("dl",),
    ("td", "th"): ("table",),
    ("tr",): ("table",),
}
_PARAGRAPH_END_RULE = (("p",), ("button", "noscript", "object", "template"))
IMPLIED_END_RULES = {
    tag: [_PARAGRAPH_END_RULE] * (tag in BLOCK_TAGS)
    + [rule for rule in _SIBLING_END_RULES.items() if tag in rule[0]]
    for tag in BLOCK_TAGS.union(*_SIBLING_END_RULES)
}
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Selector(NamedTuple):
    """Match elements by optional tag and CSS class, scoped to the first ``inside`` match if set."""

    tag: str | None = None
    css_class: str | None = None
    inside: Selector | None = None


class NestingParser(HTMLParser):
    """HTML parser that calls :meth:`end` for every :meth:`start`, even for omitted end tags."""

    def __init__(self) -> None:
        super().__init__()
        self._path: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)

    def read(self, html: str) -> None:
        """Parse a whole page. Content after an unterminated tag or comment is ignored."""
        # Overlong numeric references and marked sections would make the parser raise an error.
        html = _OVERLONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<! [")
        # Append "<" to flush trailing text; close() takes quadratic time on malformed pages.
        self.feed(html + "<")
        self._end_from(0)

    def start(self, tag: str, attributes: Mapping[str, str]) -> None:
        """Handle the start of an element."""

    def end(self) -> None:
        """Handle the end of the innermost open element."""

    def is_inside(self, *tags: str) -> bool:
        """Return whether an element with one of these tags is open."""
        return self._innermost(tags) >= 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for tags_to_close, scope_tags in IMPLIED_END_RULES.get(tag, ()):
            if (
                depth := self._innermost(tags_to_close)
            ) >= 0 and depth > self._innermost(scope_tags):
                self._end_from(depth)
        self.start(tag, {name: value or "" for name, value in reversed(attrs)})
        if tag in VOID_TAGS:
            self.end()
        else:
            self._depths[tag].append(len(self._path))
            self._path.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths[tag]:
            self._end_from(depths[-1])

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=-1
        )

    def _end_from(self, depth: int) -> None:
        while len(self._path) > depth:
            self._depths[self._path.pop()].pop()
            self.end()


class _SelectorMatcher(NestingParser):
    """Record the range of text nodes contained in each selector match."""

    def __init__(self, selectors: Iterable[Selector]) -> None:
        super().__init__()
        self.texts: list[str] = []
        self.ranges: dict[Selector, list[list[int | None]]] = {}
        self._open: list[list[list[int | None]]] = []
        for selector in selectors:
            while selector:
                self.ranges[selector], selector = [], selector.inside

    def start(self, tag: str, attributes: Mapping[str, str]) -> None:
        tags = (None, tag)
        classes = (None, *attributes.get("class", "").split())
        matched = [
            ranges
            for (tag_name, css_class, scope), ranges in self.ranges.items()
            if tag_name in tags
            and css_class in classes
            and (not scope or self._first_is_open(scope))
        ]
        for ranges in matched:
            ranges.append([len(self.texts), None])
        self._open.append([ranges[-1] for ranges in matched])

    def end(self) -> None:
        for span in self._open.pop():
            span[1] = len(self.texts)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in ("script", "style"):
            self.texts.append(data)

    def _first_is_open(self, selector: Selector) -> bool:
        return any(end is None for _, end in self.ranges[selector][:1])


def select_in_page(
    html: str, selectors: Mapping[str, Selector]
) -> dict[str, list[str]]:
    """Compute the :func:`select_all` result for one page locally; useful for testing selectors."""
    matcher = _SelectorMatcher(selectors.values())
    matcher.read(html)
    return {
        name: [
            "".join(matcher.texts[start:end]).strip()
            for start, end in matcher.ranges[selector]
        ]
        for name, selector in selectors.items()
    }


def select_all(html: Column | str, selectors: Mapping[str, Selector]) -> Column:
    """Return a struct with the trimmed text of each named selector's matches, in document order.

    Each page is parsed once. Entities are decoded, and the contents of comments, scripts and
    styles are ignored. A null page has no matches.
    """
    schema = StructType(
        [StructField(name, ArrayType(StringType())) for name in selectors]
    )
    arrow_type = pa.struct([(name, pa.list_(pa.string())) for name in selectors])

    def select(pages: pa.Array) -> pa.Array:
        return pa.array(
            [select_in_page(p.as_py() or "", selectors) for p in pages], arrow_type
        )

    return arrow_udf(select, schema)(html)
