"""Tests for HTML extraction. All test pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from tallywell.functions.markup import Selector, select_all, select_in_page
from tallywell.functions.tags import (
    get_attribute,
    decode_char_references,
    extract_start_tags,
)
from tallywell.plans.web import places, vacancies
from tests.support import assert_rows_match, create_df, run_sql

NOTE_SELECTOR = Selector(css_class="note")
NESTED_SELECTOR = Selector("p", inside=Selector("div", "box"))


@pytest.mark.parametrize(
    ("page", "selector", "expected"),
    [
        (
            "<B CLASS=note>a</b><i class='x note y'>b</I><u class=notes>c</u>",
            NOTE_SELECTOR,
            ["a", "b"],
        ),
        ('<b data-class="note">a</b><b title="class=note">b</b>', NOTE_SELECTOR, []),
        (
            '<b title="1>0" class="note"> a &amp;lt; <!-- x -->b\n</b>',
            NOTE_SELECTOR,
            ["a &lt; b"],
        ),
        (
            "<div class=note>a<div class=note>b</div>c</div>d",
            NOTE_SELECTOR,
            ["abc", "b"],
        ),
        ("<div><span class=note>a</div>b", NOTE_SELECTOR, ["a"]),
        ("<span class=note>a</div>b</span>c", NOTE_SELECTOR, ["ab"]),
        ("<b class=note>1 < 2<br>&am<i>p;</i>", NOTE_SELECTOR, ["1 < 2&amp;"]),
        ("<b class=note></b><img class=note>text", NOTE_SELECTOR, ["", ""]),
        (
            "<script>'<b class=note>a</b>'</SCRIPT><!-- <b class=note>b</b>",
            NOTE_SELECTOR,
            [],
        ),
        ("<b class=note>a<style>b{}</style>c</b>", NOTE_SELECTOR, ["ac"]),
        ("<ul><li class=note>a<li class=note>b</ul>c", NOTE_SELECTOR, ["a", "b"]),
        (
            "<ul><li class=note><b>good<li class=note>bad",
            NOTE_SELECTOR,
            ["good", "bad"],
        ),
        ("<ul><li class=note>a<ul><li>b</ul>c<li>d</ul>", NOTE_SELECTOR, ["abc"]),
        (
            "<dl><dt class=note>Mon<dd>9-5<dt>Tue<dd class=note>9-6</dl>x",
            NOTE_SELECTOR,
            ["Mon", "9-6"],
        ),
        (
            "<table><tr><th class=note>a<td class=note><i>b<tr><td>c",
            NOTE_SELECTOR,
            ["a", "b"],
        ),
        ("<div class=box><p><b>two<p>three", NESTED_SELECTOR, ["two", "three"]),
        (
            "<p>0<div class=box><div><p>1</div><pre>x</pre><p>2<p></div><p>3",
            NESTED_SELECTOR,
            ["1", "2", ""],
        ),
        ("<div class=box></div><div class=box><p>1</p></div>", NESTED_SELECTOR, []),
        ("<p>1</p>", NESTED_SELECTOR, []),
    ],
)
def test_selector_extracts_matching_text(page, selector, expected):
    assert select_in_page(page, {"found": selector}) == {"found": expected}


FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!--",
    "-->",
    "<![",
    "'",
    '"',
    "=",
    "&#",
    "9" * 5000,
    ";",
    " ",
    "a",
]
FRAGMENTS += ["<a href", "<p", "<div class=box>", "</div>", "<script>", " class=note"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_does_not_raise(page):
    select_in_page(page, {"notes": NOTE_SELECTOR, "boxed": NESTED_SELECTOR})


@pytest.mark.parametrize(
    "piece", ["<div>", "</p>", "<a href=", "<!--", "<script>", "<a b='c' "]
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    select_in_page(
        "<div class=box>" + piece * 100_000,
        {"notes": NOTE_SELECTOR, "boxed": NESTED_SELECTOR},
    )
    assert time.perf_counter() - start_time < 10


class _ReferenceTreeParser(HTMLParser):
    """Reference implementation that builds an element tree with the standard library parser."""

    def __init__(self, page):
        super().__init__()
        self.path = [("", {}, [])]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = (tag, dict(attrs), [])
        self.path[-1][2].append(node)
        if tag not in ("meta", "link", "br"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node[0] == tag]
        del self.path[max(depths, default=len(self.path)) :]

    def handle_data(self, data):
        if self.path[-1][0] not in ("script", "style"):
            self.path[-1][2].append(data)

    def below(self, node):
        for child in node[2]:
            yield child
            yield from () if isinstance(child, str) else self.below(child)

    def find(self, selector):
        roots = self.find(selector.inside)[:1] if selector.inside else self.path[:1]
        nodes = [
            n for root in roots for n in self.below(root) if not isinstance(n, str)
        ]
        return [
            (tag, attributes, children)
            for tag, attributes, children in nodes
            if selector.tag in (None, tag)
            and selector.css_class in (None, *attributes.get("class", "").split())
        ]

    def values(self, selector):
        texts = (
            [t for t in self.below(n) if isinstance(t, str)]
            for n in self.find(selector)
        )
        return ["".join(text_nodes).strip() for text_nodes in texts]


def test_stored_page_text_matches_reference_parser(sample):
    selectors = {
        name: Selector(css_class=name) for name in places.CARD_CLASSES.values()
    }
    selectors |= vacancies.SELECTORS
    for (page,) in run_sql(
        "SELECT html FROM stored_pages WHERE html IS NOT NULL", sample
    )[1]:
        tree = _ReferenceTreeParser(page)
        assert select_in_page(page, selectors) == {
            n: tree.values(s) for n, s in selectors.items()
        }


def test_null_page_has_no_matches(spark):
    pages = create_df(spark, [("<b class=note>é</b>",), (None,)], "html string")
    assert_rows_match(
        pages.select(select_all("html", {"notes": NOTE_SELECTOR})["notes"]),
        [(["é"],), ([],)],
    )


def collect_attribute_values(spark, pages, tag, attribute):
    raw_values = transform(
        extract_start_tags("html", tag),
        lambda start_tag: get_attribute(start_tag, attribute),
    )
    decoded = transform(raw_values, decode_char_references)
    return [
        values
        for (values,) in create_df(spark, zip(pages), "html string")
        .select(decoded)
        .collect()
    ]


def test_extracts_and_decodes_start_tag_attributes(spark):
    hrefs_by_page = {
        "<a href='?a=1&amp;b&region=2'><a id=1><A HREF = x/y>": [
            "?a=1&b&region=2",
            None,
            "x/y",
        ],
        '<a title="1>0 href=no" data-href=no href="é&#233;&#xE9;&eacute;&#128512;">': [
            "éééé😀"
        ],
        '<a href="&amp;lt;&nope;&#xD800;&#99999999;" href=2>': [
            "&lt;&nope;&#xD800;&#99999999;"
        ],
        "<!-- <a href=1> --><script><a href=2></SCRIPT><b title='<a href=3>'><abbr href=4>": [],
        "<a href><a href=''>": ["", ""],
        "<a " + "b='c' " * 100_000 + "href=far>" + "<!--" * 100_000: ["far"],
        None: None,
    }
    assert collect_attribute_values(spark, hrefs_by_page, "a", "href") == list(
        hrefs_by_page.values()
    )


@pytest.mark.parametrize(
    ("tag", "name"), [("a", "href"), ("link", "href"), ("meta", "content")]
)
def test_stored_page_attributes_match_reference_parser(spark, sample, tag, name):
    pages = [
        page or "" for (page,) in run_sql("SELECT html FROM stored_pages", sample)[1]
    ]
    expected = [
        [node[1].get(name) for node in _ReferenceTreeParser(page).find(Selector(tag))]
        for page in pages
    ]
    assert collect_attribute_values(spark, pages, tag, name) == expected
