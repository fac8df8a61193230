"""Tests for site-level main text extraction. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywell.llm.outline import parse_outline
from tallywell.llm.style_tree import extract_main_text
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_rows_match, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
MENU = "<a href=/a>Home</a> <a href=/b>{other}</a>"
# HTML template per site. {fixed} is identical on every page, and {other} is unique to each page.
TEMPLATES = {
    "nameless": f"<div>{MENU}</div><div>{{fixed}}</div><div><h1>{{title}}</h1>{{body}}</div><p>end",
    "shifting": "{banner}<div>{other}</div><div><h1>{title}</h1>{body}</div><div>{fixed}</div>",
    "tables": "<table><tr><td>{fixed}<td><b>{title}</b>{body}<tr><td>About us</table>",
    "meaningless": "<div class=q><div class=t><h1>{title}</h1></div><div class=u>{body}"
    "<div class=v>{fixed}</div></div><div class=w><article>{other}</article></div></div>",
    "semantic": "<header><h1>Site</h1></header><main><article><header><h1>{title}</h1></header>"
    "<span class=ad-slot>{other}</span>{body}<form>{other}</form></article><section id=comments>"
    "<article>{other} {other} {other} {other}</article></section></main><aside>{other}</aside>",
    "misnamed": "<form><div class=has-sidebar><div class=sidebar>{other}</div>"
    "<div id=post-{number}><header class=post-header><h1>{title}</h1></header>{body}</div></form>",
}
FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!--",
    "<![",
    "&#",
    "9" * 5000,
    "<p",
    "<div class=ad>",
    "</div>",
    "a",
]
FRAGMENTS += [
    "<script>",
    "<table><td>",
    "<li>",
    "</p>",
    "<svg/>",
    "<h1 hidden>",
    "</body>",
]


def page(rng, page_id, host, template, boilerplate):
    title, paragraphs = generate_prose(rng, 5), [
        generate_prose(rng, 30) for _ in range(rng.randint(1, 4))
    ]
    paragraphs += ["A line that half of the articles end with."] * (page_id % 2)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    extra_fields = {
        "other": generate_prose(rng, 12),
        "banner": "<div>Spring sale!</div>" * rng.randrange(2),
    }
    html = template.format(
        title=title, body=body, fixed=boilerplate, number=page_id, **extra_fields
    )
    url = rng.choice(
        [f"http://{host}.example/{page_id}", f"HTTPS://{host.upper()}.example:443"]
    )
    return (page_id, url, html), " ".join([title, *paragraphs])


@pytest.mark.parametrize("huge", [False, True])
def test_removes_boilerplate_per_site(spark, rng, request, huge):
    if huge:
        request.getfixturevalue("too_large_to_broadcast")
    boilerplate, sites = generate_prose(rng, 150), [*TEMPLATES.items()] * 25
    sites += [(f"single-{name}", TEMPLATES[name]) for name in ("semantic", "misnamed")]
    cases = [
        page(rng, 100 + n, host, template, boilerplate)
        for n, (host, template) in enumerate(sites)
    ]
    cases.append(
        (
            (
                1,
                "http://nameless.example",
                f"<div></div><div>{boilerplate}</div><p>end",
            ),
            "",
        )
    )
    result_df = extract_main_text(
        create_df(spark, [row for row, _ in cases], PAGES_SCHEMA)
    )
    assert_rows_match(result_df, [(*row[:2], text) for row, text in cases])


def test_extract_main_text_handles_edge_case_pages(spark, rng):
    long_text = generate_prose(rng, 250_000)
    duplicate_text = generate_prose(rng, 30)
    cases = [
        ((1, "http://a.example", None), ""),
        ((2, "http://a.example", ""), ""),
        (
            (None, None, "a<b>b</b>c &amp;lt; &#233;&nbsp;\n x<br>y</p>z"),
            "abc &lt; é x y z",
        ),
        (
            (
                3,
                "",
                "<title>t</title><script>'</p>'</script><!-- c --><i hidden>h</i><p>a",
            ),
            "a",
        ),
        ((4, "http://b.example", "<div>" * 3000 + long_text), long_text),
        *[
            (
                (
                    5,
                    "http://c.example",
                    f"<nav>menu</nav><div><p>{duplicate_text}</div>",
                ),
                duplicate_text,
            )
        ]
        * 30,
    ]
    pages = with_conflicting_columns(
        create_df(spark, [row for row, _ in cases], PAGES_SCHEMA)
    )
    assert_rows_match(
        extract_main_text(pages), [(*row[:2], text) for row, text in cases]
    )


def test_extract_main_text_handles_empty_input(spark):
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).collect() == []


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_parse_outline_returns_valid_tree_for_arbitrary_markup(html):
    nodes, blocks = parse_outline("site", html)
    assert all(node[1] < index for index, node in enumerate(nodes))
    assert all(node_index < len(nodes) and text for node_index, text, _ in blocks)
