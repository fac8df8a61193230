"""Tests for the license scan, checked against Dice coefficients computed for every template."""

from __future__ import annotations

import re
import textwrap
from itertools import pairwise

import pytest

from tallywell.llm import license_texts
from tallywell.llm.licenses import find_license_matches, scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_match


def dice(a, b):
    a, b = (set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (a, b))
    return 2 * len(a & b) / (len(a) + len(b))


def test_identifies_each_template_embedded_in_prose(spark, rng):
    templates = list(enumerate(license_texts.TEMPLATES))
    rows = [
        (n, f"{generate_prose(rng, 13)} {text} {generate_prose(rng, 20)}")
        for n, (_, text) in templates
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert_rows_match(
        result_df.drop("licenses"), [(n, name, 1.0) for n, (name, _) in templates]
    )


def test_size_bounds_do_not_prune_valid_matches(spark):
    words = [f"w{n}" for n in range(60)]
    templates = [(f"first {n}", " ".join(words[:n])) for n in (4, 16, 60)]
    rows = [(n, " ".join(words[:n])) for n in range(2, 61)]
    best_matches = [
        (n, *max((dice(text, t), name) for name, t in templates)) for n, text in rows
    ]
    result_df = find_license_matches(documents(spark, rows), templates).select(
        "doc_id", "dice", "license"
    )
    assert_rows_match(result_df, [row for row in best_matches if row[1] >= 0.8])


def test_detects_reworded_and_combined_notices(spark):
    customized_bsd = license_texts.BSD_3.replace(
        "the copyright holder", "Example Widgets Ltd"
    )
    texts = [
        textwrap.fill(customized_bsd, 50, initial_indent="/* ", subsequent_indent=" * ")
        + "\n */ int x;",
        "(c) 2020 Nobody. ALL RIGHTS RESERVED. Released under the MIT licence!",
        "The fish was released under the bridge, without a license of the city.",
        "\n".join([license_texts.MIT, license_texts.BSD_2, license_texts.ISC]),
    ]
    expected = [
        (
            0,
            "BSD-3-Clause",
            dice(customized_bsd, license_texts.BSD_3),
            ["BSD-3-Clause"],
        ),
        (1, "MIT", 1.0, ["LicenseRef-All-Rights-Reserved", "MIT"]),
        (2, None, None, []),
        (3, "BSD-2-Clause", 1.0, ["BSD-2-Clause", "ISC", "MIT"]),
    ]
    assert_rows_match(scan_licenses(documents(spark, enumerate(texts))), expected)


def test_handles_edge_case_rows_and_tied_templates(spark):
    rows = [
        (n, f"{text}\nfree for all" if n in (4, None) else text)
        for n, text, *_ in make_edge_case_rows()
    ]
    templates = [("B", "Free for all"), ("A", "free, for all"), ("C", "")]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), templates
    )
    unlicensed_rows = [(n, None, None, []) for n in (-7, 1, 2, 3, 5, 6)]
    assert_rows_match(
        result_df, [(4, "A", 1.0, ["A"]), (None, "A", 1.0, ["A"]), *unlicensed_rows]
    )


@pytest.mark.parametrize("templates", [license_texts.TEMPLATES, []])
def test_empty_input_returns_no_rows(no_docs, templates):
    assert scan_licenses(no_docs, templates).collect() == []
