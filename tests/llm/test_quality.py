"""Tests for text statistics, risk-controlled quality rules and the gradient-boosted classifier."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywell.llm import classifier, rules
from tallywell.llm.boosting import BoostingParams, fit_boosted_trees
from tallywell.llm.statistics import count_texts
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_match, create_df

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
TEXT_FRAGMENTS = [
    "a ",
    "a a a a ",
    "b\n",
    "é#",
    "\n",
    " ",
    "\r",
    "\xa0",
    "<😀>",
    "a long word" * 3,
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
EDGE_CASE_LABELS = [
    (None, 1),
    (1, None),
    (2, 0),
    (4, 1),
    (5, 1),
    (5, 0),
    (6, 0),
    (99, 1),
]


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_text_counts_match_reference(texts):
    counts = count_texts(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_COUNT_COLUMNS))) == list(
        map(reference_base_counts, texts)
    )


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 59), (1, 10), (7, 200), (400, 1000)]
)
def test_clopper_pearson_upper_bound_inverts_binomial_cdf(failures, trials):
    p = rules.clopper_pearson_upper_bound(failures, trials, 0.01)
    tail = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.01)


def test_calibration_bounds_false_rejection_rate_per_stratum(spark, rng):
    def generate_formula_text():
        return generate_prose(rng, 60).replace(" ", "*** ", rng.randrange(40))

    def generate_noisy_text():
        return generate_prose(rng, 60).replace(" ", "### ", 25)

    doc_specs = [
        ("en", 1, lambda: generate_prose(rng, 60)),
        ("en", 0, generate_noisy_text),
        (None, 1, generate_formula_text),
    ]
    doc_specs += [(None, 0, generate_noisy_text), (None, 0, generate_noisy_text)]
    ground_truth = {n: doc_specs[n // 2 % len(doc_specs)] for n in range(3000)}
    rows = [
        (n, generate_text(), lang)
        for n, (lang, _, generate_text) in ground_truth.items()
    ] + [(-1, generate_noisy_text(), "rare")]
    labels = create_df(
        spark,
        [(n, ground_truth[n][1]) for n in range(0, 3000, 2)] + [(-1, 0)],
        LABELS_SCHEMA,
    )
    metrics_df = rules.measure(documents(spark, rows))
    thresholds = rules.calibrate_thresholds(metrics_df, labels)

    by_stratum = {row.stratum: row for row in thresholds.collect()}
    assert by_stratum["en"].cutoffs.symbol_share < 0.25
    assert by_stratum["en"].risk_bound == pytest.approx(
        rules.clopper_pearson_upper_bound(0, 300, 0.05 / 3)
    )
    assert by_stratum[None].level < by_stratum["en"].level
    assert (by_stratum["rare"].pooled, by_stratum["rare"].level) == (True, 0)
    rejected_holdout_rows = (
        rules.apply_quality_rules(metrics_df, thresholds)
        .filter("doc_id % 2 = 1 AND NOT kept")
        .collect()
    )
    rejection_counts = Counter(
        ground_truth[row.doc_id][:2] for row in rejected_holdout_rows
    )
    assert (rejection_counts["en", 0], rejection_counts["en", 1]) == (300, 0)
    assert rejection_counts[None, 1] <= 0.05 * 300


def test_quality_rules_handle_edge_case_rows(spark, odd_docs):
    metrics_df = rules.measure(odd_docs)
    result_df = rules.apply_quality_rules(
        metrics_df,
        rules.calibrate_thresholds(
            metrics_df, create_df(spark, EDGE_CASE_LABELS, LABELS_SCHEMA)
        ),
    )
    expected = [
        (row[0], *reference_base_counts(row[1]), len(split_words(row[1])) >= 20)
        for row in make_edge_case_rows()
    ]
    assert_rows_match(result_df.select("doc_id", *BASE_COUNT_COLUMNS, "kept"), expected)


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(2).random((3000, 3))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > 0.6)).astype(float)
    model = fit_boosted_trees(
        rows[:2000], labels[:2000], BoostingParams(trees=30, depth=3)
    )
    scores = model.predict(rows[2000:])
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.98

    for row, score in zip(rows[2000:2020], scores):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_classifier_trained_on_sample_generalizes_and_ignores_row_order(spark, rng):
    rows = [
        (
            n,
            (generate_prose if n % 3 else generate_low_quality_text)(
                rng, rng.randrange(20, 90)
            ),
        )
        for n in range(600)
    ]
    docs = documents(spark, rows)
    labels = [(n, int(n % 3 > 0)) for n in range(400)]

    def train_and_score(docs, labels):
        model = classifier.train_classifier(
            docs, create_df(spark, labels, LABELS_SCHEMA), max_rows=100
        )
        return classifier.score_documents(docs, model).collect()

    scores = train_and_score(docs, labels)
    assert all(row.predicted == (row.doc_id % 3 > 0) for row in scores)
    assert_rows_match(train_and_score(docs.repartition(3), labels[::-1]), scores)


def test_classifier_handles_edge_case_rows(spark, odd_docs):
    model = classifier.train_classifier(
        odd_docs, create_df(spark, EDGE_CASE_LABELS, LABELS_SCHEMA)
    )
    scores = classifier.score_documents(odd_docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 < row.score < 1 for row in scores)
    assert_rows_match(
        classifier.filter_accepted(odd_docs, model, accept_from=0), odd_docs.collect()
    )


def test_rules_and_classifier_handle_empty_input(spark, no_docs):
    empty_labels = create_df(spark, [], LABELS_SCHEMA)
    metrics_df = rules.measure(no_docs)
    assert (
        rules.apply_quality_rules(
            metrics_df, rules.calibrate_thresholds(metrics_df, empty_labels)
        ).collect()
        == []
    )
    model = classifier.train_classifier(no_docs, empty_labels)
    assert classifier.filter_accepted(no_docs, model).collect() == []
    scores = classifier.score_documents(documents(spark, [(1, None)]), model)
    assert_rows_match(scores, [(1, 0.5, 1)])
