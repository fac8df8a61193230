"""Test significance tests, drop detection and regression against worked examples."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tallywell.operators.regression import fit_linear, fit_logistic
from tallywell.operators.seasonal import score_drops
from tallywell.operators.significance import group_ztest, mean_ttest, proportion_ztest
from tallywell.sources.models import load_model, save_model
from tests.support import assert_rows_match, at, create_df


def test_proportion_ztest(spark):
    counts = [(30, 100, 20, 100), (0, 0, 1, 2), (0, 5, 0, 5), (5, 5, 7, 7)]
    df = create_df(spark, counts, "ha int, na int, hb int, nb int")
    actual = proportion_ztest(df, *df.columns, alpha=0.2).select(
        "z", "p_value", "significant"
    )
    expected_row = (math.sqrt(8 / 3), math.erfc(math.sqrt(4 / 3)), True)
    assert_rows_match(actual, [expected_row, *[(None, None, False)] * 3])


def test_mean_ttest_uses_pooled_variance(spark):
    samples = {
        "worked": ([1, 3, None], [2, 8]),
        "one against two": ([5], [1, 3]),
        "constant": ([0.1] * 7, [0.7] * 7),
        "empty side": ([], [1, 2]),
    }
    rows = [
        (k, side, x)
        for k, groups in samples.items()
        for side in (0, 1)
        for x in groups[side]
    ]
    df = create_df(spark, rows, "name string, side int, x double").repartition(3)
    actual = mean_ttest(df, "x", col("side") == 0, col("side") == 1, ["name"])
    expected = [
        ("worked", -3 / math.sqrt(10), 1 - math.sqrt(9 / 29)),
        ("one against two", math.sqrt(3), 1 / 3),
        ("constant", None, None),
        ("empty side", None, None),
    ]
    assert_rows_match(actual.select("name", "t", "p_value"), expected)


def test_alerts_only_on_drops_beyond_three_standard_deviations(spark):
    today = at("2025-03-10 09:00")
    baseline = {14: 5000, 13: 90, 5: None, 2: 100, 1: 110}
    series = {str(value): {**baseline, 0: value} for value in (69, 70, 200)} | {
        "new": {1: 99, 0: 1}
    }
    rows = [
        (k, today - timedelta(d), v)
        for k, points in series.items()
        for d, v in points.items()
    ]
    rows.append(("69", today - timedelta(days=1, minutes=15), 1))
    history = create_df(spark, rows, "series string, time timestamp, n int")
    scores = score_drops(history, "time", ["n"], ["series"]).filter(
        col("time") == today
    )
    expected = [
        ("69", 3, 70.0, -31.0, True),
        ("70", 3, 70.0, None, False),
        ("200", 3, 70.0, None, False),
        ("new", 1, None, None, False),
    ]
    columns = ["series", "baseline_points", "lower_bound", "deviation_pct", "is_alert"]
    assert_rows_match(scores.select(columns), expected)


def test_saved_linear_model_handles_unseen_categories_and_missing_values(spark, store):
    offsets = {"a": 1, "b": 3}
    rows = [
        (town, x, 2.0 * x + offset)
        for town, offset in offsets.items()
        for x in range(-50, 51)
    ]
    train_df = create_df(spark, rows, "town string, x int, y double")
    save_model(store, "model", fit_linear(train_df, ["x", "1"], ["town"], col("y")))
    cases = [
        ("a", 10.0, 21.0),
        ("b", None, 3.0),
        ("new", 0.0, 2.0),
        (None, math.inf, 2.0),
    ]
    test_df = create_df(spark, cases, "town string, x double, y double")
    scored = load_model(store, "model").apply(test_df, "guess").collect()
    assert [row.guess for row in scored] == pytest.approx(
        [row.y for row in scored], abs=0.01
    )


def test_logistic_model_recovers_coefficients(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=4000)
    labels = rng.random(4000) < 1 / (1 + np.exp(1 - 1.5 * x))
    rows = zip("a" * 4000, x.tolist(), labels.tolist())
    df = create_df(spark, rows, "c string, x double, y boolean")
    model = fit_logistic(df, ["x"], ["c"], col("y"))
    assert (model.intercept, model.weights["x"]) == pytest.approx((-1, 1.5), abs=0.15)


@pytest.mark.parametrize("fit", [fit_linear, fit_logistic])
@pytest.mark.parametrize(
    "rows", [[(1, 1)], [(1, 0), (2, 0)], [(1, 0), (2, 1)], [(3, 0), (3, 1)]]
)
def test_degenerate_training_data_yields_finite_predictions(spark, fit, rows):
    df = create_df(spark, rows, "x int, y int").withColumn("c", lit("a"))
    scored = fit(df, ["x"], ["c"], col("y")).apply(df, "guess")
    assert all(math.isfinite(row.guess) for row in scored.collect())


def test_load_model_raises_when_missing(store):
    with pytest.raises(FileNotFoundError):
        load_model(store, "absent")


def test_group_ztest_rejects_overlapping_groups(spark):
    users, user_id = spark.range(10), col("id")
    result = group_ztest(users, user_id < 4, user_id >= 4, user_id % 3 == 0)
    assert result.first()[:6] == (4, 2, 0.5, 6, 2, 1 / 3)
    with pytest.raises(SparkRuntimeException, match="share users"):
        group_ztest(users, user_id <= 4, user_id >= 4, user_id % 3 == 0).collect()
