"""Tests for quantiles, profiling, cleaning and correlation against NumPy and worked examples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallywell.operators import cleaning, correlation, profiling
from tallywell.operators.quantiles import SORT_LIMIT, frequencies, quantiles_from_counts
from tests.support import assert_rows_match, at, create_df

QUANTILES = {"low": 0, "p10": 0.1, "third": 1 / 3, "median": 0.5, "high": 1}


@pytest.mark.parametrize("sort_limit", [0, 499, SORT_LIMIT])
def test_quantiles_match_numpy(spark, sort_limit):
    rng = np.random.default_rng(1)
    groups = {
        "signed": rng.normal(size=500) * 10.0 ** rng.integers(-200, 200, 500),
        "narrow": 1.7e15 + rng.integers(0, 10**7, 500),
        "tied": rng.choice([-1.0, -0.0, 0.0, 5e-324, 2.0], 500),
        "single": np.array([4.0]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }
    rows = [(key, float(x)) for key, values in groups.items() for x in values]
    rows += [("single", None), ("single", math.nan), ("no values", None)]
    counts = frequencies(
        create_df(spark, rows, "key string, x double").repartition(5), ["key"], "x"
    )
    actual = quantiles_from_counts(counts, ["key"], QUANTILES, sort_limit).collect()
    assert {key: quantiles for key, *quantiles in actual} == {
        key: pytest.approx(
            np.quantile(values, list(QUANTILES.values())), rel=1e-13, abs=0
        )
        for key, values in groups.items()
    }


def test_bucketed_global_quantiles_handle_infinities(spark):
    df = create_df(spark, zip([-math.inf, 1.0, 2.0, 4.0, 8.0, math.inf]), "x double")
    probabilities = {"low": 0, "median": 0.5, "high": 1}
    actual = quantiles_from_counts(
        frequencies(df, [], "x"), [], probabilities, sort_limit=0
    )
    assert_rows_match(actual, [(-math.inf, 3.0, math.inf)])


def test_describe_preserves_precision_and_includes_all_null_columns(spark):
    rows = [(x, 1e9 + x, None, 5.0 if x == 1 else None) for x in (1, 2, 3, 10)]
    df = create_df(spark, rows, "x int, far double, none double, one double")
    stddev = float(np.std([1, 2, 3, 10], ddof=1))
    expected = [
        ("x", 4, 4.0, stddev, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("far", 4, 1e9 + 4, stddev, *(1e9 + q for q in (1, 1.75, 2.5, 4.75, 10))),
        ("none", 0, *[None] * 7),
        ("one", 1, 5.0, None, *[5.0] * 5),
    ]
    assert_rows_match(profiling.describe(df, df.columns), expected)


def test_value_at_iqr_fence_is_not_an_outlier(spark):
    rows = [("g", x) for x in (-9.0, 0.1, 0.2, 0.3, 0.6)]
    actual = profiling.box_stats(
        create_df(spark, rows, "g string, x double"), ["g"], "x"
    )
    assert_rows_match(actual, [("g", 5, 0.1, 0.2, 0.3, 0.1, 0.6, 1)])


def test_histogram_bin_edges(spark):
    df = create_df(
        spark, [(x, 3, None) for x in (0, 5, 10, 11)], "x int, same int, none int"
    )
    bin_specs = {
        "x": profiling.BinSpec(2, 0, 10),
        "same": profiling.BinSpec(2),
        "none": profiling.BinSpec(2),
    }
    expected = [("x", 0, 0, 5, 1), ("x", 1, 5, 10, 2)]
    expected += [("same", 0, 2.5, 3, 0), ("same", 1, 3, 3.5, 4)]
    assert_rows_match(profiling.histogram(df, bin_specs), expected)


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        ("User Id", "user_id"),
        ("userId", "user_id"),
        ("event.time", "event_time"),
        ("DeviceIDHash", "device_id_hash"),
        ("NA_sales", "na_sales"),
        ("cityCenters_nearest", "city_centers_nearest"),
        ("parks_around3000", "parks_around3000"),
    ],
)
def test_snake_case(raw, expected):
    assert cleaning.snake_case(raw) == expected


def test_renames_columns_and_casts_invalid_values_to_null(spark):
    raw_df = create_df(
        spark, [("7", "2025-03-09 02:30:00"), ("x", "never")], "`a.b` string, T string"
    )
    renamed_df = cleaning.normalize_columns(raw_df, {"T": "time"})
    typed_df = cleaning.conform_to_schema(
        renamed_df, {"time": "timestamp", "a_b": "int"}
    )
    assert_rows_match(typed_df, [(at("2025-03-09 02:30"), 7), (None, None)])


def test_mean_ratios_ignore_nulls_per_column(spark):
    flats = create_df(
        spark, [(20.0, 40.0), (None, 80.0), (40.0, 60.0)], "living double, total double"
    )
    ratios = cleaning.compute_mean_ratios(flats, ["living"], "total")
    imputed_df = cleaning.impute_by_ratio(flats, ratios, "total")
    assert_rows_match(imputed_df, [(20.0, 40.0), (40.0, 80.0), (40.0, 60.0)])


def test_status_is_name_of_first_failed_check(spark):
    status = cleaning.first_failure(
        {"low": col("x") > 0, "odd": col("x") % 2 == 0}, "ok"
    )
    cases = [(-1, "low"), (None, "low"), (3, "odd"), (4, "ok")]
    assert_rows_match(
        create_df(spark, [c[:1] for c in cases], "x int").select("x", status), cases
    )


@pytest.mark.parametrize("tile_width", [3, correlation.TILE_WIDTH])
def test_sparse_correlation_matrix_matches_dense(spark, tile_width):
    dense = np.random.default_rng(2).poisson([0.2, 1, 30], (200, 3))
    dense[0, 2] = 10**7
    rows = [(u, "abc"[c], int(n)) for (u, c), n in np.ndenumerate(dense) if n]
    rows += [(user, "constant", 3) for user in range(200)]
    counts = create_df(spark, rows, "user int, name string, n bigint").repartition(3)
    expected = [
        ("abc"[x], "abc"[y], r) for (x, y), r in np.ndenumerate(np.corrcoef(dense.T))
    ]
    names = [*"abc", "constant"]
    expected += [(x, y, None) for x in names for y in names if "constant" in (x, y)]
    actual = correlation.correlation_matrix(counts, "user", "name", "n", tile_width)
    assert_rows_match(actual, expected)
