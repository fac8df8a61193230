"""Tests for price quantiles, the price model, suspicious listings and the full price study."""

from __future__ import annotations

import bisect
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from tallywell.expected import expand_sql_references
from tallywell.plans.listings import prices, queries, valuation
from tallywell.plans.listings.review import run_listing_review
from tallywell.plans.listings.study import run_price_study
from tallywell.sources.datasets import Datasets
from tallywell.sources.delimited import export_delimited
from tests.support import (
    assert_rows_match,
    get_expected_rows,
    create_df,
    run_sql,
    write_dataset,
)

DEFAULT_LISTING = {
    "locality_name": queries.MAIN_CITY,
    "first_day_exposition": "2022-06-01T12:34:56",
    "city_centers_nearest": 12000.0,
    "last_price": 5e6,
    "total_area": 50.0,
    "rooms": 2,
    "floor": 3,
    "floors_total": 9.0,
}


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_approx_price_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    prices_by_locality = defaultdict(list)
    sql = "SELECT locality_name, last_price / total_area FROM $listings_clean WHERE total_area <> 0"
    for locality, price in sorted(run_sql(expand_sql_references(sql), data_dir)[1]):
        prices_by_locality[locality].append(price)
    quantiles = queries.price_quantiles_approx(spark, data_dir).collect()
    assert len(quantiles) == len(prices_by_locality) * len(prices.PRICE_BANDS)
    for locality, pct, n, price in quantiles:
        sorted_prices = prices_by_locality[locality]
        rank_tolerance = 0.01 * n + 1
        assert n == len(sorted_prices)
        assert sorted_prices.index(price) + 1 - rank_tolerance <= n * pct / 100
        assert n * pct / 100 <= bisect.bisect(sorted_prices, price) + rank_tolerance


def test_price_model_outperforms_median_rate_baseline_on_holdout(
    spark, store, sample, tmp_path
):
    rows = valuation.run_price_model(
        Datasets(spark, sample), store, queries.HOLDOUT_FROM
    ).collect()
    median_rate = statistics.median(
        r.last_price / r.total_area for r in rows if not r.holdout
    )
    holdout_rows = [row for row in rows if row.holdout]
    errors = {
        "model": statistics.median(
            abs(r.predicted_price / r.last_price - 1) for r in holdout_rows
        ),
        "baseline": statistics.median(
            abs(r.total_area * median_rate / r.last_price - 1) for r in holdout_rows
        ),
    }
    assert errors["model"] <= 0.6 * errors["baseline"]
    assert_rows_match(
        store.load("holdout_errors").select("method", "median_error"), errors.items()
    )

    outlier_listing = {
        **DEFAULT_LISTING,
        "locality_name": "Nowhere",
        "city_centers_nearest": 1e200,
    }
    sparse_listing = {"total_area": 1e-9, "first_day_exposition": "9999-01-01T00:00:00"}
    write_dataset(
        tmp_path, "listings", [DEFAULT_LISTING, outlier_listing, sparse_listing]
    )
    predictions = valuation.run_valuation(
        Datasets(spark, str(tmp_path)), store, store.root
    ).collect()
    assert all(
        0 < row.predicted_price < math.inf and row.kitchen_area for row in predictions
    )
    assert predictions[0].predicted_price == pytest.approx(
        DEFAULT_LISTING["last_price"], rel=0.25
    )


def test_holdout_prices_and_days_on_market_do_not_leak_into_model(
    spark, store, odd, tmp_path
):
    def collect_predictions(data_dir):
        predictions_df = valuation.run_price_model(
            Datasets(spark, data_dir), store, queries.HOLDOUT_FROM
        )
        return predictions_df.drop("last_price").collect()

    price_expr = (
        "IF(first_day_exposition >= '2024' AND last_price = 4e6, 2e7, last_price)"
    )
    overrides = {"last_price": expr(price_expr), "days_exposition": lit(1.0)}
    modified_df = Datasets(spark, odd).read("listings").withColumns(overrides)
    modified_df.write.parquet(str(tmp_path / "listings.parquet"))
    assert_rows_match(collect_predictions(str(tmp_path)), collect_predictions(odd))


def test_flags_injected_anomalies_with_low_overall_flag_rate(spark, sample):
    # These listings are synthetic test data.
    overrides_by_reason = {
        "": {},
        "underpriced": {"last_price": 5e5},
        "overpriced": {"last_price": 5e7},
        "no_area": {"total_area": 0.0},
        "parts_exceed_total_area": {"living_area": 40.0, "kitchen_area": 11.0},
        "floor_above_roof": {"floor": 10},
        "implausible_ceiling": {"ceiling_height": 100.0},
    }
    injected_df = create_df(
        spark,
        [
            {**DEFAULT_LISTING, **overrides}
            for overrides in overrides_by_reason.values()
        ],
        "listings",
    )
    raw_df = Datasets(spark, sample).read("listings").unionByName(injected_df)
    flagged_rows = valuation.suspicious_listings(raw_df).collect()
    reasons = [
        r.reasons
        for r in flagged_rows
        if getattr(r.first_day_exposition, "second", 0) == 56
    ]
    assert sorted(reasons) == sorted(filter(None, overrides_by_reason))
    assert len(flagged_rows) < 0.03 * raw_df.count()


def test_flags_underpriced_listing_with_null_date(spark, sample):
    # These listings are synthetic test data.
    undated_listing = {
        **DEFAULT_LISTING,
        "first_day_exposition": None,
        "total_area": 50.0625,
    }
    injected_df = create_df(
        spark, [undated_listing, {**undated_listing, "last_price": 1000.0}], "listings"
    )
    flagged_df = valuation.suspicious_listings(
        Datasets(spark, sample).read("listings").union(injected_df)
    )
    result_df = flagged_df.filter("total_area = 50.0625").select(
        "last_price", "reasons"
    )
    assert_rows_match(result_df, [(1000.0, "underpriced")])


def test_listing_review_counts_all_raw_values_including_null_and_non_finite(
    spark, store, tmp_path
):
    heights = [2.5, 2.5, None, math.nan, math.inf, -math.inf]
    write_dataset(
        tmp_path,
        "listings",
        [{**DEFAULT_LISTING, "ceiling_height": h} for h in heights],
    )
    raw_bins_df = run_listing_review(Datasets(spark, str(tmp_path)), store).filter(
        "stage = 'raw'"
    )
    assert {n for _, n in raw_bins_df.groupBy("measure").sum("listings").collect()} == {
        len(heights)
    }
    non_empty_bins_df = raw_bins_df.filter(
        "measure = 'ceiling_height' AND listings > 0"
    ).drop("stage", "measure")
    sentinel_bins = [
        (bin_index, None, None, n) for bin_index, n in ((-2, 2), (-1, 1), (10, 1))
    ]
    assert_rows_match(non_empty_bins_df, [(5, 2.5, 2.6, 2), *sentinel_bins])
    summary_df = store.load("raw_summary").filter(
        "measure IN ('ceiling_height', 'rooms')"
    )
    assert_rows_match(
        summary_df.select("n", "missing", "median"), [(4, 2, 2.5), (6, 0, 2.0)]
    )


def test_price_study_writes_all_tables_from_tsv(spark, store, odd, tmp_path):
    raw_df = Datasets(spark, odd).read("listings")
    export_delimited(raw_df, str(tmp_path / "listings.tsv"), sep="\t")
    run_price_study(Datasets(spark, str(tmp_path)), store, queries.MAIN_CITY)
    reference_queries = {
        "listings": "featured_listings",
        "cleaning_audit": "listing_cleaning_audit",
        "summary_stats": "listing_summary_stats",
        "histograms": "listing_histograms",
        "top_localities": "top_localities",
        "price_by_distance": "price_by_distance",
        "price_factors": "flat_price_study",
    }
    for table, query_name in reference_queries.items():
        assert_rows_match(store.load(table), get_expected_rows(query_name, odd))
    assert store.load("null_profile").count() == 22 + 28
