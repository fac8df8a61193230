"""Tests for user score t-tests, the sales forecast and the end-to-end market study."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallywell.plans.games import forecast, hits, queries
from tallywell.plans.games.catalogue import SALES
from tallywell.plans.games.study import run_market_study
from tallywell.sources.datasets import Datasets
from tallywell.sources.delimited import export_delimited
from tests.brute_force import student_t_p_value
from tests.support import (
    assert_rows_match,
    get_sample_data_dir,
    get_expected_rows,
    create_df,
)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_user_score_ttests_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for row in get_expected_rows("user_score_t_statistics", data_dir):
        p_value = student_t_p_value(row[-1], row[3] + row[4] - 2)
        expected.append((*row, p_value, p_value < 0.05))
    assert_rows_match(queries.user_score_ttests(spark, data_dir), expected)


def test_forecast_follows_lifecycle_of_earlier_platforms(spark):
    sales_by_age = [10.0, 30.0, 40.0, 20.0]
    launch_years = {
        "gone": 2000,
        "fading": 2007,
        "peaking": 2008,
        "rising": 2009,
        "new": 2010,
    }
    rows = [
        (platform, genre, launch_year + age, sales * share)
        for platform, launch_year in launch_years.items()
        for age, sales in enumerate(sales_by_age)
        for genre, share in (("Action", 0.75), ("Quest", 0.25))
    ]
    sales_df = create_df(
        spark, rows, "platform string, genre string, year int, sales double"
    )
    forecast_df = forecast.forecast_sales(sales_df, base_year=2010)
    expected = [row for row in rows if row[2] == 2011]
    expected += [("fading", genre, 2011, 0.0) for genre in ("Action", "Quest")]
    assert_rows_match(
        forecast_df.select("platform", "genre", "forecast_year", "forecast_sales"),
        expected,
    )


def test_forecast_outperforms_naive_baseline_in_backtest(spark):
    results = queries.sales_forecast_backtest(
        spark, get_sample_data_dir("sf0.1")
    ).collect()
    assert len(results) == forecast.BACKTEST_YEARS
    assert sum(r.forecast_error for r in results) < sum(
        r.no_change_error for r in results
    )


def test_backtest_includes_sales_of_unseen_platforms(spark):
    rows = [("old", "Quest", year, 10.0) for year in range(2000, 2009)]
    rows.append(("new", "Quest", 2008, 30.0))
    sales_df = create_df(
        spark, rows, "platform string, genre string, year int, sales double"
    )
    assert_rows_match(
        forecast.backtest(sales_df, years=1), [(2008, 40.0, 30.0, 10.0, 0.75, 0.75)]
    )


def test_hit_model_ranks_holdout_games_without_target_leakage(spark, store, tmp_path):
    inputs = Datasets(spark, get_sample_data_dir("sf0.1"))
    scores_df = hits.run_hit_model(inputs, store, queries.HOLDOUT_YEAR)
    holdout_rows = scores_df.filter("holdout").collect()
    hit_scores, non_hit_scores = (
        np.array([r.score for r in holdout_rows if r.hit == hit])
        for hit in (True, False)
    )
    auc = np.mean(np.sign(hit_scores[:, None] - non_hit_scores) + 1) / 2
    assert auc >= 0.75 and store.load("holdout_quality").first().auc == pytest.approx(
        auc, abs=0.01
    )
    assert store.load("influence").filter("influence > 0").count() == 5

    zero_sales_df = inputs.read("games").withColumns(dict.fromkeys(SALES, lit(0.0)))
    zero_sales_df.write.parquet(str(tmp_path / "games.parquet"))
    rescored_df = hits.run_game_scoring(
        Datasets(spark, str(tmp_path)), store, store.root
    )
    assert rescored_df.exceptAll(scores_df.select(rescored_df.columns)).isEmpty()


def test_market_study_writes_all_tables_from_csv(spark, store, sample, tmp_path):
    export_delimited(Datasets(spark, sample).read("games"), str(tmp_path / "games.csv"))
    run_market_study(Datasets(spark, str(tmp_path)), store)
    reference_queries = {
        "games": "games_clean",
        "platform_yearly_sales": "platform_yearly_sales",
        "platform_lifespans": "platform_lifespan",
        "platform_sales_boxes": "platform_sales_box_stats",
        "score_correlations": "score_sales_correlation",
        "genre_ranking": "genre_ranking",
        "regional_favourites": "game_market_study",
    }
    for table, query_name in reference_queries.items():
        assert_rows_match(store.load(table), get_expected_rows(query_name, sample))
    assert (store.load("null_profile").count(), store.load("score_tests").count()) == (
        11,
        2,
    )
