"""Buyer preferences: genre rankings, top categories by region and user score t-tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when, zeroifnull

from tallywell.functions.numbers import round_for_ranking
from tallywell.operators.profiling import group_stats
from tallywell.operators.ranking import with_rank
from tallywell.operators.reshape import (
    DIMENSION,
    explode_dimensions,
    to_long,
    union_all,
)
from tallywell.operators.significance import mean_ttest

REGIONS = ("na", "eu", "jp")
TOP_N = 5
# Each (column, group_a, group_b) entry selects two groups whose mean user scores are compared.
SCORE_COMPARISONS = (("platform", "XOne", "PC"), ("genre", "Action", "Sports"))


def genre_ranking(games: DataFrame) -> DataFrame:
    """Rank genres by total, median and mean sales to separate per-game sales from release volume."""
    measures = ["sum", "median", "mean"]
    stats = group_stats(games, ["genre"], "total_sales").withColumn(
        "sum", expr("n * mean")
    )
    ranked = _rank_by_value(
        to_long(stats, ["genre", "n"], measures), ["measure"], "genre"
    )
    wide_df = _pivot_sales_and_rank(ranked, ["genre", "n"], measures).withColumnRenamed(
        "n", "games"
    )
    return wide_df.select(
        "genre", "games", *(f"{m}_{c}" for c in ("sales", "rank") for m in measures)
    )


def regional_favourites(games: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank each region's top platforms and genres by mean sales, and all ratings by total sales."""
    is_rating = col("dimension") == "rating"
    sales_aggs = [
        when(is_rating, zeroifnull(F.sum(f"{region}_sales")))
        .otherwise(avg(f"{region}_sales"))
        .alias(region)
        for region in REGIONS
    ]
    by_category = explode_dimensions(games, ["platform", "genre", "rating"]).groupBy(
        *DIMENSION
    )
    long_df = to_long(by_category.agg(*sales_aggs), DIMENSION, REGIONS).dropna(
        subset="value"
    )
    ranked = _rank_by_value(long_df, ["dimension", "measure"], "dimension_value")
    top_categories = ranked.filter(is_rating | (col("rank") <= top_n))
    wide_df = _pivot_sales_and_rank(top_categories, DIMENSION, REGIONS)
    return wide_df.withColumnsRenamed(
        {"dimension": "facet", "dimension_value": "category"}
    )


def score_tests(
    games: DataFrame, comparisons: Sequence[tuple[str, str, str]] = SCORE_COMPARISONS
) -> DataFrame:
    """Run Student's t-test on mean user scores for each ``(column, a, b)`` comparison."""
    results = []
    for facet, a, b in comparisons:
        labels = [
            lit(facet).alias("facet"),
            lit(a).alias("group_a"),
            lit(b).alias("group_b"),
        ]
        result = mean_ttest(games, "user_score", col(facet) == a, col(facet) == b)
        results.append(result.select(*labels, "*"))
    return union_all(results)


def _rank_by_value(
    long_df: DataFrame, keys: Sequence[str], tiebreak_col: str
) -> DataFrame:
    return with_rank(
        long_df, keys, [round_for_ranking("value").desc(), tiebreak_col], "rank"
    )


def _pivot_sales_and_rank(
    ranked: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    pivoted = ranked.groupBy(*keys).pivot("measure", list(measures))
    return pivoted.agg(F.max("value").alias("sales"), F.max("rank").alias("rank"))
