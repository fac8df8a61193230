"""Platform-level sales, lifespan and review score statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import percent, ratio
from tallywell.operators.correlation import correlate
from tallywell.operators.joins import with_scalar_columns, with_group_totals
from tallywell.operators.profiling import box_stats
from tallywell.operators.quantiles import QUARTILES, quantiles
from tallywell.plans.games.catalogue import PLANNING_FROM_YEAR
from tallywell.session import materialize

YEAR = "year_of_release"


def yearly_sales(games: DataFrame, since: int = PLANNING_FROM_YEAR) -> DataFrame:
    """Aggregate releases and sales by platform and year, with market releases and sales share."""
    platform_year_totals = games.groupBy(YEAR, "platform").agg(
        count("*").alias("releases"), *sum_columns(["total_sales"])
    )
    market_aggs = {
        "year_releases": F.sum("releases"),
        "year_sales": F.sum("total_sales"),
    }
    return (
        with_group_totals(materialize(platform_year_totals), [YEAR], market_aggs)
        .dropna(subset="platform")
        .withColumn("sales_pct", percent("total_sales", "year_sales"))
        .withColumn("recent", col(YEAR) >= since)
        .drop("year_sales")
    )


def lifespans(games: DataFrame) -> DataFrame:
    """Return each platform's years with a release, their distribution and new platforms per year."""
    platform_years = materialize(games.select("platform", YEAR).distinct())
    platforms = (
        platform_years.dropna(subset="platform")
        .groupBy("platform")
        .agg(
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            count("*").alias("active_years"),
        )
    )
    quartiles = {
        f"{name}_years": probability for name, probability in QUARTILES.items()
    }
    market_stats = platform_years.agg(
        ratio(count("platform"), count_distinct("platform")).alias("mean_years"),
        ratio(count_distinct("platform"), count_distinct(YEAR)).alias(
            "platforms_per_year"
        ),
    )
    with_quartiles = with_scalar_columns(
        platforms, quantiles(platforms, [], "active_years", quartiles)
    )
    return with_scalar_columns(with_quartiles, market_stats).select(
        *platforms.columns, "mean_years", *quartiles, "platforms_per_year"
    )


def sales_boxplot_stats(games: DataFrame) -> DataFrame:
    """Compute box plot statistics of worldwide sales per game for each platform."""
    stats = box_stats(games.dropna(subset="platform"), ["platform"], "total_sales")
    return stats.withColumnRenamed("n", "games")


def score_correlations(games: DataFrame) -> DataFrame:
    """Compute the correlation of critic and user scores with sales for each platform."""
    valid_games = games.dropna(subset="platform")
    correlations = correlate(
        valid_games, ["critic_score", "user_score"], "total_sales", ["platform"]
    )
    return correlations.withColumnRenamed("measure", "score")
