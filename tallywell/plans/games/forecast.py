"""Forecast of next year's sales by platform and genre.

A platform's sales follow a life cycle of growth, maturity and decline. A trend fitted to its own
short history would miss the turning point, so growth is estimated from all platforms at the same
stage. Several stage definitions are averaged, each weighted by its inverse error on the years
before the forecast. The platform total is then allocated by its recent genre mix.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import ratio, round_for_ranking
from tallywell.operators.joins import lookup_join, mark_exists, with_group_totals
from tallywell.operators.reshape import union_all
from tallywell.session import materialize, run_concurrently

MIX_YEARS = 3
BACKTEST_YEARS = 3
# Parameter grid for the stages: how many years a platform is rising after launch, and the share
# of its peak annual sales below which it is declining.
RISING_YEARS = [1, 2, 3]
DECLINE_SHARES = [0.25, 0.5, 0.75, 1.0]
_STAGE_PARAM_COLUMNS = ["rising_years", "decline_share"]
# Epsilon added to the error to avoid division by zero on a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-12


def aggregate_sales(games: DataFrame) -> DataFrame:
    """Sum ``sales`` per platform, genre and release ``year``, and materialize the result."""
    sales = games.selectExpr(
        "platform", "genre", "year_of_release AS year", "total_sales AS sales"
    )
    return materialize(
        sales.dropna().groupBy("platform", "genre", "year").agg(*sum_columns(["sales"]))
    )


def forecast_sales(cells: DataFrame, base_year: int | None = None) -> DataFrame:
    """Forecast the year after ``base_year`` (by default the latest), ignoring any later data."""
    base_year_col = lit(base_year or cells.agg(F.max("year")).first()[0]).cast("int")
    history = cells.filter(col("year") <= base_year_col)
    annual_sales = history.groupBy("platform", "year").agg(*sum_columns(["sales"]))
    platform_growth = _with_growth(
        materialize(_with_stage(annual_sales)), base_year_col
    )

    genre_mix = history.filter(col("year") > base_year_col - MIX_YEARS).groupBy(
        "platform", "genre"
    )
    genre_mix = genre_mix.agg(
        F.sum("sales").alias("recent"),
        F.sum(when(col("year") == base_year_col, col("sales")).otherwise(0)).alias(
            "last_year_sales"
        ),
    )
    genre_mix = with_group_totals(
        genre_mix, ["platform"], {"platform_recent": F.sum("recent")}
    )
    genre_share = zeroifnull(ratio("recent", "platform_recent"))
    return lookup_join(genre_mix, platform_growth, ["platform"]).select(
        (base_year_col + 1).alias("forecast_year"),
        "platform",
        "genre",
        "stage",
        "last_year_sales",
        "platform_growth",
        genre_share.alias("genre_share"),
        (col("sales") * col("platform_growth") * genre_share).alias("forecast_sales"),
    )


def backtest(cells: DataFrame, years: int = BACKTEST_YEARS) -> DataFrame:
    """Run a walk-forward backtest over the latest years against a naive no-change baseline.

    Absolute errors are normalized by total actual sales. That total includes the ``launch_sales``
    of platforms that were not on the market the previous year, which neither method can predict.
    """
    latest_year = cells.agg(F.max("year")).first()[0] or 0
    tasks = [
        partial(_forecast_errors, cells, base_year)
        for base_year in range(latest_year - years, latest_year)
    ]
    return union_all(run_concurrently(cells.sparkSession, tasks)).dropna(
        subset="actual_sales"
    )


def _forecast_errors(cells: DataFrame, base_year: int) -> DataFrame:
    forecast = forecast_sales(cells, base_year)
    actual = cells.filter(col("year") == base_year + 1)
    actual = mark_exists(
        actual, cells.filter(col("year") == base_year), ["platform"], "is_known"
    )
    joined = forecast.join(actual, ["platform", "genre"], "full").fillna(0)
    return joined.agg(
        lit(base_year + 1).alias("forecast_year"),
        F.sum("sales").alias("actual_sales"),
        expr("sum(IF(is_known, 0, sales)) AS launch_sales"),
        F.sum("forecast_sales").alias("forecast_sales"),
        expr(
            "try_divide(sum(abs(forecast_sales - sales)), sum(sales)) AS forecast_error"
        ),
        expr(
            "try_divide(sum(abs(last_year_sales - sales)), sum(sales)) AS no_change_error"
        ),
    )


def _with_stage(annual_sales: DataFrame) -> DataFrame:
    """Add each platform-year's ``stage`` for every combination of stage parameters.

    Also adds ``next_sales``, which is 0 if the platform has no sales the following year.
    """
    platform_window = Window.partitionBy("platform").orderBy("year")
    lifecycle_columns = {
        "age": col("year") - F.min("year").over(platform_window),
        "best": F.max("sales").over(platform_window),
        "next_sales": zeroifnull(
            F.sum("sales").over(platform_window.rangeBetween(1, 1))
        ),
    }
    stage_sql = """CASE WHEN age = 0 THEN 'launch' WHEN age <= rising_years THEN 'rising'
               WHEN sales >= decline_share * best THEN 'mature' ELSE 'declining' END"""
    return (
        annual_sales.withColumns(lifecycle_columns)
        .withColumn("rising_years", explode(lit(RISING_YEARS)))
        .withColumn("decline_share", explode(lit(DECLINE_SHARES)))
        .withColumn("stage", expr(stage_sql))
    )


def _with_growth(years: DataFrame, base_year_col: Column) -> DataFrame:
    """Estimate each base-year platform's growth from historical growth at the same stage."""
    history = years.filter(col("year") < base_year_col)
    join_keys = [*_STAGE_PARAM_COLUMNS, "stage"]
    growth = ratio(F.sum("next_sales"), F.sum("sales")).alias("platform_growth")
    with_growth = lookup_join(
        years, history.groupBy(*join_keys).agg(growth), join_keys, "left"
    )
    with_growth = with_growth.fillna({"platform_growth": 1.0})
    abs_error = when(
        col("year") < base_year_col, expr("abs(sales * platform_growth - next_sales)")
    )
    weight = 1 / (
        zeroifnull(round_for_ranking(F.sum(abs_error))) + _PERFECT_FIT_TOLERANCE
    )
    weights = with_growth.groupBy(*_STAGE_PARAM_COLUMNS).agg(weight.alias("weight"))
    base_year_rows = with_growth.filter(col("year") == base_year_col).join(
        weights, _STAGE_PARAM_COLUMNS
    )
    return base_year_rows.groupBy("platform", "sales").agg(
        max_by("stage", struct("weight", *_STAGE_PARAM_COLUMNS)).alias("stage"),
        expr("sum(weight * platform_growth) / sum(weight) AS platform_growth"),
    )
