"""Breakdown of feed alert drops by gender, age, operating system and traffic source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.times import DAY, QUARTER_HOUR, floor_time, period_number
from tallywell.operators.reshape import DIMENSION, explode_dimensions
from tallywell.operators.seasonal import BASELINE_DAYS
from tallywell.plans.feed.alerts import all_alerts
from tallywell.session import materialize

METRICS = ["users", "views", "likes"]
DIMENSIONS = ("gender", "age", "os", "source")
UNKNOWN = "unknown"


def alert_drilldown(feed: DataFrame) -> DataFrame:
    """Return the value, baseline mean and share of the total drop for each alert and slice.

    Only the 15-minute intervals of alerts and their baselines are broken down by dimension.
    """
    events = feed.select(
        floor_time("time", QUARTER_HOUR).alias("interval_start"),
        period_number("time", QUARTER_HOUR).alias("period"),
        "user_id",
        expr("int(action = 'view') AS views"),
        expr("int(action = 'like') AS likes"),
        *(col(name).cast("string") for name in DIMENSIONS),
    ).fillna(UNKNOWN)
    drops = all_alerts(
        _aggregate_metrics(events, "interval_start"), METRICS
    ).selectExpr(
        "interval_start",
        "metric",
        "baseline_points",
        "baseline_mean - value AS whole_drop",
        f"explode(sequence(0, {BASELINE_DAYS})) AS days_back",
    )
    alert_period = period_number("interval_start", QUARTER_HOUR)
    comparison_periods = drops.withColumn(
        "period", alert_period - col("days_back") * (DAY // QUARTER_HOUR)
    )
    comparison_periods = materialize(comparison_periods)

    exploded_events = explode_dimensions(
        events.join(comparison_periods, "period", "left_semi"), DIMENSIONS
    )
    slices = _aggregate_metrics(exploded_events, "period", *DIMENSION)
    slices = slices.unpivot(["period", *DIMENSION], METRICS, "metric", "amount")
    return (
        slices.join(comparison_periods, ["period", "metric"])
        .groupBy(
            "interval_start", "metric", *DIMENSION, "baseline_points", "whole_drop"
        )
        .agg(
            expr("sum(IF(days_back = 0, amount, 0)) AS value"),
            expr(
                "sum(IF(days_back > 0, amount, 0)) / baseline_points AS baseline_mean"
            ),
        )
        .withColumn("drop_share", expr("(baseline_mean - value) / whole_drop"))
        .drop("baseline_points", "whole_drop")
    )


def _aggregate_metrics(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        count_distinct("user_id").alias("users"), *sum_columns(METRICS[1:])
    )
