"""Feed and messenger metrics per day and per 15-minute interval.

Both logs are first unioned into one table of actions with additive counters. Distinct users are
then counted from the output of :func:`aggregate_user_actions`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lead, when

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import rounded_ratio
from tallywell.functions.times import (
    DAY,
    EPOCH,
    QUARTER_HOUR,
    to_utc_datetime,
    elapsed_units,
    floor_time,
    shift_time,
    time_of_day,
    utc_date,
)
from tallywell.operators.reshape import union_all

COUNTERS = ("feed_rows", "views", "likes", "organic_rows", "ads_rows", "messages")


def combined_actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row of counters per feed action or message. Supports streaming DataFrames."""
    feed_rows = feed.selectExpr(
        "time",
        "user_id",
        "1 AS feed_rows",
        "int(action = 'view') AS views",
        "int(action = 'like') AS likes",
        "int(source = 'organic') AS organic_rows",
        "int(source = 'ads') AS ads_rows",
    )
    return union_all(
        [feed_rows, messages.selectExpr("time", "user_id", "1 AS messages")]
    )


def aggregate_user_actions(actions: DataFrame, interval: timedelta) -> DataFrame:
    """Sum counters per interval and user, reducing even a bot to one row per interval."""
    return actions.groupBy(floor_time("time", interval).alias("time"), "user_id").agg(
        *sum_columns(COUNTERS)
    )


def daily_kpis(actions: DataFrame) -> DataFrame:
    """Compute audience, engagement and message KPIs for each day with feed rows."""
    by_day = aggregate_user_actions(actions, DAY).groupBy(utc_date("time").alias("day"))
    return by_day.agg(
        expr("count_if(feed_rows > 0) AS dau"),
        *engagement_aggregates(),
        *sum_columns(["messages"]),
        expr("count_if(organic_rows > 0) AS organic_users"),
        expr("count_if(ads_rows > 0) AS ads_users"),
    ).filter("dau > 0")


def interval_measures() -> list[Column]:
    """Return aggregate expressions over an interval's per-user totals.

    ``messages`` and ``message_users`` are null if the interval has no messages.
    """
    return [
        expr("count_if(feed_rows > 0) AS users"),
        *engagement_aggregates(),
        expr("nullif(sum(messages), 0) AS messages"),
        expr("nullif(count_if(messages > 0), 0) AS message_users"),
    ]


def interval_metrics(
    actions: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute metrics for each interval with feed rows; ``slot`` is its time of day."""
    by_interval = aggregate_user_actions(actions, interval).groupBy(
        col("time").alias("interval_start")
    )
    metrics = by_interval.agg(time_of_day("time").alias("slot"), *interval_measures())
    return metrics.filter("users > 0")


def logged_intervals(actions: DataFrame) -> DataFrame:
    """Compute metrics for each 15-minute interval in which either service logged a row."""
    by_interval = aggregate_user_actions(actions, QUARTER_HOUR).groupBy(
        col("time").alias("interval_start")
    )
    return by_interval.agg(*interval_measures())


def latest_closed_interval(now: datetime) -> datetime:
    """Return the start of the latest 15-minute interval that ended before ``now``."""
    now = to_utc_datetime(now)
    return now - ((now - EPOCH) % QUARTER_HOUR or QUARTER_HOUR) - QUARTER_HOUR


def silent_intervals(
    actions: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Find gaps in which the feed or the messenger logged no rows.

    An empty interval has no metrics to trigger a drop alert, so only this report shows a total
    outage. ``other_rows`` indicates whether the other service was up during the gap.
    """
    by_interval = actions.groupBy(floor_time("time", interval).alias("start"))
    service_counts = by_interval.agg(
        *sum_columns(["feed_rows", "messages"])
    ).selectExpr(
        "start",
        "stack(2, 'feed', feed_rows, messages, 'messenger', messages, feed_rows)"
        " AS (service, own, other)",
    )
    # Gaps and islands: a run is one active interval plus the inactive intervals that follow it.
    service_window = Window.partitionBy("service").orderBy("start")
    is_active = col("own") > 0
    interval_end = shift_time("start", interval)
    runs = service_counts.withColumns(
        {
            "run": count_if(is_active).over(service_window),
            "next": coalesce(lead("start").over(service_window), interval_end),
        }
    )
    gaps = runs.groupBy("service", "run").agg(
        F.min(when(is_active, interval_end).otherwise(col("start"))).alias(
            "silent_from"
        ),
        F.max("next").alias("silent_until"),
        F.sum(when(is_active, 0).otherwise(col("other"))).alias("other_rows"),
    )
    gap_length = elapsed_units("silent_from", "silent_until", interval).alias("buckets")
    return gaps.select(
        "service", "silent_from", "silent_until", gap_length, "other_rows"
    ).filter("buckets > 0")


def engagement_aggregates() -> list[Column]:
    """Return aggregate expressions for ``views``, ``likes`` and ``ctr`` (likes / views)."""
    ctr = rounded_ratio(F.sum("likes"), F.sum("views"), 2)
    return [*sum_columns(["views", "likes"]), ctr.alias("ctr")]
