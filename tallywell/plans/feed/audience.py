"""Feed audience analytics: weekly flow, rolling active users and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    flatten,
    lag,
    lead,
    lit,
    sort_array,
    stack,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    unix_date,
    when,
)

from tallywell.functions.aggregates import earliest_non_null, sum_columns
from tallywell.functions.numbers import ratio
from tallywell.functions.times import DAY, monday_of, utc_date, week_start
from tallywell.operators import cohorts

WEEK = 7 * DAY
STATUSES = ("retained", "new", "gone")
SOURCES = ("organic", "ads")
ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# 2^14 nominal entries per theta sketch give a relative standard error of 0.8%.
SKETCH_BITS = 14


def visit_weeks(feed: DataFrame, run_date: date) -> DataFrame:
    """Return each user's active weeks and their status in the week of ``run_date``."""
    weeks = sort_array(collect_list("week")).alias("weeks_visited")
    current_week = monday_of(run_date)
    is_active, was_active = (
        array_contains("weeks_visited", lit(w))
        for w in (current_week, current_week - WEEK)
    )
    status = (
        when(is_active & was_active, "retained")
        .when(is_active, "new")
        .when(was_active, "gone")
    )
    return _group_by_user(_user_weeks(feed)).agg(weeks).withColumn("status", status)


def audience_flow(feed: DataFrame, run_date: date) -> DataFrame:
    """Return exact user counts per week and status, with ``gone`` counts negated.

    ``new`` means inactive the previous week, so it includes reactivated users. ``gone`` is assigned
    to the first inactive week, and omitted for the week after ``run_date``, which hasn't started.
    """
    return _format_audience_flow(
        _group_by_week_and_status(feed).agg(count("*").alias("users")), run_date
    )


def estimated_audience_flow(
    feed: DataFrame, run_date: date, bits: int = SKETCH_BITS
) -> DataFrame:
    """Approximate :func:`audience_flow` using theta sketches.

    Each week and status has its own sketch, so a rare status is as accurate as a common one.
    """
    estimated_users = theta_sketch_estimate(theta_sketch_agg("user_id", bits))
    return _format_audience_flow(
        _group_by_week_and_status(feed).agg(estimated_users.alias("users")), run_date
    )


def pivot_audience_flow(flow: DataFrame) -> DataFrame:
    """Pivot an audience flow to one row per week and one zero-filled column per status."""
    return flow.groupBy("this_week", "previous_week").agg(
        *(expr(f"sum(IF(status = '{s}', num_users, 0)) AS {s}_users") for s in STATUSES)
    )


def service_overlap(actions: DataFrame) -> DataFrame:
    """Count weekly users of the feed only, the messenger only, and both services."""
    by_week_and_user = actions.groupBy(week_start("time").alias("week"), "user_id")
    return (
        by_week_and_user.agg(*sum_columns(["feed_rows", "messages"]))
        .groupBy("week")
        .agg(
            expr("count_if(messages = 0) AS feed_only"),
            expr("count_if(feed_rows = 0) AS messenger_only"),
            expr("count_if(feed_rows > 0 AND messages > 0) AS both_services"),
        )
    )


def rolling_active_users(feed: DataFrame) -> DataFrame:
    """Estimate distinct users over rolling 1, 7 and 30-day windows, overall and by source.

    A single scan builds a sketch per day and source; each window is a union of those sketches.
    Unlike HyperLogLog, theta sketches give the same estimate regardless of row order.
    """
    source = when(col("source").isin(*SOURCES), col("source")).alias("source")
    sketches = feed.groupBy(utc_date("time").alias("day"), source).agg(
        count("*").alias("actions"),
        theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    sketch_union = theta_union_agg("users", SKETCH_BITS)
    daily_sketches = (
        sketches.withColumn(
            "segment", expr("explode(array_compact(array('all', source)))")
        )
        .groupBy("segment", "day")
        .agg(F.sum("actions").alias("actions"), sketch_union.alias("users"))
    )
    segment_window = Window.partitionBy("segment").orderBy(unix_date("day"))
    estimates = {
        name: theta_sketch_estimate(
            sketch_union.over(segment_window.rangeBetween(1 - days, 0))
        )
        for name, days in ROLLING_DAYS.items()
    }
    return daily_sketches.withColumns(estimates).drop("users")


def retention_by_source(
    feed: DataFrame, horizon: int = cohorts.HORIZON_DAYS
) -> DataFrame:
    """Compute daily retention of weekly cohorts by each user's first-touch source."""
    # The first and last event of a calendar day cover every lifetime day with activity on it.
    # Keeping only those lets one aggregation produce a user's first timestamp, source and activity.
    user_days = feed.groupBy("user_id", "source", utc_date("time")).agg(
        F.min("time").alias("opening"), F.max("time").alias("closing")
    )
    users = _group_by_user(user_days).agg(
        F.min("opening").alias("first_ts"),
        earliest_non_null("source", "opening")["value"].alias("source"),
        flatten(collect_list(array("opening", "closing"))).alias("seen"),
    )
    users = users.withColumn("dt", utc_date("first_ts")).dropna(subset="source")
    last_day = feed.agg(utc_date(F.max("time"))).first()[0]
    cohort_users = cohorts.filter_mature_users(users, last_day, horizon).select(
        week_start("first_ts").alias("cohort_week"),
        "source",
        transform("seen", cohorts.lifetime).alias("active_on"),
    )
    counts = (
        cohort_users.withColumn("lifetime", explode(lit(list(range(horizon)))))
        .groupBy("cohort_week", "source", "lifetime")
        .agg(
            count("*").alias("cohort_size"),
            count_if(array_contains("active_on", col("lifetime"))).alias(
                "active_users"
            ),
        )
    )
    return counts.withColumn("retention", ratio("active_users", "cohort_size"))


def _group_by_user(user_periods: DataFrame) -> GroupedData:
    """Repartition, then group by user; map-side list aggregation would not reduce the shuffle."""
    return user_periods.repartition("user_id").groupBy("user_id")


def _user_weeks(feed: DataFrame) -> DataFrame:
    return feed.select("user_id", week_start("time").alias("week")).distinct()


def _group_by_week_and_status(feed: DataFrame) -> GroupedData:
    """Derive each user's weekly status and group by ``this_week`` and ``status``."""
    week = col("week")
    user_window = Window.partitionBy("user_id").orderBy("week")
    next_week = date_add(week, 7)
    active_previous_week = lag(week).over(user_window) == date_sub(week, 7)
    active_next_week = lead(week).over(user_window).eqNullSafe(next_week)
    transitions = _user_weeks(feed).withColumns(
        {
            "arrival": when(active_previous_week, "retained").otherwise("new"),
            "exit": when(~active_next_week, "gone"),
        }
    )
    week_statuses = stack(lit(2), week, "arrival", next_week, "exit").alias(
        "this_week", "status"
    )
    return (
        transitions.select("user_id", week_statuses)
        .dropna(subset="status")
        .groupBy("this_week", "status")
    )


def _format_audience_flow(counts: DataFrame, run_date: date) -> DataFrame:
    is_churned = col("status") == "gone"
    is_future_churn = is_churned & (col("this_week") == lit(monday_of(run_date) + WEEK))
    return counts.filter(~is_future_churn).select(
        "this_week",
        date_sub("this_week", 7).alias("previous_week"),
        "status",
        when(is_churned, -col("users")).otherwise(col("users")).alias("num_users"),
    )
