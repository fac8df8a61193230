"""Daily feed and messenger activity per user, and its slices by user attribute."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    expr,
    inline,
    lit,
    rank,
    row_number,
    struct,
    unix_date,
    when,
)

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.times import DAY, utc_date, in_date_range
from tallywell.operators.reshape import DIMENSION, explode_dimensions, union_all

ATTRIBUTES = ("gender", "os", "age")
MESSAGE_MEASURES = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
MEASURES = ("views", "likes", *MESSAGE_MEASURES)

# User attributes observed in the feed are valid on that day and for this many days after it.
ATTRIBUTE_LOOKBACK_DAYS = 7


def user_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate the six measures per day and user, including users who only received messages.

    ``users_sent`` counts distinct receivers and ``users_received`` distinct senders.
    """
    return (
        _activity_rows(feed, messages)
        .groupBy("event_date", "user_id")
        .agg(*sum_columns(MEASURES))
    )


def activity_slices(
    feed: DataFrame, messages: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum the six measures by gender, by OS and by age for each day in a date range.

    Attributes come only from the feed. Users without recent feed rows are excluded, and users
    with multiple attribute sets are counted once per set.
    """
    feed = feed.filter(
        in_date_range("time", start_date - ATTRIBUTE_LOOKBACK_DAYS * DAY, end_date)
    )
    activity = _activity_rows(
        feed, messages.filter(in_date_range("time", start_date, end_date))
    )
    # Collapse lookback days whose attributes cover the whole range into one to reduce the shuffle.
    day = col("event_date")
    day_before_start = start_date - DAY
    day = when(
        day.between(end_date - ATTRIBUTE_LOOKBACK_DAYS * DAY, day_before_start),
        day_before_start,
    ).otherwise(day)
    user_days = _daily_activity_with_attributes(activity.withColumn("event_date", day))
    enriched = user_days.filter(col("event_date") >= start_date).select(
        "*", inline("descriptions")
    )
    return (
        explode_dimensions(enriched, ATTRIBUTES)
        .groupBy("event_date", *DIMENSION)
        .agg(*sum_columns(MEASURES))
    )


def slice_coverage(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the users and messages that the slices omit or overcount, per day."""
    user_days = _daily_activity_with_attributes(_activity_rows(feed, messages))
    attribute_set_counts = user_days.selectExpr(
        "event_date", "size(descriptions) AS n", "messages_sent AS sent"
    )
    return attribute_set_counts.groupBy("event_date").agg(
        expr("count(*) AS users"),
        expr("count_if(n = 0) AS missing_users"),
        expr("count_if(n > 1) AS repeated_users"),
        expr("sum(sent) AS messages"),
        expr("sum(IF(n = 0, sent, 0)) AS missing_messages"),
        expr("sum(greatest(n - 1, 0) * sent) AS surplus_messages"),
    )


def _activity_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs into measures additive per day and user. Only feed rows have attributes."""
    feed_rows = feed.select(
        utc_date("time").alias("event_date"),
        "user_id",
        expr("int(action = 'view') AS views"),
        expr("int(action = 'like') AS likes"),
        lit(True).alias("from_feed"),
        *ATTRIBUTES,
    )
    by_user_pair = messages.groupBy(
        utc_date("time").alias("event_date"), "user_id", "receiver_id"
    )
    sender_and_receiver_rows = expr(
        "stack(2, user_id, 0L, count, 0, 1, receiver_id, count, 0L, 1, 0)"
    )
    message_rows = by_user_pair.count().select(
        "event_date", sender_and_receiver_rows.alias("user_id", *MESSAGE_MEASURES)
    )
    return union_all([feed_rows, message_rows])


def _daily_activity_with_attributes(activity: DataFrame) -> DataFrame:
    """Aggregate the measures per day and user, and attach the attribute sets valid on that day."""
    day = unix_date("event_date").alias("day")
    partial_sums = activity.groupBy("user_id", day, "from_feed", *ATTRIBUTES).agg(
        *sum_columns(MEASURES)
    )
    # Daily sums and attributes share one sort. Grouping by day first would add two more sorts.
    user_window = Window.partitionBy("user_id").orderBy("day")
    day_window = user_window.rangeBetween(0, 0)
    lookback_window = user_window.rangeBetween(-ATTRIBUTE_LOOKBACK_DAYS, 0)
    feed_attributes = when(col("from_feed"), struct(*ATTRIBUTES))
    # Repartitioning first keeps the derived columns out of the shuffle.
    enriched = partial_sums.repartition("user_id").select(
        "user_id",
        date_from_unix_date("day").alias("event_date"),
        *(F.sum(name).over(day_window).alias(name) for name in MEASURES),
        collect_set(feed_attributes).over(lookback_window).alias("descriptions"),
        (row_number().over(user_window) == rank().over(user_window)).alias("opens_day"),
    )
    return enriched.filter("opens_day").drop("opens_day")
