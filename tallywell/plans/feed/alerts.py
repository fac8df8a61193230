"""Alerts on 15-minute metrics that drop far below their baseline for that time of day."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
)

from tallywell.functions.times import (
    DAY,
    EPOCH,
    QUARTER_HOUR,
    to_utc_datetime,
    format_iso_time,
    period_number,
    in_time_range,
)
from tallywell.operators.seasonal import BASELINE_DAYS, SIGMAS, score_drops
from tallywell.plans.feed import LOGS
from tallywell.plans.feed.metrics import (
    combined_actions,
    interval_metrics,
    latest_closed_interval,
)
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.outbox import Outbox
from tallywell.sources.store import ResultStore

# Listed in the order they appear in alert messages.
METRICS = ("users", "likes", "views", "ctr", "messages")
METRICS_OF_BOTH_SERVICES = (*METRICS, "message_users")
LOOKBACK = (BASELINE_DAYS + 1) * DAY


def in_interval_or_baseline(interval_start: datetime) -> Column:
    """Build a filter for rows in an interval or its baseline that supports predicate pushdown."""
    start_times = (interval_start - days * DAY for days in range(BASELINE_DAYS + 1))
    return reduce(
        operator.or_,
        (in_time_range("time", start, start + QUARTER_HOUR) for start in start_times),
    )


def score_latest(
    actions: DataFrame, now: datetime, sigmas: float = SIGMAS
) -> DataFrame:
    """Return materialized scores for the latest interval that closed by ``now`` and has feed rows."""
    lookback_start = to_utc_datetime(now) - LOOKBACK
    latest_start = latest_closed_interval(now)
    recent_actions = actions.filter(
        in_time_range("time", lookback_start, latest_start + QUARTER_HOUR)
    )

    def score_interval(start: datetime) -> DataFrame:
        history = interval_metrics(
            recent_actions.filter(in_interval_or_baseline(start))
        )
        scores = score_drops(history, "interval_start", METRICS, sigmas=sigmas)
        return materialize(scores.filter(col("interval_start") == lit(start)))

    # This is the only scan the job needs unless the feed is down.
    scores = score_interval(latest_start)
    if scores.isEmpty():
        feed = recent_actions.filter("feed_rows > 0")
        last_period = feed.agg(F.max(period_number("time", QUARTER_HOUR))).first()[0]
        return (
            scores
            if last_period is None
            else score_interval(EPOCH + last_period * QUARTER_HOUR)
        )
    return scores


def all_alerts(
    history: DataFrame, metrics: Sequence[str] = METRICS, sigmas: float = SIGMAS
) -> DataFrame:
    """Return all drop alerts detected in a history of interval metrics."""
    scores = score_drops(history, "interval_start", metrics, sigmas=sigmas)
    return scores.filter("is_alert").drop("is_alert")


def alert_digests(alerts: DataFrame, dashboard: str) -> DataFrame:
    """Build one chat message per alerting interval: a line per metric, then the dashboard link."""
    formatted_value = expr(
        "IF(metric = 'ctr', format_string('%.2f', value), format_string('%.0f', value))"
    )
    line = format_string(
        "%s is %s, %.2f%% against its usual level",
        "metric",
        formatted_value,
        "deviation_pct",
    )
    sort_key = array_position(lit(list(METRICS_OF_BOTH_SERVICES)), col("metric"))
    entry = struct(sort_key, "metric", "line")
    interval_alerts = (
        alerts.withColumn("line", line)
        .groupBy("interval_start")
        .agg(
            count("*").alias("alerts"),
            sort_array(collect_list(entry)).alias("entries"),
            F.min("deviation_pct").alias("worst_deviation_pct"),
        )
    )
    link = format_string(
        "Interval of %s: %s", format_iso_time("interval_start"), lit(dashboard)
    )
    return interval_alerts.select(
        "interval_start",
        "alerts",
        array_join("entries.metric", ",").alias("metrics"),
        "worst_deviation_pct",
        concat_ws("\n", "entries.line", link).alias("message"),
    )


def post_digests(digests: DataFrame, outbox: Outbox) -> None:
    """Post each interval's message idempotently, skipping intervals that were already posted."""
    outbox.post(digests.select(_message_id(), "message").toDF("message_id", "text"))


def with_messages_posted(scores: DataFrame, outbox: Outbox) -> DataFrame:
    """Add the number of outbox messages for each row's interval."""
    message_counts = (
        outbox.read().groupBy("message_id").agg(count("*").alias("messages_posted"))
    )
    joined = scores.withColumn("message_id", _message_id()).join(
        message_counts, "message_id", "left"
    )
    return joined.drop("message_id").fillna({"messages_posted": 0})


def run_drop_alerts(
    inputs: Datasets, store: ResultStore, now: datetime, dashboard: str
) -> DataFrame:
    """Run the 15-minute job: score the latest closed interval and post a digest of any alerts."""
    start_date = (to_utc_datetime(now) - LOOKBACK).date()
    actions = combined_actions(*(inputs.read(name, start_date) for name in LOGS))
    scores = score_latest(actions, now)
    post_digests(alert_digests(scores.filter("is_alert"), dashboard), store.outbox)
    return scores


def _message_id() -> Column:
    return concat(lit("alert-"), format_iso_time("interval_start"))
