"""Outage-aware alerts, which also fire on intervals with no data.

The standard rule scores only 15-minute intervals with feed rows. Here every interval from the
first logged row up to the current time is scored, with missing counts filled with 0, and messenger
users are monitored alongside feed users.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from tallywell.functions.times import DAY, EPOCH, QUARTER_HOUR, to_micros, period_number
from tallywell.operators.seasonal import BASELINE_DAYS, score_drops
from tallywell.plans.feed import LOGS, alerts
from tallywell.plans.feed.metrics import (
    combined_actions,
    latest_closed_interval,
    logged_intervals,
)
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

METRICS = alerts.METRICS_OF_BOTH_SERVICES


def alerts_until(metrics: DataFrame, now: datetime) -> DataFrame:
    """Return all alerts for intervals closed by ``now``, zero-filling missing intervals."""
    latest_start = latest_closed_interval(now)
    first_start = (
        _first_interval(metrics, "interval_start") or latest_start + QUARTER_HOUR
    )
    return alerts.all_alerts(
        _fill_missing_intervals(metrics, first_start, latest_start, QUARTER_HOUR),
        METRICS,
    )


def run_outage_alerts(
    inputs: Datasets, store: ResultStore, now: datetime, dashboard: str
) -> DataFrame:
    """Score the latest closed 15-minute interval, even if it is empty, and post any alerts."""
    latest_start = latest_closed_interval(now)
    baseline_start = latest_start - BASELINE_DAYS * DAY
    recent_actions = combined_actions(
        *(inputs.read(name, baseline_start.date()) for name in LOGS)
    )
    metrics = materialize(
        logged_intervals(
            recent_actions.filter(alerts.in_interval_or_baseline(latest_start))
        )
    )

    first_start = _first_interval(metrics, "interval_start")
    if first_start != baseline_start:
        # Zero-fill an empty baseline interval only if logging had already started by then.
        all_actions = combined_actions(*map(inputs.read, LOGS))
        has_short_history = all_actions.filter(
            col("time") < lit(baseline_start)
        ).isEmpty()
        first_start = (
            min(_first_interval(recent_actions, "time") or latest_start, latest_start)
            if has_short_history
            else baseline_start
        )

    scores = score_drops(
        _fill_missing_intervals(metrics, first_start, latest_start, DAY),
        "interval_start",
        METRICS,
    )
    scores = scores.filter(col("interval_start") == lit(latest_start))
    alerts.post_digests(
        alerts.alert_digests(scores.filter("is_alert"), dashboard), store.outbox
    )
    return scores


def _first_interval(df: DataFrame, time_column: str) -> datetime | None:
    first_period = df.agg(F.min(period_number(time_column, QUARTER_HOUR))).first()[0]
    return None if first_period is None else EPOCH + first_period * QUARTER_HOUR


def _fill_missing_intervals(
    metrics: DataFrame, first: datetime, last: datetime, step: timedelta
) -> DataFrame:
    """Return one row per ``step`` from ``last`` back to ``first``, zero-filling missing counts."""
    bounds = to_micros(last - EPOCH), to_micros(first - EPOCH) - 1
    interval_starts = metrics.sparkSession.range(*bounds, step=-to_micros(step))
    time_spine = interval_starts.select(timestamp_micros("id").alias("interval_start"))
    count_columns = [metric for metric in METRICS if metric != "ctr"]
    return time_spine.join(metrics, "interval_start", "left").fillna(0, count_columns)
