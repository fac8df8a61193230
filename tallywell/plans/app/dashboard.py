"""Aggregated metrics for the app dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, count_distinct, grouping, when

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.times import utc_date
from tallywell.plans.app.events import AppLog
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

# Dashboard filter columns, mapped to their labels in the grain column.
FIELDS = {"day": "day", "source": "source", "event_name": "event"}


def dashboard_cube(log: AppLog) -> DataFrame:
    """Count events and exact distinct users over a cube of day, install source and event name.

    ``grain`` lists the dimensions a row is grouped by; the others are set to ``all``. Distinct user
    counts are not additive, so every grain is precomputed here rather than in the dashboard.
    """
    by_user_day = log.events.groupBy(
        "user_id", utc_date("event_time").alias("day"), "event_name"
    )
    event_counts = log.per_install(by_user_day.agg(count("*").alias("events")))
    grain_labels = (
        when(grouping(column) == 0, label) for column, label in FIELDS.items()
    )
    cube = (
        event_counts.fillna({"source": "unknown"})
        .cube(*FIELDS)
        .agg(
            concat_ws("+", *grain_labels).alias("grain"),
            *sum_columns(["events"]),
            count_distinct("user_id").alias("users"),
        )
    )
    return cube.selectExpr(
        "IF(grain = '', 'total', grain) AS grain",
        *(f"coalesce(string({column}), 'all') AS {column}" for column in FIELDS),
        "events",
        "users",
    )


def run_dashboard(inputs: Datasets, store: ResultStore) -> DataFrame:
    """Write and return the app dashboard's event and user counts at every grain."""
    return store.save("dashboard_cube", dashboard_cube(AppLog.read(inputs)))
