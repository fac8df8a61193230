"""Stateful 15-minute metric aggregations with watermarks, for streams with bounded lateness."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, window

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.times import QUARTER_HOUR, SECOND
from tallywell.plans.feed import LOGS, alerts, metrics
from tallywell.sources.tables import PartitionedTable
from tallywell.streaming.job import StreamJob

_SCHEMA = {
    "interval_start": "timestamp",
    "users": "bigint",
    "views": "bigint",
    "likes": "bigint",
    "ctr": "double",
    "messages": "bigint",
    "message_users": "bigint",
    "batch": "bigint",
}


def closed_intervals(
    feed_df: DataFrame,
    messages_df: DataFrame,
    lateness: timedelta,
    window_duration: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Return a stream emitting each window's metrics once both logs are ``lateness`` past its end.

    Later rows are dropped, which bounds the state to one entry per user per open window. Each log
    has its own watermark and Spark uses the minimum, so no rows are lost when one log is read
    ahead of the other. An idle log keeps windows open until it resumes.
    """
    watermark_delay = f"{lateness // SECOND} seconds"
    log_dfs = (
        log_df.withWatermark("time", watermark_delay)
        for log_df in (feed_df, messages_df)
    )
    actions_df = metrics.combined_actions(*log_dfs)
    by_window_and_user = actions_df.groupBy(
        window("time", f"{window_duration // SECOND} seconds"), "user_id"
    )
    by_window = by_window_and_user.agg(*sum_columns(metrics.COUNTERS)).groupBy("window")
    metrics_df = by_window.agg(*metrics.interval_measures()).filter("users > 0")
    return metrics_df.selectExpr(
        "window.start AS interval_start", *metrics_df.columns[1:]
    )


@dataclass(frozen=True)
class FinalizedIntervalStream(StreamJob):
    """Writes the final metrics for each 15-minute interval to an append-only table."""

    name = "closed_intervals"

    lateness: timedelta

    def source(self) -> DataFrame:
        return closed_intervals(*map(self.inputs.stream, LOGS), self.lateness)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._closed.replace(batch_df.withColumn("batch", lit(batch_id)))

    def read(self) -> DataFrame:
        return self._closed.read().drop("batch")

    @property
    def _closed(self) -> PartitionedTable:
        return self.store.table(self.name, _SCHEMA, "batch")


@dataclass(frozen=True)
class FinalizedAlertStream(FinalizedIntervalStream):
    """Scores each finalized 15-minute interval and posts an alert if a metric dropped."""

    name = "closed_alert_history"

    dashboard: str

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        if not self._closed.read([batch_id]).isEmpty():
            digests = alerts.alert_digests(self.read(), self.dashboard)
            alerts.post_digests(digests, self.store.outbox)

    def read(self) -> DataFrame:
        return alerts.all_alerts(super().read())
