"""Streaming feed and messenger metrics: daily KPIs, 15-minute metric history, and alerts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import partial
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, nullifzero, when

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.times import DAY, QUARTER_HOUR, floor_time, utc_date
from tallywell.operators.reshape import union_all
from tallywell.plans.feed import LOGS, alerts, metrics, outages
from tallywell.session import materialize, intermediate_table_scope
from tallywell.sources.tables import (
    PartitionUpdate,
    PartitionedTable,
    get_partition_values,
)
from tallywell.streaming.job import StreamJob

# Polling interval for outage checks while the stream is running.
TICK_SECONDS = 60

_ENGAGEMENT_SCHEMA = {
    "views": "bigint",
    "likes": "bigint",
    "ctr": "double",
    "messages": "bigint",
}
_KPI_SCHEMA = {
    "day": "date",
    "dau": "bigint",
    **_ENGAGEMENT_SCHEMA,
    "organic_users": "bigint",
    "ads_users": "bigint",
}


def compute_running_totals(
    actions_df: DataFrame, window_size: timedelta, audiences: Mapping[str, str]
) -> DataFrame:
    """Compute running totals per tumbling window, emitting the windows each micro-batch updates.

    ``audiences`` maps the name of each exact distinct-user count to the counter column that must
    be positive for a row to qualify. Users are deduplicated per window and audience, so every
    total is a simple sum.
    """
    windowed_df = actions_df.withColumn("time", floor_time("time", window_size))
    matched_audiences = array(
        *(when(col(counter) > 0, name) for name, counter in audiences.items())
    )
    memberships_df = windowed_df.select(
        "time", "user_id", explode(matched_audiences).alias("audience")
    )
    distinct_users_df = memberships_df.dropna(subset="audience").dropDuplicates()
    return (
        union_all([windowed_df, distinct_users_df])
        .groupBy("time")
        .agg(
            *(count_if(col("audience") == name).alias(name) for name in audiences),
            *metrics.engagement_aggregates(),
            *sum_columns(["messages"]),
        )
    )


class _TotalsStream(StreamJob):
    output_mode = "update"
    audiences: ClassVar[Mapping[str, str]]

    def _totals(self, window_size: timedelta) -> DataFrame:
        actions_df = metrics.combined_actions(*map(self.inputs.stream, LOGS))
        return compute_running_totals(
            actions_df, window_size, self.audiences
        ).withColumn("day", utc_date("time"))


class DailyKpiStream(_TotalsStream):
    """Maintains one row of exact KPIs per day, including the current partial day."""

    name = "live_daily_kpis"
    audiences = {
        "dau": "feed_rows",
        "organic_users": "organic_rows",
        "ads_users": "ads_rows",
    }

    def source(self) -> DataFrame:
        return self._totals(DAY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._kpis.replace(batch_df.filter("dau > 0"))

    def read(self) -> DataFrame:
        return self._kpis.read()

    @property
    def _kpis(self) -> PartitionedTable:
        return self.store.table(self.name, _KPI_SCHEMA, "day")


class IntervalMetricStream(_TotalsStream):
    """Maintains one row of exact metrics per 15-minute interval, including the open interval."""

    name = "live_interval_metrics"
    audiences = {"users": "feed_rows"}

    def source(self) -> DataFrame:
        totals_df = self._totals(QUARTER_HOUR).withColumn(
            "messages", nullifzero("messages")
        )
        return totals_df.withColumnRenamed("time", "interval_start")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)

        def build_update() -> PartitionUpdate:
            days = get_partition_values(updates_df, "day")
            unchanged_df = self._history.read(days).join(
                updates_df, "interval_start", "left_anti"
            )
            return union_all([unchanged_df, updates_df]), []

        self._history.revise(str(batch_id), build_update)

    def read(self) -> DataFrame:
        return self._history.read().filter("users > 0").drop("day")

    @property
    def _history(self) -> PartitionedTable:
        audience_schema = dict.fromkeys(self.audiences, "bigint")
        schema = {
            "interval_start": "timestamp",
            **audience_schema,
            **_ENGAGEMENT_SCHEMA,
            "day": "date",
        }
        return self.store.table(IntervalMetricStream.name, schema, "day")


@dataclass(frozen=True)
class DropAlertStream(IntervalMetricStream):
    """Maintains the metric history and a table of metric drop alerts, and posts notifications.

    Late data can retract an alert from the table, but not a posted message. The latest interval is
    incomplete and always looks low, so its notification is deferred until a later interval starts.
    """

    name = "live_alerts"

    dashboard: str

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        # Rescore the full history, since it has only 96 rows per day regardless of traffic.
        history_df = super().read()
        alerts_df = self.store.save(self.name, alerts.all_alerts(history_df))
        latest_interval = history_df.agg(F.max("interval_start")).scalar()
        ready_alerts_df = alerts_df.filter(col("interval_start") < latest_interval)
        alerts.post_digests(
            alerts.alert_digests(ready_alerts_df, self.dashboard), self.store.outbox
        )

    def read(self) -> DataFrame:
        return self.store.load(self.name)


@dataclass(frozen=True)
class OutageAlertStream(IntervalMetricStream):
    """Checks every elapsed 15-minute interval for outages, including intervals with no data.

    Spark runs no micro-batch without new data, so scoring is triggered by wall-clock time. Any
    backlog is processed first, because unprocessed rows would look like an outage.
    """

    name = "live_outage_alerts"
    audiences = {"users": "feed_rows", "message_users": "messages"}

    dashboard: str
    clock: Callable[[], datetime] = field(default=partial(datetime.now, timezone.utc))
    _history_in_use: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    def run(self, every: str | None = None) -> None:
        now = self.clock()
        super().run()
        self.advance(now)
        if every:
            query = self.start(every)
            try:
                while not query.awaitTermination(TICK_SECONDS):
                    # The history covers all data received before the last completed trigger began.
                    if progress := query.lastProgress:
                        self.advance(
                            min(
                                self.clock(), datetime.fromisoformat(progress.timestamp)
                            )
                        )
            finally:
                query.stop()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._history_in_use:
            super().process(batch_df, batch_id)

    def advance(self, now: datetime) -> None:
        """Score the intervals that have ended by ``now`` and post any new alerts."""
        with self._history_in_use, intermediate_table_scope(self.store.spark):
            alerts_df = self.store.save(
                self.name, outages.alerts_until(self._history.read(), now)
            )
            alerts.post_digests(
                alerts.alert_digests(alerts_df, self.dashboard), self.store.outbox
            )

    def read(self) -> DataFrame:
        return self.store.load(self.name)
