"""Streaming sessionization of app events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from tallywell.functions.times import DAY, to_utc_datetime, shift_time, utc_date
from tallywell.operators.reshape import union_all
from tallywell.operators.sessions import TIMEOUT, merge_spans
from tallywell.plans.app.events import AppLog, invalid_events, valid_events
from tallywell.plans.app.sessions import contact_spans
from tallywell.session import materialize
from tallywell.sources.schemas import SCHEMAS
from tallywell.sources.tables import (
    PartitionUpdate,
    PartitionedTable,
    get_partition_values,
)
from tallywell.streaming.job import StreamJob

_INVALID_SCHEMA = {**SCHEMAS["mobile_events"], "status": "string", "batch": "bigint"}
_SESSION_SCHEMA = {
    "user_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "events": "bigint",
    "goal_time": "timestamp",
    "end_day": "date",
}


class SessionStream(StreamJob):
    """Maintains one row per session, extending and merging sessions as late events arrive.

    Sessions are partitioned by end date. Each micro-batch is merged with its users' overlapping or
    adjacent sessions, and only partitions with inserted or deleted sessions are rewritten.
    """

    name = "live_sessions"

    def source(self) -> DataFrame:
        raw_df = self.inputs.stream("mobile_events")
        invalid_df = invalid_events(raw_df).select(struct("*").alias("invalid"))
        return union_all([valid_events(raw_df).dropDuplicates(), invalid_df])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        invalid_df = events_df.filter("invalid IS NOT NULL").select("invalid.*")
        quarantine_table = self.store.table(
            "live_invalid_events", _INVALID_SCHEMA, "batch"
        )
        quarantine_table.replace(invalid_df.withColumn("batch", lit(batch_id)))
        valid_df = events_df.filter("invalid IS NULL")
        if not valid_df.isEmpty():
            self._sessions.revise(
                str(batch_id), lambda: self._revision(self._changes(valid_df))
            )

    def read(self) -> DataFrame:
        sessions_df = self._sessions.read().withColumn(
            "reached_contacts", isnotnull("goal_time")
        )
        return sessions_df.drop("goal_time", "end_day")

    def _changes(self, events_df: DataFrame) -> DataFrame:
        """Return the sessions to insert (``change`` = 1) and delete (-1) for the new events."""
        spans_df = contact_spans(
            AppLog.of(events_df, self.inputs.read("mobile_sources"))
        )
        existing_df = self._sessions_near(events_df)
        merged_df = merge_spans(union_all([existing_df, spans_df]), ["user_id"])
        merged_df = merged_df.withColumns(
            {"end_day": utc_date("session_end"), "change": lit(1)}
        )
        grouped = union_all(
            [merged_df, existing_df.withColumn("change", lit(-1))]
        ).groupBy(*_SESSION_SCHEMA)
        return materialize(
            grouped.agg(F.sum("change").alias("change")).filter("change <> 0")
        )

    def _sessions_near(self, events_df: DataFrame) -> DataFrame:
        """Return stored sessions within the timeout of each user's new event time range."""
        lower_bound = shift_time(F.min("event_time"), -TIMEOUT).alias("since")
        upper_bound = shift_time(F.max("event_time"), TIMEOUT).alias("until")
        bounds_df = materialize(
            events_df.groupBy("user_id").agg(lower_bound, upper_bound)
        )
        min_date, max_date = bounds_df.agg(
            utc_date(F.min("since")), utc_date(F.max("until"))
        ).first()
        days = [day for day in self._sessions.partitions() if day >= str(min_date)]
        # Parquet statistics let this filter skip files whose sessions all start later.
        sessions_df = self._sessions.read(days).filter(
            col("session_start") < to_utc_datetime(max_date + DAY)
        )
        overlaps = expr("session_end >= since AND session_start <= until")
        return materialize(
            sessions_df.join(bounds_df, "user_id")
            .filter(overlaps)
            .drop("since", "until")
        )

    def _revision(self, changes_df: DataFrame) -> PartitionUpdate:
        days = get_partition_values(changes_df, "end_day")
        deletes_df = changes_df.filter("change < 0")
        unchanged_df = self._sessions.read(days).join(
            deletes_df, ["user_id", "session_start"], "left_anti"
        )
        return union_all([unchanged_df, changes_df.filter("change > 0")]), days

    @property
    def _sessions(self) -> PartitionedTable:
        return self.store.table(self.name, _SESSION_SCHEMA, "end_day")
