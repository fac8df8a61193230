"""The persisted activity mart: daily loads, backfills and merges of late-arriving rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallywell.functions.times import DAY, to_utc_datetime, utc_date
from tallywell.operators.reshape import DIMENSION
from tallywell.plans.feed import LOGS
from tallywell.plans.feed.activity import (
    ATTRIBUTE_LOOKBACK_DAYS,
    MEASURES,
    activity_slices,
)
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.schemas import SCHEMAS
from tallywell.sources.store import ResultStore
from tallywell.sources.tables import PartitionedTable, get_partition_values

MART_KEY = ("event_date", *DIMENSION)
MART_SCHEMA = {
    "event_date": "date",
    **dict.fromkeys(DIMENSION, "string"),
    **dict.fromkeys(MEASURES, "bigint"),
}


@dataclass(frozen=True)
class ActivityMart:
    """Activity slices partitioned by date. Loading a day overwrites only that partition."""

    feed: DataFrame
    messages: DataFrame
    store: ResultStore

    @classmethod
    def of(
        cls, inputs: Datasets, store: ResultStore, first: date | None = None
    ) -> ActivityMart:
        """Create a mart from the standard feed and message datasets, for ``first`` onward."""
        since = first and first - ATTRIBUTE_LOOKBACK_DAYS * DAY
        return cls(*(inputs.read(name, since) for name in LOGS), store)

    @property
    def table(self) -> PartitionedTable:
        """The partitioned table that stores the activity slices."""
        return self.store.table("activity_mart", MART_SCHEMA, "event_date")

    def load_yesterday(self, run_date: date) -> None:
        """Load the day before ``run_date``."""
        self._load([run_date - DAY])

    def backfill(
        self,
        first: date | None = None,
        last: date | None = None,
        days_per_commit: int = 31,
        force: bool = False,
    ) -> list[date]:
        """Backfill a date range, by default all history, and return the dates loaded.

        A loaded day is marked done once both logs contain later data, and is then skipped unless
        ``force`` is set. An interrupted backfill therefore resumes where it stopped, and a day that
        was empty or still in progress is picked up by the next run.
        """
        dates_per_log = [
            days
            for log in self._with_late_rows()
            if (days := _log_dates_in_range(log, first, last))
        ]
        watermark = min((days[-1] for days in dates_per_log), default=date.min)
        stored_dates = map(date.fromisoformat, self.table.partitions() if force else [])
        completed_dates = set() if force else set(self.table.done())
        pending_dates = [
            day
            for day in sorted(set(stored_dates).union(*dates_per_log))
            if (first or day) <= day <= (last or day)
            and str(day) not in completed_dates
        ]
        for start in range(0, len(pending_dates), days_per_commit):
            days = pending_dates[start : start + days_per_commit]
            self._load(days)
            self.table.mark_done(*(day for day in days if day < watermark))
        return pending_dates

    def merge_late(
        self, delivery: int, feed: DataFrame, messages: DataFrame
    ) -> DataFrame:
        """Merge a delivery of late-arriving rows that are missing from the main logs.

        Distinct counts are not additive, so the affected days are recomputed. The rows are stored
        by delivery number, so later loads include them and a replay doesn't duplicate them.
        Returns the full mart with an ``outcome`` of inserted, updated or unchanged.
        """
        feed, messages = (
            self._keep_late(name, delivery, df)
            for name, df in zip(LOGS, (feed, messages))
        )
        day_offsets = range(ATTRIBUTE_LOOKBACK_DAYS + 1)
        affected_dates = sorted(
            {
                *_distinct_dates(messages),
                *(d + n * DAY for d in _distinct_dates(feed) for n in day_offsets),
            }
        )

        measures = struct(*MEASURES)
        previous_snapshot = materialize(
            self.table.read(affected_dates).select(*MART_KEY, measures.alias("before"))
        )
        self._load(affected_dates)
        outcome = (
            when(
                ~col("event_date").isin(affected_dates) | (col("before") == measures),
                "unchanged",
            )
            .when(col("before").isNull(), "inserted")
            .otherwise("updated")
        )
        joined = self.table.read().join(previous_snapshot, list(MART_KEY), "left")
        return joined.select(*MART_SCHEMA, outcome.alias("outcome"))

    def _load(self, days: Sequence[date]) -> None:
        if days:
            slices = activity_slices(*self._with_late_rows(), days[0], days[-1])
            self.table.replace(slices.filter(col("event_date").isin(list(days))), days)

    def _late_rows(self, name: str) -> PartitionedTable:
        return self.store.table(
            f"late_{name}", {**SCHEMAS[name], "delivery": "int"}, "delivery"
        )

    def _keep_late(self, name: str, delivery: int, df: DataFrame) -> DataFrame:
        """Write late-arriving rows and read them back, so their source is scanned only once."""
        table = self._late_rows(name)
        previous_files = set(table.read([delivery]).inputFiles())
        table.replace(df.withColumn("delivery", lit(delivery)))
        stored_rows = table.read([delivery]).drop("delivery")
        # Empty input writes nothing, so any files in the partition are from an earlier call.
        return (
            stored_rows.limit(0)
            if set(stored_rows.inputFiles()) == previous_files
            else stored_rows
        )

    def _with_late_rows(self) -> list[DataFrame]:
        return [
            log.unionByName(self._late_rows(name).read().drop("delivery"))
            for name, log in zip(LOGS, (self.feed, self.messages))
        ]


def run_daily_load(inputs: Datasets, store: ResultStore, run_date: date) -> DataFrame:
    """Load the day before the run date into the activity mart."""
    mart = ActivityMart.of(inputs, store, first=run_date - DAY)
    mart.load_yesterday(run_date)
    return mart.table.read()


def _distinct_dates(df: DataFrame) -> list[date]:
    return get_partition_values(df.select(utc_date("time").alias("day")), "day")


def _log_dates_in_range(
    log: DataFrame, first: date | None, last: date | None
) -> list[date]:
    """Return a log's dates within a range, plus the day after ``last`` if it has later rows."""
    if first:
        log = log.filter(col("time") >= lit(to_utc_datetime(first)))
    if not last:
        return _distinct_dates(log)
    is_after_range = col("time") >= lit(to_utc_datetime(last + DAY))
    days = _distinct_dates(log.filter(~is_after_range))
    return days if log.filter(is_after_range).isEmpty() else [*days, last + DAY]
