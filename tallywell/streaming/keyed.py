"""Base class for streaming jobs that upsert rows by key."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallywell.operators.reshape import union_all
from tallywell.sources.tables import (
    PartitionUpdate,
    PartitionedTable,
    get_partition_values,
)
from tallywell.streaming.job import StreamJob


@dataclass(frozen=True, kw_only=True)
class KeyedUpsertStream(StreamJob):
    """Upserts into a table that is partitioned by a hash ``bucket`` of its ``key``.

    A large batch touches every bucket, so merging it rewrites the whole table. To amortize that
    cost, a merge runs only once per ``merge_every`` batches. Other batches stage their changes,
    which :meth:`current` merges on read. ``buckets`` and ``merge_every`` must stay fixed for the
    lifetime of a table.
    """

    key: ClassVar[str]

    buckets: int = 16
    merge_every: int = 32

    @property
    @abstractmethod
    def table(self) -> PartitionedTable:
        """The target table that changes are merged into."""

    @abstractmethod
    def combine(self, versions_df: DataFrame) -> DataFrame:
        """Reduce rows to one per key. Duplicate input rows must not affect the result."""

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Stage a batch's changes, merging all staged changes once per ``merge_every`` batches."""
        slot = batch_id % self.merge_every
        self._changes.replace(
            self._placed(changes_df).withColumn("slot", lit(slot)), [slot]
        )
        if slot == 0:
            self.table.revise(str(batch_id), self._merged)

    def current(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, including staged changes.

        If given, ``keys_df`` must be a materialized table and limits the result to its keys.
        """
        buckets = (
            None
            if keys_df is None
            else get_partition_values(self._placed(keys_df), "bucket")
        )
        versions_df = union_all([self.table.read(buckets), self._changes.read()])
        if keys_df is not None:
            versions_df = versions_df.join(
                keys_df.select(self.key), self.key, "left_semi"
            )
        return self.combine(versions_df.drop("bucket", "slot"))

    @property
    def _changes(self) -> PartitionedTable:
        return self.state.table("changes", {**self.table.schema, "slot": "int"}, "slot")

    def _merged(self) -> PartitionUpdate:
        changes_df = self._changes.read()
        changed_buckets = get_partition_values(changes_df, "bucket")
        return (
            self._placed(
                self.combine(union_all([self.table.read(changed_buckets), changes_df]))
            ),
            changed_buckets,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(F.hash(self.key), lit(self.buckets)))
