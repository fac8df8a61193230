"""Incrementally updated Parquet tables with idempotent writes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from tallywell.functions import ColumnOrName
from tallywell.functions.times import period_number
from tallywell.operators.reshape import literal_rows
from tallywell.sources import files
from tallywell.sources.schemas import Schema, schema_to_ddl

PartitionUpdate = tuple[DataFrame, Collection[Any]]

# Target number of rows each task sorts and writes for a table with ``sort_by``.
ROWS_PER_SORT = 1_000_000


def get_partition_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the sorted distinct values of a low-cardinality column (day, month, hash bucket)."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def _repartition_by_key_ranges(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition ``df`` into evenly sized partitions by low-cardinality keys, such as hours.

    A single count per key determines both the partition count and the boundaries, avoiding the
    extra scan that ``repartitionByRange`` needs. Keys that span several partitions are split by
    row hash.
    """
    key_counts = _count_rows_by_key_hash(df, keys)
    *offsets, total_rows = accumulate(key_counts.values(), initial=0)
    num_partitions = total_rows // ROWS_PER_SORT + 1
    if num_partitions == 1:
        return df.repartition(1)
    key_ranges = zip(key_counts, offsets, key_counts.values())
    ranges_df = literal_rows(
        df.sparkSession, key_ranges, "_key bigint, _start bigint, _size bigint"
    )
    joined_df = df.join(broadcast(ranges_df), xxhash64(*keys) == col("_key"), "left")
    position = col("_start") + pmod(xxhash64(*df.columns), "_size")
    partition_id = (position * num_partitions / total_rows).cast("int").alias("_task")
    return (
        joined_df.select(*df.columns, partition_id)
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )


def _count_rows_by_key_hash(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> dict[int, int]:
    """Return a mapping from key hash to row count, ordered by key."""
    key_names = [f"key_{index}" for index in range(len(keys))]
    counts_df = (
        df.groupBy(*keys)
        .count()
        .toDF(*key_names, "size")
        .withColumn("hash", xxhash64(*key_names))
    )
    sorted_counts = counts_df.toArrow().sort_by(
        [(name, "ascending") for name in key_names]
    )
    return dict(
        zip(sorted_counts["hash"].to_pylist(), sorted_counts["size"].to_pylist())
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table, created on first write.

    In all methods, ``partitions`` holds values of the first partition column, which must be a
    date or an integer. Rows within each file are sorted by ``sort_by`` to enable data skipping on
    those columns. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others.

        Returns an empty DataFrame if no matching partition exists.
        """
        partition_glob = self._folders(partitions)
        if not files.exists(self.spark, partition_glob):
            return literal_rows(self.spark, [], schema_to_ddl(self.schema))
        reader = self.spark.read.schema(schema_to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(
            self.path if partitions is None else partition_glob
        ).select(*self.schema)

    def partitions(self, **subpartition_spec: Any) -> list[str]:
        """List partition values as strings, optionally filtered by subpartition (``batch=3``)."""
        pattern = "/".join(
            [self._folders(None), *(f"{k}={v}" for k, v in subpartition_spec.items())]
        )
        partition_dirs = (
            path.parts[-1 - len(subpartition_spec)]
            for path in files.glob_paths(self.spark, pattern)
        )
        return sorted(dir_name.partition("=")[2] for dir_name in partition_dirs)

    def replace(self, df: DataFrame, partitions: Collection[Any] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        file_glob = f"{self._folders(partitions)}/*.parquet"
        existing_files = files.glob_paths(self.spark, file_glob)
        df = self._spread(df.select(*self.schema))
        df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))

        stale_dirs = {
            path.parent.name
            for path in existing_files & files.glob_paths(self.spark, file_glob)
        }
        for dir_name in stale_dirs:
            empty_df = df.limit(0).drop(*self.partition_by)
            empty_df.write.parquet(f"{self.path}/{dir_name}", mode="overwrite")

    def revise(self, version: str, build_update: Callable[[], PartitionUpdate]) -> None:
        """Overwrite partitions with rows derived from the table itself, once per ``version``.

        ``build_update`` returns the new rows and the partitions they replace. The update is staged
        next to the table first, so a failure while publishing loses no data: the next call
        republishes the staged update instead of reading a partially written table.
        """
        manifest = files.read_json(self.spark, self._staged_note)
        if manifest and manifest != files.read_json(self.spark, self._published_note):
            self._publish(manifest)
        if manifest and manifest["version"] == version:
            return
        df, partitions = build_update()
        df.select(*self.schema).write.parquet(self._staged_rows, mode="overwrite")
        manifest = {"version": version, "partitions": list(partitions)}
        files.write_json(self.spark, self._staged_note, manifest)
        self._publish(manifest)

    def mark_done(self, *steps: object) -> None:
        """Write a completion marker for each named processing step on this table."""
        for step in steps:
            files.write_json(self.spark, f"{self.path}.done/{step}", step)

    def done(self) -> list[str]:
        """Return the step names recorded by :meth:`mark_done`."""
        return [
            path.name for path in files.glob_paths(self.spark, f"{self.path}.done/*")
        ]

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}.staged/rows"

    @property
    def _staged_note(self) -> str:
        return f"{self.path}.staged/revision.json"

    @property
    def _published_note(self) -> str:
        return f"{self.path}.staged/published.json"

    def _spread(self, df: DataFrame) -> DataFrame:
        if not self.sort_by:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            return df.hint("rebalance", *self.partition_by)
        # With presorted input, one task reads a whole partition, which rebalancing can't split.
        # Use range partitioning instead. For time-sorted tables, ranges cover consecutive hours.
        keys = list(self.partition_by)
        first_sort_column = self.sort_by[0]
        if self.schema[first_sort_column] == "timestamp":
            keys.append(period_number(first_sort_column, timedelta(hours=1)))
        return _repartition_by_key_ranges(df, keys)

    def _publish(self, manifest: dict[str, Any]) -> None:
        staged_df = self.spark.read.schema(schema_to_ddl(self.schema)).parquet(
            self._staged_rows
        )
        self.replace(staged_df, manifest["partitions"])
        files.write_json(self.spark, self._published_note, manifest)

    def _folders(self, partitions: Collection[Any] | None) -> str:
        value_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        return f"{self.path}/{self.partition_by[0]}={value_glob}"
