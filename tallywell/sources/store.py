"""Read and write results in a job's output directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywell.session import run_concurrently, new_scratch_path
from tallywell.sources.delimited import export_delimited
from tallywell.sources.outbox import Outbox
from tallywell.sources.schemas import Schema
from tallywell.sources.tables import PartitionedTable


@dataclass(frozen=True)
class ResultStore:
    """Named results stored under a root directory. A rerun overwrites only its own results."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> ResultStore:
        """Create an empty store under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def outbox(self) -> Outbox:
        """The outbox for the job's chat messages."""
        return Outbox(self.spark, self.path("outbox"))

    def table(
        self, name: str, schema: Schema, *partition_by: str, sort_by: Sequence[str] = ()
    ) -> PartitionedTable:
        """Return a table that supports partition-level updates."""
        return PartitionedTable(
            self.spark, self.path(name), schema, partition_by, sort_by
        )

    def load(self, name: str) -> DataFrame:
        """Load a previously saved result."""
        return self.spark.read.parquet(self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result as Parquet and read it back to truncate its lineage."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and save independent results concurrently."""

        def build_and_save(name: str) -> DataFrame:
            return self.save(name, builders[name]())

        saved_dfs = run_concurrently(
            self.spark, [partial(build_and_save, name) for name in builders]
        )
        return dict(zip(builders, saved_dfs))

    def export_csv(self, name: str, df: DataFrame, columns: Sequence[str]) -> None:
        """Export the selected columns as CSV, for tools that can't read Parquet."""
        export_delimited(df, self.path(name), columns, mode="overwrite")
