"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywell.session import override_conf, intermediate_table_scope
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

# RocksDB keeps state off the JVM heap; changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that maintains the table ``name``, with its checkpoint in the same store.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID, so
    :meth:`process` must be idempotent.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    inputs: Datasets
    store: ResultStore

    @property
    def state(self) -> ResultStore:
        """The store for the job's checkpoint and intermediate tables."""
        return ResultStore(self.store.spark, self.store.path(f"{self.name}.state"))

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to consume."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from the store."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or availableNow if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.source()
            .writeStream.foreachBatch(self._process_and_tidy)
            .trigger(**trigger)
        )
        writer = writer.outputMode(self.output_mode)
        with override_conf(self.inputs.spark, STATE_STORE_CONF):
            return writer.start(checkpointLocation=self.state.path("checkpoint"))

    def run(self, every: str | None = None) -> None:
        """Call :meth:`start` and block until the query terminates."""
        self.start(every).awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available input, then return the result."""
        self.run()
        return self.read()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with intermediate_table_scope(self.store.spark):
            self.process(batch_df, batch_id)
