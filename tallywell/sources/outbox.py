"""Outbox for chat messages awaiting delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywell.operators.reshape import literal_rows
from tallywell.session import materialize
from tallywell.sources import files

MESSAGE_SCHEMA = "message_id string, text string"


@dataclass(frozen=True)
class Outbox:
    """An append-only directory of JSON Lines files consumed by a chat client."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return all messages posted so far."""
        if not files.exists(self.spark, self.path):
            return literal_rows(self.spark, [], MESSAGE_SCHEMA)
        return self.spark.read.json(self.path, schema=MESSAGE_SCHEMA)

    def post(self, messages_df: DataFrame) -> None:
        """Append ``(message_id, text)`` rows, deduplicating by ID so retries are idempotent."""
        new_df = messages_df.select("message_id", "text").join(
            self.read(), "message_id", "left_anti"
        )
        new_df = materialize(new_df.dropDuplicates(["message_id"]))
        if not new_df.isEmpty():
            new_df.write.json(self.path, mode="append")
