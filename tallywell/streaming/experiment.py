"""Streaming sales funnel for an experiment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallywell.functions.aggregates import sum_columns
from tallywell.operators.funnels import first_time_column
from tallywell.operators.reshape import union_all
from tallywell.plans.experiment.evaluation import DEVICE, Experiment
from tallywell.session import materialize
from tallywell.sources.tables import PartitionUpdate, PartitionedTable
from tallywell.streaming.keyed import KeyedUpsertStream

_DEVICE_SCHEMA = {
    DEVICE: "bigint",
    "exp_id": "int",
    "highest_exp_id": "int",
    "bucket": "int",
}
_FUNNEL_SCHEMA = {
    "exp_id": "int",
    "step": "int",
    "event_name": "string",
    "devices": "bigint",
}


@dataclass(frozen=True)
class FunnelStream(KeyedUpsertStream):
    """Maintains funnel counts for each experiment group from per-device state.

    Each micro-batch retracts its devices' previous contributions and adds their updated ones.
    Counts can decrease, because a late event may change a step's first timestamp or show that a
    device belongs to a second group.
    """

    name = "live_funnel"
    key = DEVICE

    experiment: Experiment = Experiment()

    @property
    def table(self) -> PartitionedTable:
        schema = {**_DEVICE_SCHEMA, **dict.fromkeys(self._first_times, "timestamp")}
        return self.state.table("devices", schema, "bucket")

    def source(self) -> DataFrame:
        return self.inputs.stream("experiment_events")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(self.experiment.devices(batch_df))
        # Update the counts first, since they need the pre-upsert device state. They are revised
        # only once per batch, so retries are safe.
        self._funnel.revise(str(batch_id), lambda: self._recounted(updates_df))
        self.upsert(updates_df, batch_id)

    def combine(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy(DEVICE).agg(
            F.max("highest_exp_id").alias("highest_exp_id"),
            *(F.min(name).alias(name) for name in ("exp_id", *self._first_times)),
        )

    def read(self) -> DataFrame:
        return self._funnel.read()

    def _recounted(self, updates_df: DataFrame) -> PartitionUpdate:
        existing_df = materialize(self.current(updates_df))
        retractions_df = self.experiment.funnel(existing_df).withColumn(
            "devices", -col("devices")
        )
        additions_df = self.experiment.funnel(
            self.combine(union_all([existing_df, updates_df]))
        )
        grouped = union_all([self.read(), retractions_df, additions_df]).groupBy(
            "exp_id", "step", "event_name"
        )
        return grouped.agg(*sum_columns(["devices"])), []

    @property
    def _funnel(self) -> PartitionedTable:
        return self.store.table(self.name, _FUNNEL_SCHEMA, "exp_id")

    @property
    def _first_times(self) -> list[str]:
        return [first_time_column(step) for step in self.experiment.steps]
