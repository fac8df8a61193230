"""An incrementally updated profile table that handles out-of-order deliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc

from tallywell.functions.aggregates import earliest_non_null
from tallywell.operators.joins import mark_exists
from tallywell.operators.reshape import union_all
from tallywell.plans.marketing import profiles
from tallywell.plans.marketing.profiles import TRAITS
from tallywell.session import materialize, run_concurrently
from tallywell.sources.store import ResultStore
from tallywell.sources.tables import (
    PartitionUpdate,
    PartitionedTable,
    get_partition_values,
)

_TRAIT_TIMESTAMP_COLUMNS = tuple(f"{trait}_ts" for trait in TRAITS)
_STORED_SCHEMA = {
    "user_id": "bigint",
    "first_ts": "timestamp",
    "dt": "date",
    "cohort_month": "date",
    **dict.fromkeys(TRAITS, "string"),
    "payer": "boolean",
    "acquisition_cost": "double",
    "first_delivery": "int",
    **dict.fromkeys(_TRAIT_TIMESTAMP_COLUMNS, "timestamp"),
}
_BUYER_SCHEMA = {"user_id": "bigint", "delivery": "int"}
_SPEND_SCHEMA = {
    "dt": "date",
    "channel": "string",
    "costs": "double",
    "delivery": "int",
}


@dataclass(frozen=True)
class ProfileTable:
    """User profiles partitioned by cohort month.

    A user's acquisition cost depends only on users acquired the same day, so a delivery rewrites
    only the partitions that its users enter or leave, or for which it contains spend. Buyers
    and daily spend are also stored, because they may arrive before the corresponding visits.
    """

    store: ResultStore

    def read(self) -> DataFrame:
        """Return the current profiles, with the ID of the first delivery containing each user."""
        return self._profiles.read().drop(*_TRAIT_TIMESTAMP_COLUMNS)

    def merge(
        self,
        delivery_id: int,
        visits: DataFrame,
        purchases: DataFrame,
        costs: DataFrame,
    ) -> None:
        """Upsert profiles from a delivery of valid rows, skipping already merged delivery IDs."""
        if str(delivery_id) in self._profiles.done():
            return
        delivery_col = lit(delivery_id)
        touches = profiles.first_touches(visits).withColumn(
            "first_delivery", delivery_col
        )
        buyers = (
            purchases.select("user_id").distinct().withColumn("delivery", delivery_col)
        )
        spend = profiles.daily_spend(costs).withColumn("delivery", delivery_col)
        tasks = [
            lambda: materialize(touches),
            lambda: self._buyers.replace(buyers),
            lambda: self._spend.replace(spend),
        ]
        new_touches, *_ = run_concurrently(self.store.spark, tasks)
        self._profiles.revise(
            str(delivery_id), lambda: self._revision(delivery_id, new_touches)
        )
        self._profiles.mark_done(str(delivery_id))

    def _revision(self, delivery_id: int, touches: DataFrame) -> PartitionUpdate:
        incoming_users = union_all([touches, self._buyers.read([delivery_id])])
        affected_dfs = [
            touches,
            self._profiles.read().join(
                incoming_users.select("user_id"), "user_id", "left_semi"
            ),
            self._spend.read([delivery_id]).select(
                trunc("dt", "month").alias("cohort_month")
            ),
        ]
        affected_months = get_partition_values(union_all(affected_dfs), "cohort_month")

        by_user = union_all([self._profiles.read(affected_months), touches]).groupBy(
            "user_id"
        )
        merged = by_user.agg(
            F.min("first_ts").alias("first_ts"),
            F.min("first_delivery").alias("first_delivery"),
            *(earliest_non_null(trait, f"{trait}_ts").alias(trait) for trait in TRAITS),
        )
        merged = profiles.unpack_touches(merged)
        flagged = materialize(
            mark_exists(merged, self._buyers.read(), ["user_id"], "payer")
        )
        return (
            profiles.with_acquisition_cost(flagged, self._spend.read()),
            affected_months,
        )

    @property
    def _profiles(self) -> PartitionedTable:
        return self.store.table("profiles", _STORED_SCHEMA, "cohort_month")

    @property
    def _buyers(self) -> PartitionedTable:
        return self.store.table("delivered_buyers", _BUYER_SCHEMA, "delivery")

    @property
    def _spend(self) -> PartitionedTable:
        return self.store.table("delivered_spend", _SPEND_SCHEMA, "delivery")
