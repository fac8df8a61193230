"""Evaluation of an experiment with several control groups and one treatment group.

Devices that appear in more than one group are treated as unassigned and excluded from the results.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallywell.functions.numbers import ratio
from tallywell.functions.times import utc_date
from tallywell.operators.funnels import first_time_aggregates, funnel, step_times
from tallywell.operators.joins import lookup_join, with_scalar_columns
from tallywell.operators.reshape import literal_rows, union_all
from tallywell.operators.significance import (
    detectable_difference,
    proportion_z,
    proportion_ztest,
)
from tallywell.operators.windows import running_sum
from tallywell.sources.datasets import Datasets
from tallywell.sources.schemas import SCHEMAS
from tallywell.sources.store import ResultStore

DEVICE = "device_id_hash"


@dataclass(frozen=True)
class Experiment:
    """An experiment definition: its groups and the ordered screens of its sales funnel."""

    controls: tuple[int, ...] = (246, 247)
    treatment: int = 248
    steps: tuple[str, ...] = ("home_view", "offer_view", "cart_view", "payment_done")

    @property
    def groups(self) -> tuple[int, ...]:
        """All group IDs, controls first."""
        return (*self.controls, self.treatment)

    def is_valid(self) -> Column:
        """Return a predicate for log rows that have no nulls and belong to an experiment group."""
        is_complete = " AND ".join(
            f"{name} IS NOT NULL" for name in SCHEMAS["experiment_events"]
        )
        return F.expr(is_complete) & _in_groups(self.groups)

    def devices(self, log: DataFrame) -> DataFrame:
        """Return each device's min and max group ID and first timestamp on each funnel screen."""
        return (
            log.filter(self.is_valid())
            .groupBy(DEVICE)
            .agg(
                F.min("exp_id").alias("exp_id"),
                F.max("exp_id").alias("highest_exp_id"),
                *first_time_aggregates("event_name", "event_timestamp", self.steps),
            )
        )

    def funnel(self, devices: DataFrame) -> DataFrame:
        """Compute the ordered sales funnel for each group."""
        groups = literal_rows(devices.sparkSession, zip(self.groups), "exp_id int")
        counts = funnel(devices.filter(_in_one_group()), [self.steps], groups)
        return counts.drop("funnel").withColumnRenamed("users", "devices")

    def step_times(self, devices: DataFrame) -> DataFrame:
        """Compute the time between consecutive funnel screens for each group."""
        return step_times(devices.filter(_in_one_group()), self.steps, ["exp_id"])

    def sensitivity(self, log: DataFrame, devices: DataFrame) -> DataFrame:
        """Compute the minimum detectable effect on each screen's reach at this sample size.

        A non-significant result says little about smaller effects. Funnel screens are always
        included, even if no device reached them.
        """
        control_reached, control_size = (
            _total(prefix, self.controls) for prefix in ("reached", "devices")
        )
        screens = self._reach(log, devices, always=self.steps).select(
            "event_name",
            ratio(control_reached, control_size).alias("control_reach"),
            control_size.alias("control_devices"),
            _total("devices", [self.treatment]).alias("treatment_devices"),
        )
        min_detectable_effect = detectable_difference(
            col("control_reach"), *screens.columns[2:]
        )
        return screens.withColumn("detectable_difference", min_detectable_effect)

    def reach_tests(self, log: DataFrame, devices: DataFrame) -> DataFrame:
        """Run z-tests on each screen's reach for all group pairs and pooled controls vs. treatment.

        The controls should not differ; a difference indicates faulty group assignment.
        """
        group_pairs = {
            f"{a}-{b}": ([a], [b]) for a, b in itertools.combinations(self.groups, 2)
        }
        group_pairs[f"controls-{self.treatment}"] = (self.controls, [self.treatment])
        comparisons = [
            _comparison_struct(name, *pair) for name, pair in group_pairs.items()
        ]
        reach_counts = self._reach(log, devices).select(
            "event_name", inline(array(*comparisons))
        )
        return proportion_ztest(
            reach_counts, "reached_a", "devices_a", "reached_b", "devices_b"
        )

    def group_audit(self, log: DataFrame) -> DataFrame:
        """Measure device overlap and sample ratio mismatch for each pair of groups."""
        assignments = log.filter(self.is_valid()).select(DEVICE, "exp_id").distinct()
        devices = assignments.groupBy(DEVICE).agg(
            *self._counts("in"), count("*").alias("groups")
        )
        pair_stats = [
            F.expr(
                f"struct({a} AS group_a, {b} AS group_b,"
                f" count_if(in_{a} = 1) AS devices_a, count_if(in_{b} = 1) AS devices_b,"
                f" count_if(in_{a} = 1 AND in_{b} = 1) AS shared_devices,"
                f" count_if(in_{a} = groups) AS sole_a, count_if(in_{b} = groups) AS sole_b)"
            )
            for a, b in itertools.combinations(sorted(self.groups), 2)
        ]
        audit = devices.agg(array(*pair_stats).alias("pairs")).select(inline("pairs"))
        balance_z = F.expr("try_divide(sole_a - sole_b, sqrt(sole_a + sole_b))")
        return audit.withColumn("balance_z", balance_z)

    def daily_progress(self, log: DataFrame) -> DataFrame:
        """Return daily cumulative devices, payers and z-score for pooled controls vs. treatment."""
        by_day = self._device_days(log).groupBy("day")
        arms = {"control": self.controls, "treatment": [self.treatment]}
        increments = {
            f"{arm}_{metric}": count_if(
                _in_groups(groups) & (col("day") == col(date_column))
            )
            for arm, groups in arms.items()
            for metric, date_column in (
                ("devices", "first_day"),
                ("payers", "first_paid_day"),
            )
        }
        daily_counts = by_day.agg(
            *(expr.alias(name) for name, expr in increments.items())
        )
        series = daily_counts.unpivot("day", list(increments), "series", "gain")
        totals = series.withColumn("total", running_sum("gain", ["series"], "day"))
        z_score = proportion_z(
            *(f"{arm}_{metric}" for arm in arms for metric in ("payers", "devices"))
        )
        return (
            totals.groupBy("day")
            .pivot("series", list(increments))
            .sum("total")
            .withColumn("z", z_score)
        )

    def _reach(
        self, log: DataFrame, devices: DataFrame, always: Sequence[str] = ()
    ) -> DataFrame:
        """Return each group's size and the number of its devices that reached each screen."""
        assignments = devices.filter(_in_one_group()).select(DEVICE, "exp_id")
        device_screens = (
            log.filter(self.is_valid()).select(DEVICE, "event_name").distinct()
        )
        required_screens = literal_rows(
            log.sparkSession, zip(always), "event_name string"
        )
        by_screen = union_all(
            [lookup_join(device_screens, assignments, [DEVICE]), required_screens]
        ).groupBy("event_name")
        reach = by_screen.agg(*self._counts("reached"))
        return with_scalar_columns(reach, assignments.agg(*self._counts("devices")))

    def _counts(self, prefix: str) -> list[Column]:
        return [
            F.expr(f"count_if(exp_id = {group}) AS {prefix}_{group}")
            for group in self.groups
        ]

    def _device_days(self, log: DataFrame) -> DataFrame:
        """Return one row per device and active day, with its first event and payment dates."""
        device_days = (
            log.filter(self.is_valid())
            .groupBy(DEVICE, utc_date("event_timestamp").alias("day"))
            .agg(
                F.min("exp_id").alias("lowest"),
                F.max("exp_id").alias("highest"),
                bool_or(col("event_name") == self.steps[-1]).alias("paid"),
            )
        )
        device_window = Window.partitionBy(DEVICE)
        return device_days.withColumns(
            {
                "exp_id": F.min("lowest").over(device_window),
                "highest_exp_id": F.max("highest").over(device_window),
                "first_day": F.min("day").over(device_window),
                "first_paid_day": F.min(when(col("paid"), col("day"))).over(
                    device_window
                ),
            }
        ).filter(_in_one_group())


def run_experiment_report(
    inputs: Datasets, store: ResultStore, experiment: Experiment
) -> DataFrame:
    """Quarantine invalid rows and multi-group devices, write funnels, and return the reach tests."""
    log = inputs.read("experiment_events")
    devices = store.save("devices", experiment.devices(log))
    return store.save_all(
        {
            "reach_tests": lambda: experiment.reach_tests(log, devices),
            "funnel": lambda: experiment.funnel(devices),
            "invalid_rows": lambda: log.filter(~experiment.is_valid()),
            "leaking_devices": lambda: devices.filter(~_in_one_group()),
        }
    )["reach_tests"]


def _in_groups(groups: Sequence[int]) -> Column:
    return col("exp_id").isin(*groups)


def _in_one_group() -> Column:
    return F.expr("exp_id = highest_exp_id")


def _total(prefix: str, groups: Sequence[int]) -> Column:
    return F.expr(" + ".join(f"{prefix}_{group}" for group in groups))


def _comparison_struct(
    name: str, groups_a: Sequence[int], groups_b: Sequence[int]
) -> Column:
    totals = [
        _total(prefix, groups).alias(f"{prefix}_{arm}")
        for arm, groups in (("a", groups_a), ("b", groups_b))
        for prefix in ("devices", "reached")
    ]
    return struct(lit(name).alias("comparison"), *totals)
