"""Entry points that evaluate the default A/A/B experiment on a folder of datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.experiment.evaluation import Experiment, run_experiment_report
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

EXPERIMENT = Experiment()


def _read_events(spark: SparkSession, folder: str) -> DataFrame:
    return Datasets(spark, folder).read("experiment_events")


def experiment_aab_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full evaluation and return the significance tests for each screen's reach."""
    store = ResultStore.scratch(spark, "experiment")
    return run_experiment_report(Datasets(spark, folder), store, EXPERIMENT)


def experiment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each group's sales funnel, from the home screen to payment."""
    return EXPERIMENT.funnel(EXPERIMENT.devices(_read_events(spark, folder)))


def experiment_group_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure device overlap and sample ratio mismatch between groups."""
    return EXPERIMENT.group_audit(_read_events(spark, folder))


def experiment_daily_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cumulative payment rates by day, to check whether the result has stabilized."""
    return EXPERIMENT.daily_progress(_read_events(spark, folder))


def experiment_step_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seconds between funnel screens per group, to detect slowdowns that reach misses."""
    return EXPERIMENT.step_times(EXPERIMENT.devices(_read_events(spark, folder)))


def experiment_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum detectable effect on each screen's reach."""
    log = _read_events(spark, folder)
    return EXPERIMENT.sensitivity(log, materialize(EXPERIMENT.devices(log)))
