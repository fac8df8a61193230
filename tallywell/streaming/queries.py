"""Entry points that run each streaming job over all available input in a data directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.feed.queries import DASHBOARD, END_OF_RUN_DATE
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore
from tallywell.streaming.app import SessionStream
from tallywell.streaming.experiment import FunnelStream
from tallywell.streaming.feed import (
    DailyKpiStream,
    DropAlertStream,
    IntervalMetricStream,
    OutageAlertStream,
)
from tallywell.streaming.vacancies import VacancyStream
from tallywell.streaming.watermarked import (
    FinalizedAlertStream,
    FinalizedIntervalStream,
)

ALLOWED_LATENESS = timedelta(days=3)


def _create_inputs_and_scratch_store(
    spark: SparkSession, data_dir: str
) -> tuple[Datasets, ResultStore]:
    return Datasets(spark, data_dir), ResultStore.scratch(spark, "stream")


def stream_interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interval metric stream and return the 15-minute metric history."""
    return IntervalMetricStream(
        *_create_inputs_and_scratch_store(spark, data_dir)
    ).catch_up()


def stream_closed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for 15-minute intervals finalized by both logs' three-day watermarks."""
    return FinalizedIntervalStream(
        *_create_inputs_and_scratch_store(spark, data_dir), ALLOWED_LATENESS
    ).catch_up()


def stream_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drop alert stream and return the three-sigma drop alerts."""
    return DropAlertStream(
        *_create_inputs_and_scratch_store(spark, data_dir), DASHBOARD
    ).catch_up()


def stream_closed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-sigma drop alerts for finalized 15-minute intervals."""
    return FinalizedAlertStream(
        *_create_inputs_and_scratch_store(spark, data_dir), ALLOWED_LATENESS, DASHBOARD
    ).catch_up()


def stream_outage_alerts(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_RUN_DATE
) -> DataFrame:
    """Return drop alerts up to ``now``, including 15-minute intervals with no events."""
    return OutageAlertStream(
        *_create_inputs_and_scratch_store(spark, data_dir), DASHBOARD, lambda: now
    ).catch_up()


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI stream and return the daily KPIs."""
    return DailyKpiStream(*_create_inputs_and_scratch_store(spark, data_dir)).catch_up()


def stream_app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session stream and return all app sessions, including open ones."""
    return SessionStream(*_create_inputs_and_scratch_store(spark, data_dir)).catch_up()


def stream_experiment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the funnel stream and return the sales funnel for each experiment group."""
    return FunnelStream(*_create_inputs_and_scratch_store(spark, data_dir)).catch_up()


def stream_vacancy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vacancy stream and return the latest record for each vacancy."""
    return VacancyStream(*_create_inputs_and_scratch_store(spark, data_dir)).catch_up()
