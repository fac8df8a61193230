"""Data quality reports on the raw datasets in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywell.operators import profiling
from tallywell.sources.datasets import Datasets

FILE_EXPORTS = (
    "visits",
    "purchases",
    "ad_costs",
    "mobile_events",
    "mobile_sources",
    "games",
    "listings",
)
EVENT_LOGS = ("feed_actions", "message_actions", "experiment_events")
CATEGORY_COLUMNS = {
    "mobile_events": ["event_name"],
    "games": ["platform", "user_score"],
    "listings": ["locality_name", "rooms"],
}


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the data type and share of missing values for every column of the file exports."""
    inputs = Datasets(spark, folder)
    return profiling.null_profile({name: inputs.read(name) for name in FILE_EXPORTS})


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact duplicate rows in each raw table and how much deduplication would remove."""
    inputs = Datasets(spark, folder)
    tables = {name: inputs.read(name) for name in (*EVENT_LOGS, *FILE_EXPORTS)}
    return profiling.duplicate_report(tables)


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw category values to expose aliases, placeholders and misspellings."""
    inputs = Datasets(spark, folder)
    tables = {
        name: inputs.read(name).select(columns)
        for name, columns in CATEGORY_COLUMNS.items()
    }
    return profiling.value_counts(tables)
