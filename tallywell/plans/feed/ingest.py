"""Ingestion of feed and message deliveries into log tables partitioned by UTC date.

The output directory is an input for all other feed jobs. Scheduled jobs read only the partitions
they need. Files are sorted by time, so the alert job also skips most of the data within those.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.times import period_number, utc_date
from tallywell.operators.reshape import union_all
from tallywell.plans.feed import LOGS
from tallywell.session import override_conf
from tallywell.sources.datasets import LOG_DATE, Datasets
from tallywell.sources.schemas import SCHEMAS
from tallywell.sources.store import ResultStore
from tallywell.sources.tables import PartitionedTable

# Approximate number of rows each task holds in memory when deduplicating for the log summary.
ROWS_PER_TASK = 500_000

# Spark's default Parquet timestamp type has no statistics for predicate pushdown.
_PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def get_log_table(store: ResultStore, name: str) -> PartitionedTable:
    """Return the feed or message log table, partitioned by date and then by delivery."""
    partition_schema = {LOG_DATE: "date", "delivery": "int"}
    return store.table(
        f"{name}.parquet",
        {**SCHEMAS[name], **partition_schema},
        *partition_schema,
        sort_by=["time"],
    )


def ingest(
    store: ResultStore, delivery: int, feed: DataFrame, messages: DataFrame
) -> None:
    """Ingest a delivery idempotently: replays are skipped and retries overwrite partial writes."""
    for name, df in zip(LOGS, (feed, messages)):
        table = get_log_table(store, name)
        if str(delivery) not in table.done():
            partition_columns = {LOG_DATE: utc_date("time"), "delivery": lit(delivery)}
            with override_conf(store.spark, _PARQUET_TIMESTAMP_CONF):
                table.replace(df.withColumns(partition_columns))
            table.mark_done(delivery)


def run_ingest(inputs: Datasets, store: ResultStore, delivery: int) -> None:
    """Ingest a delivery of feed and message rows into log tables partitioned by UTC date."""
    ingest(store, delivery, *map(inputs.read, LOGS))


def summarize_logs(store: ResultStore) -> DataFrame:
    """Return row, user and delivery counts and the time range for each log and day."""
    return union_all(
        _summarize_log(name, get_log_table(store, name).read()) for name in LOGS
    )


def _summarize_log(name: str, log: DataFrame) -> DataFrame:
    partition_stats = log.groupBy(LOG_DATE, "delivery").agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    # One row per partition. Collecting these now avoids an extra scan for the total row count.
    arrow_stats = partition_stats.toArrow()
    distinct_counts = _distinct_counts(
        log.drop("delivery"), sum(arrow_stats["row_count"].to_pylist())
    )
    combined_stats = union_all(
        [
            log.sparkSession.createDataFrame(arrow_stats, partition_stats.schema),
            distinct_counts,
        ]
    )
    return combined_stats.groupBy(lit(name).alias("table_name"), LOG_DATE).agg(
        *sum_columns(["row_count", "distinct_rows", "users"]),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count("delivery").cast("int").alias("deliveries"),
    )


def _distinct_counts(log: DataFrame, row_count: int) -> DataFrame:
    """Return exact distinct row and user counts per day, scaling partitions with the row count.

    Nearly all rows are unique, so they are repartitioned first: map-side aggregation would hold
    each task's entire input in memory. Partitioning by user and hour also limits heavy-user skew.
    """
    num_partitions = row_count // ROWS_PER_TASK + 1
    with_hour = log.withColumn("_hour", period_number("time", timedelta(hours=1)))
    deduplicated = with_hour.repartition(num_partitions, "user_id", "_hour").distinct()
    hourly_counts = deduplicated.groupBy(LOG_DATE, "user_id", "_hour").agg(
        count("*").alias("distinct_rows")
    )
    by_day_and_user = hourly_counts.repartition(
        num_partitions, LOG_DATE, "user_id"
    ).groupBy(LOG_DATE, "user_id")
    by_day = by_day_and_user.agg(*sum_columns(["distinct_rows"])).groupBy(LOG_DATE)
    return by_day.agg(*sum_columns(["distinct_rows"]), count("user_id").alias("users"))
