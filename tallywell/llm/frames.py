"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from tallywell.operators.joins import lookup_join, salted_lookup
from tallywell.session import (
    materialize,
    override_conf,
    new_intermediate_path,
    intermediate_table_scope,
)

# Row limit for broadcasting a narrow numeric table, roughly 100 MB in memory.
BROADCAST_ROWS = 1_000_000
# Target number of rows per chunk when sorting narrow rows.
ROWS_PER_CHUNK = 250_000
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")

_INTERMEDIATE_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def write_intermediate(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up the shuffle files it no longer needs."""
    with override_conf(df.sparkSession, _INTERMEDIATE_SPARK_CONF):
        return materialize(df, path)


def write_result(
    spark: SparkSession, build: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = path or new_intermediate_path(spark)
    with intermediate_table_scope(spark):
        return write_intermediate(build(), path)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def document_key() -> dict[str, Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``, which distinguish texts with duplicate or null ids."""
    text_hash = xxhash64(col("text").cast("string"))
    return dict(zip(DOCUMENT_KEY_COLUMNS, [col("doc_id").cast("bigint"), text_hash]))


def add_working_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, renaming the original columns by position to avoid name collisions."""
    positional_names = [f"_{position}" for position in range(len(docs.columns))]
    return docs.select("*", *columns.values()).toDF(*positional_names, *columns)


def restore_columns(df: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`add_working_columns`. ``results`` replace same-named columns or are appended."""
    restored_columns = [
        results.pop(name.lower(), col(f"_{position}")).alias(name)
        for position, name in enumerate(docs.columns)
    ]
    return df.select(
        *restored_columns, *(column.alias(name) for name, column in results.items())
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    array: str | None = None,
) -> DataFrame:
    """Join a materialized numeric lookup table: broadcast it if small, otherwise salt hot keys.

    Elements of the column named by ``array`` count toward the row limit. The join is null-safe.
    """
    lookup_size = (
        lookup_df.agg(F.sum(size(array) + 1)).first()[0] if array else lookup_df.count()
    )
    if (lookup_size or 0) <= BROADCAST_ROWS:
        return lookup_join(df, broadcast(lookup_df), on, how)
    return salted_lookup(df, lookup_df, on, how)


def choose_chunk_count(
    spark: SparkSession, total: int, chunk_size: int = ROWS_PER_CHUNK
) -> int:
    """Return a chunk count targeting ``chunk_size``, with at least four per shuffle partition."""
    return max(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // chunk_size
    )


def with_cumulative_offset(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative ``weight`` of the preceding rows in each group, for groups of any size.

    Rows are ordered by the chunk column ``piece``, then by ``order_by``. Each chunk is summed
    independently, and only the chunk totals are combined per group. The totals are computed from
    ``census``, a narrower projection of ``df``, if given. Keys and ``piece`` must not be null.
    """

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    chunk_keys = [*keys, "piece"]
    chunk_totals = (
        (df if census is None else census)
        .groupBy(*chunk_keys)
        .agg(F.sum(weight).alias("_total"))
    )
    chunk_offsets = chunk_totals.select(
        *chunk_keys, sum_preceding(col("_total"), keys, ["piece"]).alias("_start")
    )
    joined_df = df.withColumn(
        output_col, sum_preceding(weight, chunk_keys, order_by)
    ).join(chunk_offsets, chunk_keys)
    return joined_df.withColumn(output_col, col(output_col) + col("_start")).drop(
        "_start", "piece"
    )
