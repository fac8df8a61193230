"""Row ranking, top-k selection and latest-row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, spark_partition_id, struct

from tallywell.functions import ColumnOrName
from tallywell.operators.joins import lookup_join
from tallywell.operators.windows import running_sum
from tallywell.session import materialize


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    start: int = 1,
) -> DataFrame:
    """Add a row number within each group, sorted by ``order_by``, for groups of any size.

    Rows are range-partitioned and numbered within each partition; only the partition counts are
    shuffled to a single task. The partitioning is materialized so that counts and rows stay
    consistent after a task retry.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_keys = [*keys, "_range"]
    offset = running_sum("count", keys, "_range") - col("count")
    offsets = (
        partitioned.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, offset.alias("_earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    rank = (col("_earlier") + row_number + (start - 1)).cast("int")
    return lookup_join(partitioned, offsets, partition_keys).select(
        *df.columns, rank.alias(rank_col)
    )


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, ranked from 1.

    Spark limits each task's rows to ``k`` per group before the shuffle.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)
