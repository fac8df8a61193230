"""Exact, linearly interpolated quantiles of groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
builds a frequency table first. If a group still has too many values to sort, the search narrows
from coarse buckets to fine buckets to single values, keeping only the buckets that contain a
requested quantile position.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tallywell.functions import ColumnOrName, quote_identifier, to_column
from tallywell.operators.joins import lookup_join
from tallywell.operators.windows import running_sum
from tallywell.session import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum number of distinct values in a group or bucket to sort directly.
SORT_LIMIT = 250_000

# Order-preserving transform that maps all doubles into [-1500, 1500]. A bucket width of 2^-6
# gives under 200,000 buckets, and a bucket of width 2^-36 holds under 200,000 distinct doubles.
_LOG_SCALE = "IF(value = 0, 0, signum(value) * least(ln(abs(value)) + 746, 1500))"
_BUCKET_BITS = (6, 21, 36)


def frequencies(df: DataFrame, keys: Sequence[str], column: ColumnOrName) -> DataFrame:
    """Return the materialized count ``n`` of each ``value`` per group, excluding nulls and NaN."""
    values = df.select(*keys, to_column(column).cast("double").alias("value"))
    counts = (
        values.dropna(subset="value").groupBy(*keys, "value").agg(count("*").alias("n"))
    )
    return materialize(counts)


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: ColumnOrName,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with values, with a quantile column per probability in [0, 1]."""
    return quantiles_from_counts(frequencies(df, keys, column), keys, probabilities)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute quantiles from :func:`frequencies` output, at position ``p * (n - 1)``."""
    positions = {
        name: f"({float(p)!r}D * (_total - 1))" for name, p in probabilities.items()
    }
    group_keys = list(keys)
    candidates = counts.selectExpr(
        "*", "0L AS _before", "CAST(NULL AS bigint) AS _total"
    )
    for bits in _BUCKET_BITS:
        if (
            candidates.groupBy(*group_keys)
            .count()
            .filter(col("count") > sort_limit)
            .isEmpty()
        ):
            break
        bucket_col = f"_bucket_{bits}"
        candidates = candidates.withColumn(
            bucket_col, expr(f"floor({_LOG_SCALE} * {2**bits})")
        )
        bucket_sizes = candidates.groupBy(
            *group_keys, bucket_col, "_before", "_total"
        ).agg(F.sum("n").alias("n"))
        selected = materialize(
            _filter_adjacent_entries(
                bucket_sizes, group_keys, bucket_col, positions.values()
            ).drop("n")
        )
        group_keys = [*group_keys, bucket_col]
        candidates = materialize(
            lookup_join(candidates.drop("_before", "_total"), selected, group_keys)
        )

    selected = _filter_adjacent_entries(
        candidates, group_keys, "value", positions.values()
    )
    return selected.groupBy(*keys).agg(
        *(
            expr(f"{_interpolation_sql(pos)} AS {quote_identifier(name)}")
            for name, pos in positions.items()
        )
    )


def _filter_adjacent_entries(
    entries: DataFrame,
    group_keys: Sequence[str],
    order_by: str,
    positions: Iterable[str],
) -> DataFrame:
    """Keep the entries (sub-buckets or values) covering the floor or ceiling of any position.

    ``_before`` is the number of values in the group below an entry; ``_total`` is the group size.
    """
    with_offsets = entries.withColumns(
        {
            "_before": expr("_before - n") + running_sum("n", group_keys, order_by),
            "_total": coalesce(
                "_total", F.sum("n").over(Window.partitionBy(*group_keys))
            ),
        }
    )
    return with_offsets.filter(
        " OR ".join(
            f"ceil({pos}) >= _before AND floor({pos}) < _before + n"
            for pos in positions
        )
    )


def _interpolation_sql(position: str) -> str:
    lower = f"max(value) FILTER (WHERE _before <= floor({position}))"
    upper = f"max(value) FILTER (WHERE _before <= ceil({position}))"
    interpolated = (
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
    return f"IF({lower} = {upper}, {lower}, {interpolated})"
