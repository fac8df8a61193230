"""Joins that handle data skew caused by hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallywell.functions import quote_identifier
from tallywell.session import materialize

# A key with more rows than this is hot, and is split into salt buckets of about this size.
SLICE_ROWS = 250_000
# Salt buckets grow once their count would exceed this, which bounds the broadcast of hot keys.
MAX_SLICES = 1_000_000
# The prefilter bitmap has 2^26 bits, so at most about a million 64-bit words are broadcast.
BITMAP_HASH_BITS = 26


def lookup_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which AQE can split skewed left keys.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no downstream
    operator relies on its partitioning, so a plain join next to an aggregate on the same key sends
    the hot key to one task. Null-safe equality gives the join its own partitioning, which meets
    both conditions. It also means that null keys match each other.
    """
    aliases = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def salted_lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
    counts: DataFrame | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` on two large tables, salting hot left keys regardless of Spark config.

    Unless precomputed ``counts`` are given, keys are counted in ``left`` or in ``census``, a cheaper
    DataFrame with a similar key distribution. Only hot keys are salted, and only their right rows
    are replicated. The salt comes from the input partition id, which also distributes duplicate
    rows and, unlike a random salt, is stable across task retries.
    """
    slice_rows = slice_rows or SLICE_ROWS
    if counts is None:
        counts = (left if census is None else census).groupBy(*on).count()
    n_hot_rows = counts.filter(col("count") > slice_rows).agg(F.sum("count")).first()[0]
    if not n_hot_rows:
        return lookup_join(left, right, on, how)
    n_buckets = ceil(col("count") / max(slice_rows, n_hot_rows / MAX_SLICES)).cast(
        "int"
    )
    hot_keys = counts.select(*on, n_buckets.alias("_slices")).filter("_slices > 1")
    hot_keys = broadcast(materialize(hot_keys))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = lookup_join(df, hot_keys, on, "left").fillna({"_slices": 1})
        return joined.withColumn("_salt", expr(salt_expr)).drop("_slices")

    salted_left = add_salt(left, "pmod(spark_partition_id(), _slices)")
    replicated_right = add_salt(right, "explode(sequence(0, _slices - 1))")
    return lookup_join(salted_left, replicated_right, [*on, "_salt"], how).drop("_salt")


def stored_lookup_join(
    left: DataFrame, stored_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` against a stored table, salting hot left keys unless it is broadcast.

    The strategy depends on the table's file size, so small tables skip the key count.
    """
    size_bytes = stored_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = stored_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (lookup_join if size_bytes <= broadcast_threshold else salted_lookup)(
        left, stored_df, on, how
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep rows whose key is in ``keys``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). The false positive
    rate grows with the number of keys: about 1 in 70 for a million keys.
    """
    word_index = shiftrightunsigned(xxhash64(on), 64 - BITMAP_HASH_BITS + 6).alias(
        "_word"
    )
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({quote_identifier(on)}) & 63))")
    bitmap = keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "_word")
    return joined.filter(col("_bits").bitwiseAND(bit_mask) != 0).drop("_word", "_bits")


def mark_exists(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    flag_col: str,
    salted: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether ``other`` has any row with the same key.

    Set ``salted=True`` unless ``df`` has few rows per key.
    """
    existing_keys = (
        other.select(*on).dropna().distinct().withColumn(flag_col, lit(True))
    )
    if salted:
        joined = salted_lookup(df, existing_keys, on, "left")
    else:
        joined = df.join(existing_keys, list(on), "left")
    return joined.select(*df.columns, flag_col).fillna({flag_col: False})


def align_on_key(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Left join the DataFrames on the given columns, keeping the keys of the first."""
    return reduce(lambda left, right: lookup_join(left, right, on, "left"), dfs)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    salted: bool = False,
) -> DataFrame:
    """Add aggregates of each row's group, or of the whole table when there are no keys.

    An equivalent window would process each group in a single task. This reads ``df`` twice
    instead, so materialize expensive inputs first. Set ``salted=True`` for many groups with skew.
    """
    aggregates = [total.alias(name) for name, total in totals.items()]
    if keys:
        join = salted_lookup if salted else lookup_join
        return join(df, df.groupBy(*keys).agg(*aggregates), keys)
    return with_scalar_columns(df, df.agg(*aggregates))


def with_scalar_columns(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery."""
    subquery = single_row.select(struct(*single_row.columns)).scalar()
    return df.withColumn("_row", subquery).select(*df.columns, "_row.*")
