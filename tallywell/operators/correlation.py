"""Pearson correlations of columns, and of sparse per-entity counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count_distinct,
    explode,
    expr,
    lit,
    regr_count,
    sequence,
)

from tallywell.functions.aggregates import pearson_corr
from tallywell.operators.joins import lookup_join, salted_lookup, with_scalar_columns
from tallywell.operators.ranking import with_rank
from tallywell.operators.reshape import to_long
from tallywell.session import materialize

TILE_WIDTH = 32
# Work per entity is quadratic in its label count, so entities above this threshold are salted.
LABELS_PER_SLICE = 1_000


def correlate(
    df: DataFrame, xs: Sequence[str], y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Correlate each ``measure`` in ``xs`` with ``y`` per group: ``r`` and non-null ``pairs``."""
    long_df = to_long(df, [*by, y], xs)
    return long_df.groupBy(*by, "measure").agg(
        regr_count(y, "value").alias("pairs"), pearson_corr("value", y).alias("r")
    )


def count_moments(column: str) -> list[Column]:
    """Return exact integer aggregates of a count: sum (``total``), sum of squares (``squares``)."""
    as_decimal = f"CAST({column} AS decimal(18, 0))"
    return [
        expr(f"sum({as_decimal}) AS total"),
        expr(f"sum({as_decimal} * {as_decimal}) AS squares"),
    ]


def pearson_from_sums(n: str, x: str, xx: str, y: str, yy: str, xy: str) -> Column:
    """Compute Pearson's r from the named integer sums; null when either variable is constant.

    Zeros don't affect the sums, so sparse counts can be correlated without densifying them.
    """
    n, x, xx, y, yy, xy = (
        f"CAST({name} AS decimal(38, 0))" for name in (n, x, xx, y, yy, xy)
    )
    denominator = (
        f"sqrt(double({n} * {xx} - {x} * {x}) * double({n} * {yy} - {y} * {y}))"
    )
    return expr(f"try_divide(double({n} * {xy} - {x} * {y}), {denominator})")


def correlation_matrix(
    counts: DataFrame,
    entity_col: str,
    label_col: str,
    count_col: str,
    tile_width: int = TILE_WIDTH,
) -> DataFrame:
    """Return ``(x, y, r)`` for every ordered pair of labels, computed over all entities.

    ``counts`` has one row per entity and label; a missing row is treated as 0.
    """
    counts = materialize(
        counts.select(entity_col, label_col, count_col).toDF("entity", "label", "n")
    )
    moments = counts.groupBy("label").agg(*count_moments("n"))
    labels = materialize(with_rank(moments, [], ["label"], "index", start=0))
    n_labels = max(labels.count(), 1)

    cells = lookup_join(counts, labels.select("label", "index"), ["label"]).drop(
        "label"
    )
    products = _product_sums(cells, min(n_labels, tile_width))
    x_stats, y_stats = (
        labels.toDF(axis, f"{axis}_sum", f"{axis}_squares", f"{axis}_index")
        for axis in "xy"
    )
    grid = x_stats.withColumn("y_index", explode(sequence(lit(0), lit(n_labels - 1))))
    grid = (
        grid.join(y_stats, "y_index")
        .join(products, ["x_index", "y_index"], "left")
        .fillna({"xy": 0})
    )
    grid = with_scalar_columns(
        grid, counts.agg(count_distinct("entity").alias("entities"))
    )
    r = pearson_from_sums("entities", "x_sum", "x_squares", "y_sum", "y_squares", "xy")
    return grid.select("x", "y", r.alias("r"))


def _product_sums(cells: DataFrame, width: int) -> DataFrame:
    """Compute ``xy``, the dot product of per-entity counts, for each pair of label indices.

    An entity's counts are pivoted into tiles of ``width`` columns, usually just one. Each cell
    scales those tiles, with partial aggregation before the shuffle, avoiding a self-join of cells.
    """
    columns = range(width)
    tiles = cells.groupBy(
        "entity", expr(f"index - index % {width} AS first_index")
    ).agg(
        *(
            expr(f"sum(IF(index % {width} = {c}, double(n), 0)) AS n_{c}")
            for c in columns
        )
    )
    sum_exprs = ", ".join(f"sum(n * n_{c})" for c in columns)
    joined = salted_lookup(cells, tiles, ["entity"], slice_rows=LABELS_PER_SLICE)
    grouped = joined.groupBy("index", "first_index")
    entries = grouped.agg(expr(f"posexplode(array({sum_exprs})) AS (position, xy)"))
    return entries.selectExpr(
        "index AS x_index", "first_index + position AS y_index", "xy"
    )
