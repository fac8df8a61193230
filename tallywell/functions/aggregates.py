"""Aggregates with fixed-size state, so hot keys are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallywell.functions import ColumnOrName, quote_identifier, to_column


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name and defaulting to 0 if it has no non-null values."""
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in map(quote_identifier, names)
    ]


def earliest_non_null(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the earliest non-null value as a ``(time, value)`` struct.

    Ties are broken by the smallest value.
    """
    value = to_column(value)
    timestamped_value = struct(to_column(time).alias("time"), value.alias("value"))
    return F.min(when(value.isNotNull(), timestamped_value))


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct non-null values.

    This is exact, whereas the variance of a constant can come out as a tiny positive number.
    """
    return coalesce(F.min(column) < F.max(column), lit(False))


def pearson_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute Pearson correlation over non-null pairs; null when either column is constant."""
    x, y = to_column(x), to_column(y)
    is_defined = has_multiple_values(when(y.isNotNull(), x)) & has_multiple_values(
        when(x.isNotNull(), y)
    )
    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(is_defined, try_divide(regr_sxy(y, x), denominator))
