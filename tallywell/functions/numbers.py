"""Arithmetic expressions that return null for undefined results instead of an error or NaN."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when, zeroifnull

from tallywell.functions import ColumnOrName, to_column

# Floating-point sums vary slightly with row order, so comparisons allow for rounding error.
TOLERANCE = 1e-9
STABLE_DIGITS = 9


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null on division by zero."""
    return try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(to_column(numerator) * 100.0, denominator)


def round_even(column: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even, scaling first as NumPy does."""
    return rint(to_column(column) * 10.0**digits) / 10.0**digits


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return the exact ratio of two counts, rounded half to even.

    Scaling before the division keeps a true tie at exactly one half, which rounding an already
    divided double would not: 203 / 200 must give 1.02.
    """
    return (
        rint(try_divide(to_column(numerator) * 10.0**digits, denominator))
        / 10.0**digits
    )


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return the exact ratio of two counts as a percentage, rounded half to even."""
    return rounded_ratio(to_column(numerator) * 100.0, denominator, digits)


def round_for_ranking(column: ColumnOrName) -> Column:
    """Round a sum or mean so order-dependent floating-point error does not affect ranking."""
    return F.round(column, STABLE_DIGITS)


def row_total(columns: Iterable[ColumnOrName]) -> Column:
    """Sum across columns, treating nulls as 0."""
    return reduce(operator.add, map(zeroifnull, columns))


def parse_decimal(column: ColumnOrName, signed: bool = False) -> Column:
    """Parse a plain decimal as a double; values such as ``tbd``, ``7,5`` or ``1e3`` become null."""
    text = to_column(column)
    sign = "-?" if signed else ""
    return when(text.rlike(rf"\A{sign}[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def position_category(position: ColumnOrName, total: ColumnOrName) -> Column:
    """Label a position from 1 to ``total`` as ``first``, ``last`` or ``other``; otherwise null."""
    position = to_column(position)
    total = to_column(total)
    return (
        when(position == 1, "first")
        .when(position == total, "last")
        .when((position > 1) & (position < total), "other")
    )
