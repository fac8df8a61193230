"""Window expressions for aggregated series whose length is bounded by a date range or horizon.

Raw events are never windowed by user: see :mod:`tallywell.operators.sessions` for sessionization
and :mod:`tallywell.operators.ranking` for row numbering on tables of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, when

from tallywell.functions import ColumnOrName


def running_sum(
    column: ColumnOrName, keys: Sequence[str], *order_by: ColumnOrName
) -> Column:
    """Return the cumulative sum within each group, including the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def rolling_mean(
    column: ColumnOrName, keys: Sequence[str], order_by: str, window_size: int
) -> Column:
    """Return the mean of the last ``window_size`` rows, or null if any are missing or null."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    return when(count(column).over(window) == window_size, avg(column).over(window))
