"""Data-quality reports and statistics for summary tables, box plots and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    desc,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tallywell.functions import quote_identifier
from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import TOLERANCE, rounded_percent
from tallywell.operators.cleaning import nan_to_null
from tallywell.operators.joins import lookup_join, stored_lookup_join
from tallywell.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    frequencies,
    quantiles_from_counts,
)
from tallywell.operators.ranking import with_rank
from tallywell.operators.reshape import literal_rows, to_long, union_all
from tallywell.session import materialize

OCCURRENCES_COLUMN = "_copies"


class BinSpec(NamedTuple):
    """Equal-width histogram bins. The bounds default to the range of the data."""

    count: int
    low: float | None = None
    high: float | None = None


def null_profile(
    tables: Mapping[str, DataFrame], complete_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Report the data type and missing-value count (null or NaN) of every column in each table.

    Rows known to have no missing values can be omitted and their count passed in ``complete_rows``.
    """
    omitted_counts = complete_rows or {}
    counts = union_all(
        _null_counts(name, df, omitted_counts.get(name, 0))
        for name, df in tables.items()
    )
    null_pct = rounded_percent("null_rows", expr("null_rows + filled_rows"), 1)
    return counts.withColumn("null_pct", null_pct)


def _null_counts(table_name: str, df: DataFrame, complete_rows: int) -> DataFrame:
    column_stats = [
        struct(
            lit(name),
            lit(dtype),
            expr(f"count({quote_identifier(name)})") + complete_rows,
            expr(f"count(*) - count({quote_identifier(name)})"),
        )
        for name, dtype in df.dtypes
    ]
    counts = nan_to_null(df).agg(array(*column_stats).alias("entries"))
    return counts.select(lit(table_name), inline("entries")).toDF(
        "table_name", "column_name", "data_type", "filled_rows", "null_rows"
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``OCCURRENCES_COLUMN``."""
    return df.groupBy(*map(quote_identifier, df.columns)).agg(
        F.count("*").alias(OCCURRENCES_COLUMN)
    )


def summarize_duplicates(occurrences: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`count_row_occurrences` output into total, distinct and max counts per group."""
    return occurrences.groupBy(*keys).agg(
        F.sum(OCCURRENCES_COLUMN).alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        F.max(OCCURRENCES_COLUMN).alias("max_copies"),
    )


def duplicate_report(
    tables: Mapping[str, DataFrame], tallied: bool = False
) -> DataFrame:
    """Report the number and percentage of rows that deduplication would remove from each table.

    If ``tallied`` is set, each table must be :func:`summarize_duplicates` output, with any keys.
    """
    if not tallied:
        tables = {
            name: summarize_duplicates(count_row_occurrences(df))
            for name, df in tables.items()
        }
    counts = union_all(
        _duplicate_counts(name, summary) for name, summary in tables.items()
    )
    return counts.withColumn(
        "loss_pct", rounded_percent("surplus_rows", "total_rows", 2)
    )


def _duplicate_counts(table_name: str, summary: DataFrame) -> DataFrame:
    return summary.select(
        lit(table_name).alias("table_name"),
        *sum_columns(["total_rows", "distinct_rows"]),
        expr("coalesce(sum(total_rows - distinct_rows), 0) AS surplus_rows"),
        expr("coalesce(max(max_copies), 0) AS max_copies"),
    )


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's values, including null, and rank them by frequency per ``field``."""
    values = union_all(_unpivot_values(name, df) for name, df in tables.items())
    counts = values.groupBy("field", "value").agg(F.count("*").alias("row_count"))
    order_by = [desc("row_count"), asc_nulls_last("value")]
    ranked = with_rank(counts, ["field"], order_by, "frequency_rank")
    return ranked.select("field", "frequency_rank", "value", "row_count")


def _unpivot_values(table_name: str, df: DataFrame) -> DataFrame:
    cast_exprs = [
        f"CAST({quote_identifier(c)} AS string) AS {quote_identifier(f'{table_name}.{c}')}"
        for c in df.columns
    ]
    return df.selectExpr(*cast_exprs).unpivot([], None, "field", "value")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per column."""
    counts = frequencies(to_long(df, [], columns), ["measure"], "value")
    counts_with_quartiles = _with_quartiles(counts, ["measure"])
    # Centre the values on the median, which is within one standard deviation of the mean, to
    # avoid catastrophic cancellation in the subtraction.
    sum_of_squares = (
        "sum(n * pow(value - median, 2)) - pow(sum(n * (value - median)), 2) / sum(n)"
    )
    summary = counts_with_quartiles.groupBy("measure", *QUARTILES).agg(
        expr("sum(n) AS n"),
        expr("sum(n * value) / sum(n) AS mean"),
        expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS sd"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
    )
    measures = literal_rows(df.sparkSession, zip(columns), "measure string")
    return measures.join(summary, "measure", "left").select(
        "measure",
        zeroifnull("n").alias("n"),
        "mean",
        "sd",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def group_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the count ``n``, ``mean`` and exact ``median`` of a column for each group."""
    counts = frequencies(df, keys, column)
    moments = counts.groupBy(*keys).agg(
        expr("sum(n) AS n"), expr("sum(n * value) / sum(n) AS mean")
    )
    return lookup_join(moments, quantiles_from_counts(counts, keys, MEDIAN), keys)


def box_stats(
    df: DataFrame, keys: Sequence[str], column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the quartiles, whiskers and outlier count for each group.

    Whiskers extend at most ``iqr_multiplier`` times the interquartile range beyond the box.
    """
    counts = frequencies(df, keys, column)
    margin = f"({iqr_multiplier}D * (q3 - q1) + {TOLERANCE})"
    is_inlier = f"value BETWEEN q1 - {margin} AND q3 + {margin}"
    grouped = _with_quartiles(counts, keys).groupBy(*keys, *QUARTILES)
    return grouped.agg(
        expr("sum(n) AS n"),
        expr(f"min(value) FILTER (WHERE {is_inlier}) AS lower_whisker"),
        expr(f"max(value) FILTER (WHERE {is_inlier}) AS upper_whisker"),
        expr(f"sum(IF({is_inlier}, 0, n)) AS outliers"),
    ).select(*keys, "n", *QUARTILES, "lower_whisker", "upper_whisker", "outliers")


def _with_quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stored_lookup_join(
        counts, materialize(quantiles_from_counts(counts, keys, QUARTILES)), keys
    )


def histogram(
    df: DataFrame, bin_specs: Mapping[str, BinSpec], complete: bool = False
) -> DataFrame:
    """Return the count ``n`` per bin for each column, including empty bins.

    The last bin includes its upper edge. Out-of-range values and columns with no values are
    ignored unless ``complete`` is set. In that case bin -2 counts nulls and NaN, bin -1 counts
    underflow, and the bin after the last counts overflow. These three bins have null edges.
    """
    ranges = _bin_ranges(df, bin_specs, complete)
    bin_index = (
        f"least(floor((value - low) * bins / (high - low) + {TOLERANCE}), bins - 1)"
    )
    bin_sql = f"""int(CASE WHEN value IS NULL OR isnan(value) THEN -2 WHEN value < low THEN -1
                    WHEN value > high THEN bins ELSE {bin_index} END) AS bin"""
    values = to_long(df, [], list(bin_specs)).join(broadcast(ranges), "measure")
    counts = values.groupBy("measure", expr(bin_sql)).agg(F.count("*").alias("n"))
    index_bounds = "-2, bins" if complete else "0, bins - 1"
    all_bins = ranges.withColumn("bin", expr(f"explode(sequence({index_bounds}))"))
    edge_template = (
        "IF(bin BETWEEN 0 AND bins - 1, low + (high - low) * ({}) / bins, NULL) AS {}"
    )
    return all_bins.join(counts, ["measure", "bin"], "left").selectExpr(
        "measure",
        "bin",
        edge_template.format("bin", "bin_low"),
        edge_template.format("bin + 1", "bin_high"),
        "coalesce(n, 0) AS n",
    )


def _bin_ranges(
    df: DataFrame, bin_specs: Mapping[str, BinSpec], complete: bool
) -> DataFrame:
    """Return one literal row per column with its bin count and lower and upper bounds."""
    finite_exprs = [
        f"IF(abs(double({x})) < double('inf'), {x}, NULL)"
        for x in map(quote_identifier, bin_specs)
    ]
    value_ranges = df.selectExpr(
        *(f"array(min({value}), max({value}))" for value in finite_exprs)
    ).first()
    rows = []
    for (name, spec), value_range in zip(bin_specs.items(), value_ranges):
        if None in value_range and not complete:
            continue
        min_value, max_value = (0, 1) if None in value_range else value_range
        padding = 0.5 if min_value == max_value else 0
        low = min_value - padding if spec.low is None else spec.low
        high = max_value + padding if spec.high is None else spec.high
        rows.append((name, spec.count, low, high))
    return literal_rows(
        df.sparkSession, rows, "measure string, bins int, low double, high double"
    )
