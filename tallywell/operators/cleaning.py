"""Column name normalization, type casting, imputation and validation for raw tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, explode, lit, when

from tallywell.functions import quote_identifier
from tallywell.functions.numbers import ratio
from tallywell.functions.times import assume_utc
from tallywell.operators.quantiles import MEDIAN, quantiles

_CAMEL_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """Convert to snake case: ``User Id``, ``userId`` and ``user.id`` all become ``user_id``."""
    return (
        re.sub(r"[\W_]+", "_", _CAMEL_BOUNDARY_PATTERN.sub("_", name))
        .strip("_")
        .lower()
    )


def normalize_columns(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert all column names to snake case, except those renamed by ``overrides``."""
    return df.toDF(
        *((overrides or {}).get(name) or snake_case(name) for name in df.columns)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns. Invalid values become null, and naive timestamps are read as UTC."""
    current_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                assume_utc(name) if dtype == "timestamp" else col(name).try_cast(dtype)
            )
            for name, dtype in types.items()
            if current_types.get(name) != dtype
        }
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``schema``, in schema order and cast to the declared types."""
    return cast_columns(df, schema).select(*schema)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column to an expensive expression and drop rows where the result is null.

    Spark would inline the expression into every filter on the column, including inferred filters.
    ``explode`` acts as an optimizer barrier, so the expression is evaluated once per row.
    """
    return filter_not_null(df.withColumn(name, explode(array(expr))), [name])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null; Spark sorts NaN above all numbers and propagates it through sums."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {
            name: F.expr(f"nanvl({quote_identifier(name)}, NULL)")
            for name in float_columns
        }
    )


def compute_median(df: DataFrame, column: str | Column) -> float | None:
    """Return the exact median of a column, or None if it has no values."""
    return quantiles(df, [], column, MEDIAN).first()["median"]


def compute_mean_ratios(
    df: DataFrame, columns: Sequence[str], base: str
) -> dict[str, float | None]:
    """Return each column's mean divided by the mean of ``base``, ignoring nulls per column."""
    ratios = [ratio(avg(name), avg(base)).alias(name) for name in columns]
    return df.agg(*ratios).first().asDict()


def impute_by_ratio(
    df: DataFrame, ratios: Mapping[str, float | None], base: str
) -> DataFrame:
    """Fill each column's nulls with ``base`` times its ratio from :func:`compute_mean_ratios`."""
    return df.withColumns(
        {
            name: coalesce(name, col(base) * lit(factor))
            for name, factor in ratios.items()
        }
    )


def first_failure(checks: Mapping[str, Column], pass_label: str) -> Column:
    """Return the name of the first check a row fails, else ``pass_label``. Null is a failure."""
    result = lit(pass_label)
    for name, condition in reversed(checks.items()):
        result = when(condition, result).otherwise(name)
    return result
