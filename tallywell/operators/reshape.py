"""Helpers for unions, unpivoting and small literal DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit, stack
from pyspark.sql.types import StructType

from tallywell.functions import quote_identifier

DIMENSION = ("dimension", "dimension_value")
OVERALL = ("all", "All users")


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    names = StructType.fromDDL(schema).names
    records = [dict(zip(names, row, strict=True)) for row in rows]
    parsed = from_json(
        lit(json.dumps(records, default=str)), f"array<struct<{schema}>>"
    )
    return spark.sql("SELECT 1").select(inline(parsed)).filter(lit(bool(records)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    variable_col: str = "measure",
) -> DataFrame:
    """Unpivot numeric ``measures`` to long format: ``id_cols``, ``variable_col`` and ``value``."""
    cast_exprs = [
        f"CAST({m} AS double) AS {m}" for m in map(quote_identifier, measures)
    ]
    wide = df.selectExpr(*map(quote_identifier, id_cols), *cast_exprs)
    return wide.unpivot(list(id_cols), list(measures), variable_col, "value")


def explode_dimensions(
    df: DataFrame, dimensions: Sequence[str], overall: bool = False
) -> DataFrame:
    """Explode each row into one row per non-null dimension.

    Grouping the result by ``DIMENSION`` aggregates by all dimensions in one pass. If
    ``overall`` is set, each row also appears under the ``OVERALL`` label.
    """
    labels = [
        (lit(name), expr(f"CAST({quote_identifier(name)} AS string)"))
        for name in dimensions
    ]
    if overall:
        labels.append(tuple(map(lit, OVERALL)))
    stacked = stack(lit(len(labels)), *(part for label in labels for part in label))
    return df.select("*", stacked.alias(*DIMENSION)).dropna(subset="dimension_value")
