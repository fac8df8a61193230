"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywell.expected import load_expected_sql
from tallywell.operators.sessions import TIMEOUT, activity_spans, merge_spans
from tallywell.sources.schemas import SCHEMAS, schema_to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(text: str) -> date:
    """Parse an ISO 8601 string as a date."""
    return date.fromisoformat(text)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame. ``schema`` is DDL or a dataset name; missing keys become null."""
    struct = StructType.fromDDL(
        schema_to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema
    )
    table = pa.Table.from_pylist(
        _to_records(rows, struct.names), to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def write_dataset(
    data_dir: Path, name: str, rows: Iterable[Sequence | Mapping] | pa.Table
) -> None:
    """Append rows to a dataset in ``data_dir`` as a single Parquet file."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in SCHEMAS[name].items()}
    )
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(_to_records(rows, schema.names), schema)
    dataset_dir = data_dir / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet"
    )


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the datasets in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        columns, rows = result.columns, result.fetchall()
    return columns, [tuple(map(_as_utc, row)) for row in rows]


def assert_rows_match(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match regardless of order, comparing doubles with a 1e-9 tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    got, want = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got_row, want_row in zip(got, want):
        assert _values_match(got_row, want_row), f"got {got_row}\nwant {want_row}"
    assert len(got) == len(want), f"got {len(got)} rows, want {len(want)}"


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_after(func: Callable[..., Any]) -> Callable[..., Any]:
    """Return a wrapper that calls ``func`` and then raises ``Stopped``."""

    def wrapper(*args: Any) -> None:
        func(*args)
        raise Stopped

    return wrapper


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop shuffle outputs and cached RDDs to force recomputation, as losing an executor would."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def list_partition_files(table_dir: str) -> dict[str, set[str]]:
    """Return a table's file names per partition. Rewriting a partition changes its file names."""
    partitions = Path(table_dir).glob("*=*")
    return {
        p.name.partition("=")[2]: {f.name for f in p.glob("*.parquet")}
        for p in partitions
    }


def get_expected_rows(name: str, data_dir: str | Path) -> list[tuple]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(load_expected_sql(name), data_dir)[1]


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_goal: Column | None = None,
    timeout: timedelta = TIMEOUT,
) -> DataFrame:
    """Sessionize events by building activity spans and merging them, as the jobs do."""
    return merge_spans(
        activity_spans(events, keys, time_col, is_goal, timeout), keys, timeout
    )


def _to_records(
    rows: Iterable[Sequence | Mapping], columns: Sequence[str]
) -> list[Mapping]:
    return [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]


def _as_utc(value: Any) -> Any:
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def _normalize_value(value: Any) -> Any:
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_numeric_key = [
        repr(value) for value in row if not isinstance(value, (int, float))
    ]
    rounded_values = [
        float(f"{value:.11g}") if isinstance(value, float) else value for value in row
    ]
    return non_numeric_key, [
        value if isinstance(value, (int, float)) else -math.inf
        for value in rounded_values
    ]


def _values_match(got: Any, want: Any) -> bool:
    if isinstance(got, tuple) and isinstance(want, tuple):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
