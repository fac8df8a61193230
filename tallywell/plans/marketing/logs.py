"""Type casting and CSV loading for the raw visit, purchase and cost logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    nullif,
    zeroifnull,
)

from tallywell.functions.times import ISO_DATE, utc_midnight, parse_date, parse_time
from tallywell.operators.cleaning import (
    conform_to_schema,
    first_failure,
    nan_to_null,
    filter_not_null,
    with_non_null_column,
)
from tallywell.operators.reshape import union_all
from tallywell.session import run_concurrently
from tallywell.sources.datasets import Datasets
from tallywell.sources.delimited import MALFORMED_ROW_COLUMN, read_text_columns
from tallywell.sources.schemas import SCHEMAS
from tallywell.sources.store import ResultStore

STATUS_LOADED = "loaded"


@dataclass(frozen=True)
class LogSpec:
    """Specification of a raw log. A row is valid if it has a ``key`` and a parseable ``time``."""

    name: str
    key: str
    time: str
    time_patterns: Mapping[str, str]
    amount: str | None = None

    def typed(self, raw: DataFrame) -> DataFrame:
        """Cast all rows to the declared schema; invalid times and NaN become null."""
        conformed = nan_to_null(conform_to_schema(raw, SCHEMAS[self.name]))
        return conformed.withColumns(
            {name: self._parsed(name) for name in self.time_patterns}
        )

    def usable(self, raw: DataFrame) -> DataFrame:
        """Return the valid rows, cast to the declared schema."""
        return with_non_null_column(
            filter_not_null(self.typed(raw), [self.key]), self.time, col(self.time)
        )

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw values and a ``status`` of no_key or bad_time."""
        key = col(self.key).try_cast(SCHEMAS[self.name][self.key])
        checks = {
            "no_key": key.isNotNull(),
            "bad_time": self._parsed(self.time).isNotNull(),
        }
        status = first_failure(checks, STATUS_LOADED)
        return raw.withColumn("status", status).filter(col("status") != STATUS_LOADED)

    def read(self, inputs: Datasets) -> DataFrame:
        """Read this log from a job's inputs and return its valid rows."""
        return self.usable(inputs.read(self.name))

    def _parsed(self, column: str) -> Column:
        pattern = self.time_patterns[column]
        return (
            parse_date(column) if pattern == ISO_DATE else parse_time(column, pattern)
        )


_VISIT_TIMES = {"session_start": "dd.MM.yyyy HH:mm", "session_end": "dd.MM.yyyy HH:mm"}
VISITS = LogSpec("visits", "user_id", "session_start", _VISIT_TIMES)
PURCHASES = LogSpec(
    "purchases", "user_id", "event_dt", {"event_dt": "yyyy-MM-dd HH:mm:ss"}, "revenue"
)
COSTS = LogSpec("ad_costs", "channel", "dt", {"dt": ISO_DATE}, "costs")
LOGS = (VISITS, PURCHASES, COSTS)


def run_files_load(exports: Datasets, store: ResultStore) -> DataFrame:
    """Load the three CSV exports into typed and quarantine tables, and return a load audit.

    The audit covers every row and is computed from the written tables, not the source files.
    """
    load_tasks = [partial(_load_file, log, exports, store) for log in LOGS]
    return store.save(
        "load_account", union_all(run_concurrently(store.spark, load_tasks))
    )


def _load_file(log: LogSpec, exports: Datasets, store: ResultStore) -> DataFrame:
    path = f"{exports.location}/{log.name}.csv"
    raw = read_text_columns(exports.spark, path, multiline=exports.multiline)
    raw = raw.withColumn(log.key, nullif(log.key, lit("")))
    well_formed = raw.filter(isnull(MALFORMED_ROW_COLUMN))
    malformed = raw.filter(isnotnull(MALFORMED_ROW_COLUMN)).withColumn(
        "status", lit("ragged")
    )
    loaded = store.save(log.name, log.usable(well_formed))
    quarantine = store.save(
        f"{log.name}_quarantine", union_all([log.rejected(well_formed), malformed])
    )

    rows_by_status = {STATUS_LOADED: loaded}
    for status in ("ragged", "no_key", "bad_time"):
        rows_by_status[status] = log.typed(quarantine.filter(col("status") == status))
    rows = union_all(
        df.withColumn("status", lit(status)) for status, df in rows_by_status.items()
    )
    timestamp = (
        utc_midnight(log.time)
        if log.time_patterns[log.time] == ISO_DATE
        else col(log.time)
    )
    return rows.groupBy(lit(log.name).alias("table_name"), "status").agg(
        count("*").alias("row_count"),
        count_distinct(log.key).alias("distinct_keys"),
        F.min(timestamp).alias("first_time"),
        F.max(timestamp).alias("last_time"),
        F.sum(zeroifnull(log.amount) if log.amount else lit(0.0)).alias("amount"),
    )
