"""Look up a job's input datasets by name and read them with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywell.operators.cleaning import conform_to_schema
from tallywell.sources import files
from tallywell.sources.delimited import read_delimited
from tallywell.sources.schemas import SCHEMAS, schema_to_ddl

CATALOG_PREFIX = "catalog:"
LOG_DATE = "log_date"
SEPARATORS = {"csv": ",", "tsv": "\t"}


@dataclass(frozen=True)
class Datasets:
    """Batch and streaming reader for a job's input datasets.

    ``location`` is either ``catalog:<database>`` or a directory in which each dataset is a file or
    subdirectory named ``<name>.parquet``, ``<name>.csv`` or ``<name>.tsv``. ``multiline`` allows
    line breaks in quoted fields, and ``files_per_batch`` rate-limits a stream that has a backlog.
    """

    spark: SparkSession
    location: str
    multiline: bool = False
    files_per_batch: int | None = None

    def read(self, name: str, since: date | None = None) -> DataFrame:
        """Read a dataset and conform it to its declared schema.

        ``since`` is a partition pruning hint. For logs partitioned by ``log_date`` (each row's
        UTC date), earlier partitions are skipped. Other datasets are read in full.
        """
        raw_df = self._open(name)
        if since and LOG_DATE in raw_df.columns:
            raw_df = raw_df.filter(col(LOG_DATE) >= lit(since))
        return conform_to_schema(raw_df, SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a dataset's existing and newly arriving Parquet files as a stream."""
        schema = SCHEMAS[name]
        path = f"{self.location}/{name}.parquet"
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"No Parquet dataset {name!r} in {self.location}")
        if not files.is_directory(self.spark, path):
            # Spark can stream a single file only if the path is a glob pattern.
            path = f"{self.location}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(schema_to_ddl(schema))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path).select(*schema)

    def _open(self, name: str) -> DataFrame:
        if self.location.startswith(CATALOG_PREFIX):
            return self.spark.table(
                f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
            )
        schema = SCHEMAS[name]
        stem = f"{self.location}/{name}"
        if files.exists(self.spark, f"{stem}.parquet"):
            return self.spark.read.schema(schema_to_ddl(schema)).parquet(
                f"{stem}.parquet"
            )
        for suffix, sep in SEPARATORS.items():
            if files.exists(self.spark, f"{stem}.{suffix}"):
                return read_delimited(
                    self.spark, f"{stem}.{suffix}", schema, sep, self.multiline
                )
        raise FileNotFoundError(
            f"No Parquet, CSV or TSV dataset {name!r} in {self.location}"
        )
