"""SQL warehouse connectors for running queries and loading result tables incrementally by day."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions import quote_identifier
from tallywell.session import override_conf


class JdbcPartitioning(NamedTuple):
    """Options for a parallel JDBC read over equal ranges of a numeric, date or timestamp column.

    The bounds only determine the partition ranges. Out-of-range and null values are still read.
    """

    column: str
    lower: object
    upper: object
    connections: int | str


@dataclass(frozen=True)
class CatalogWarehouse:
    """A database in the session's table catalog."""

    spark: SparkSession
    database: str

    def create(self, location: str) -> CatalogWarehouse:
        """Create the database at ``location`` if it does not exist."""
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        quoted_name = quote_identifier(self.database)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_name} LOCATION '{escaped_location}'"
        )
        return self

    def read_query(
        self, query: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Run a query, resolving unqualified table names against this database.

        ``partitioning`` is ignored because Spark parallelizes catalog reads automatically.
        """
        catalog = self.spark.catalog
        original_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(original_database)

    def load_days(self, df: DataFrame, table: str, date_column: str) -> None:
        """Create the table if needed, then overwrite the date partitions present in ``df``."""
        qualified_name = f"{quote_identifier(self.database)}.{quote_identifier(table)}"
        df.limit(0).write.saveAsTable(
            qualified_name, format="parquet", mode="ignore", partitionBy=date_column
        )
        if [
            c.name
            for c in self.spark.catalog.listColumns(qualified_name)
            if c.isPartition
        ] != [date_column]:
            raise ValueError(
                f"{qualified_name} must be partitioned by {date_column} to be loaded day by day"
            )
        aligned_df = df.select(*self.spark.table(qualified_name).columns).hint(
            "rebalance", date_column
        )
        with override_conf(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            aligned_df.write.insertInto(qualified_name, overwrite=True)


@dataclass(frozen=True)
class JdbcWarehouse:
    """A database accessed through a JDBC URL. ``properties`` are passed to every connection."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_query(
        self, query: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Push a query down to the database. Without ``partitioning``, one task reads all rows."""
        option_names = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
        options = dict(zip(option_names, map(str, partitioning or ())))
        reader = self.spark.read.format("jdbc").options(**self.properties, **options)
        return reader.options(url=self.url, dbtable=f"({query}) query_result").load()

    def load_days(self, df: DataFrame, table: str, date_column: str) -> None:
        """Create the table if needed, then replace the rows for the dates present in ``df``.

        Executors write to the staging table ``<table>_incoming``, then a single transaction deletes
        and reinserts those dates. Input rows must be distinct, e.g. by having a unique key,
        because the insert deduplicates them to guard against task retries.
        """
        staging_table = f"{table}_incoming"
        properties = dict(self.properties)
        df.limit(0).write.jdbc(self.url, table, mode="ignore", properties=properties)
        df.write.jdbc(self.url, staging_table, mode="overwrite", properties=properties)
        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
            date_column = f"{quote}{date_column}{quote}"
            statement = connection.createStatement()
            statement.execute(
                f"DELETE FROM {table} WHERE {date_column} IN (SELECT {date_column} FROM {staging_table})"
            )
            statement.execute(
                f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}"
            )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


Warehouse = CatalogWarehouse | JdbcWarehouse


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Return the warehouse for ``location``, either a ``jdbc:`` URL or a catalog database name."""
    if location.startswith("jdbc:"):
        return JdbcWarehouse(spark, location)
    return CatalogWarehouse(spark, location)
