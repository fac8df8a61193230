"""Read and write CSV and TSV files with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, length, when
from pyspark.sql.types import StringType, StructField, StructType

from tallywell.functions import quote_identifier
from tallywell.operators.cleaning import conform_to_schema, normalize_columns
from tallywell.sources.schemas import Schema

MALFORMED_ROW_COLUMN = "ragged_line"
_NULL_SENTINEL = "\0"

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_text_columns(
    spark: SparkSession, path: str, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Read all columns as raw strings and normalize their names to snake_case.

    All files must have the same header, or the read fails. ``MALFORMED_ROW_COLUMN`` holds the raw
    line for rows with too few or too many fields, and is null otherwise.

    Unquoted empty fields become null and quoted ones become empty strings. ``multiline`` allows
    line breaks in quoted fields, but makes the files non-splittable.
    """
    options = {
        "sep": sep,
        "multiLine": multiline,
        "nullValue": _NULL_SENTINEL,
        **_CSV_OPTIONS,
    }
    header = spark.read.csv(path, **options).columns
    # Spark names unnamed columns _c<index>, but reads those names as null when validating headers.
    raw_header = [
        _NULL_SENTINEL if name == f"_c{index}" else name
        for index, name in enumerate(header)
    ]
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*raw_header, MALFORMED_ROW_COLUMN)
        ]
    )
    validation_options = {
        "enforceSchema": False,
        "columnNameOfCorruptRecord": MALFORMED_ROW_COLUMN,
    }
    raw_df = spark.read.csv(path, schema, **validation_options, **options).toDF(
        *header, MALFORMED_ROW_COLUMN
    )
    # Prevent column pruning: Spark only checks the field count when a query reads every column.
    force_full_parse = length(concat_ws("", *map(quote_identifier, header))) >= 0
    return normalize_columns(
        raw_df.withColumn(
            MALFORMED_ROW_COLUMN, when(force_full_parse, col(MALFORMED_ROW_COLUMN))
        )
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: Schema,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files and conform them to ``schema``, matching columns by header name.

    Unparseable values become null, as do all values in a malformed row, since its fields may be
    misaligned.
    """
    raw_df = read_text_columns(spark, path, sep, multiline)
    validated_columns = {
        name: when(isnull(MALFORMED_ROW_COLUMN), col(name)) for name in schema
    }
    return conform_to_schema(raw_df.withColumns(validated_columns), schema)


def export_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    mode: str = "errorifexists",
) -> None:
    """Write ``columns`` (all by default) to a directory of delimited files, each with a header."""
    output_df = df.select(*columns) if columns else df
    output_df.write.csv(path, mode=mode, sep=sep, **_CSV_OPTIONS)
