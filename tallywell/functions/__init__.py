"""Column expressions: everything here maps columns to a column and runs no action."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Accept a column or its name."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """A column name that is safe inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
