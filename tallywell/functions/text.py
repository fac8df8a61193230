"""String expressions for normalizing spelling variants and extracting fields from text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_element_at,
    when,
)

from tallywell.functions import ColumnOrName, to_column


def recode(column: ColumnOrName, mapping: Mapping) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving others unchanged."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, column), column)


def replace_text(
    column: ColumnOrName, replacements: Iterable[tuple[str, str]]
) -> Column:
    """Apply literal replacements in order, each to the previous result."""
    text = to_column(column)
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def collapse_containing(column: ColumnOrName, substring: str, label: str) -> Column:
    """Replace values containing ``substring`` with ``label``, leaving others unchanged."""
    text = to_column(column)
    return when(text.contains(substring), label).otherwise(text)


def strip(column: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes only plain spaces."""
    return regexp_replace(column, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def text_before(column: ColumnOrName, delimiter: str) -> Column:
    """Return the text before the first ``delimiter``, or the whole string if it is absent."""
    return substring_index(column, delimiter, 1)


def text_after(column: ColumnOrName, delimiter: str) -> Column:
    """Return the text after the first ``delimiter``, or null if it is absent."""
    position = instr(column, delimiter)
    return when(position > 0, substr(column, position + len(delimiter)))
