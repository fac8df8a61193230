"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    month,
    pmod,
    substr,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

from tallywell.functions import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)
QUARTER_HOUR = timedelta(minutes=15)
DAY = timedelta(days=1)

ISO_DATE = "yyyy-MM-dd"
OPTIONAL_FRACTION = "[.SSSSSS]"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc_datetime(value: date | datetime) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def monday_of(day: date) -> date:
    """Return the Monday that starts the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def _to_iso_text(column: ColumnOrName, pattern: str) -> Column:
    """Put the date fields in ISO order; null unless the text exactly matches ``pattern``."""
    text = to_column(column)
    regex = re.escape(pattern.removesuffix(OPTIONAL_FRACTION))
    regex = re.sub("[yMdHms]", "[0-9]", regex.replace("yyyy", "(?!0000)yyyy"))
    if pattern.endswith(OPTIONAL_FRACTION):
        regex += r"(?:\.[0-9]{1,6})?"
    iso_text = text
    if not pattern.startswith(ISO_DATE):
        fields = [
            text.substr(pattern.index(f) + 1, len(f)) for f in ISO_DATE.split("-")
        ]
        iso_text = concat(concat_ws("-", *fields), substr(text, lit(len(ISO_DATE) + 1)))
    return when(text.rlike(rf"\A{regex}\z"), iso_text)


def parse_date(column: ColumnOrName, pattern: str = ISO_DATE) -> Column:
    """Parse a date, returning null unless it is valid and exactly matches ``pattern``."""
    return _to_iso_text(column, pattern).try_cast("date")


def parse_time(column: ColumnOrName, pattern: str) -> Column:
    """Parse a UTC timestamp, returning null unless it is valid and exactly matches ``pattern``.

    A pattern is ``yyyy``, ``MM`` and ``dd`` in any order with single-character separators, then
    optionally a space or ``T`` and ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss[.SSSSSS]``. Validating
    with a regex and casting is about three times as fast as Spark's pattern formatter.
    """
    if len(pattern) == len(ISO_DATE):
        return utc_midnight(parse_date(column, pattern))
    suffix = "Z" if "ss" in pattern else ":00Z"
    return concat(_to_iso_text(column, pattern), lit(suffix)).try_cast("timestamp")


def assume_utc(column: ColumnOrName) -> Column:
    """Interpret an ISO string or a timestamp without a time zone as UTC; null if invalid."""
    timestamp_ntz = to_column(column).try_cast("timestamp_ntz")
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds((timestamp_ntz - epoch).cast("decimal(19, 6)"))


def period_number(column: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the timestamp's ``interval`` (whole seconds) since the Unix epoch."""
    return floor(unix_seconds(column) / (interval // SECOND))


def floor_time(column: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its ``interval`` (whole seconds)."""
    return timestamp_seconds(period_number(column, interval) * (interval // SECOND))


def utc_date(column: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_number(column, DAY).cast("int"))


def utc_midnight(column: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(column).cast("bigint") * (DAY // SECOND))


def week_start(column: ColumnOrName) -> Column:
    """Return the Monday that starts the week containing the timestamp."""
    return trunc(utc_date(column), "week")


def second_of_day(column: ColumnOrName) -> Column:
    """Return the number of whole seconds since midnight UTC."""
    return pmod(unix_seconds(column), lit(DAY // SECOND))


def time_of_day(column: ColumnOrName) -> Column:
    """Format a timestamp's UTC time of day as ``HH:mm:ss``."""
    seconds = second_of_day(column)
    parts = (floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60)
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def format_iso_time(column: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string such as ``2025-04-16T20:15:00Z``."""
    return concat(
        utc_date(column).cast("string"), lit("T"), time_of_day(column), lit("Z")
    )


def calendar_parts(column: ColumnOrName) -> dict[str, Column]:
    """Return a timestamp's weekday (Monday is 0), ISO week, month and year, keyed by name."""
    day = utc_date(column)
    return {
        "weekday": weekday(day),
        "week": weekofyear(day),
        "month": month(day),
        "year": year(day),
    }


def in_time_range(
    column: ColumnOrName, start: date | datetime, end: date | datetime
) -> Column:
    """Check ``start <= timestamp < end`` in a form that supports predicate pushdown."""
    timestamp = to_column(column)
    return (timestamp >= lit(to_utc_datetime(start))) & (
        timestamp < lit(to_utc_datetime(end))
    )


def in_date_range(column: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp's date is between ``start_date`` and ``end_date``, inclusive."""
    return in_time_range(column, start_date, end_date + DAY)


def shift_time(column: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by exactly ``duration``, ignoring daylight saving time."""
    return timestamp_micros(unix_micros(column) + to_micros(duration))


def elapsed_units(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = SECOND
) -> Column:
    """Count units from ``start`` to ``end``, rounding down: minus one minute is day -1, not 0."""
    return floor((unix_micros(end) - unix_micros(start)) / to_micros(unit))


def round_to_second(column: ColumnOrName) -> Column:
    """Round a timestamp to the nearest second using half-even rounding."""
    return timestamp_micros(bround(unix_micros(column), -6))
