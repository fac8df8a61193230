"""Cleaning, summary statistics and daily volume for the app event log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.text import collapse_containing, recode
from tallywell.functions.times import parse_time, round_to_second, time_of_day, utc_date
from tallywell.operators.cleaning import (
    cast_columns,
    first_failure,
    filter_not_null,
    with_non_null_column,
)
from tallywell.operators.joins import salted_lookup, with_scalar_columns
from tallywell.operators.profiling import describe
from tallywell.sources.datasets import Datasets

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# The conversion event, its alias in the log, and the substring common to all search events.
CONTACTS = "contacts_show"
ALIASES = {"show_contacts": CONTACTS}
SEARCH = "search"


def invalid_events(raw: DataFrame) -> DataFrame:
    """Return raw rows that fail validation, with a ``status`` of no_user, no_name or bad_time."""
    checks = {
        "no_user": col("user_id").isNotNull(),
        "no_name": col("event_name").isNotNull(),
        "bad_time": parse_time("event_time", TIME_PATTERN).isNotNull(),
    }
    return raw.withColumn("status", first_failure(checks, "valid")).filter(
        "status <> 'valid'"
    )


def valid_events(raw: DataFrame) -> DataFrame:
    """Return valid rows, rounding timestamps to the second so double taps can be deduplicated."""
    non_null = filter_not_null(
        raw.select("user_id", "event_time", "event_name"), ["user_id", "event_name"]
    )
    return with_non_null_column(
        non_null, "event_time", round_to_second(parse_time("event_time", TIME_PATTERN))
    )


@dataclass(frozen=True)
class AppLog:
    """The cleaned event log, in which each event counts once per install source of its user.

    Users with no install record are dropped, and a user with two sources has every event twice.
    The two tables are kept separate so that analyses can aggregate per user before the join.
    """

    events: DataFrame
    installs: DataFrame

    @classmethod
    def of(cls, distinct_events: DataFrame, sources: DataFrame) -> AppLog:
        """Build the log, normalizing aliases and search events. Resulting duplicates are kept."""
        normalized_name = collapse_containing(
            recode("event_name", ALIASES), SEARCH, SEARCH
        )
        events = distinct_events.select(
            "user_id", "event_time", normalized_name.alias("event_name")
        )
        return cls(events, sources.select("user_id", "source").distinct())

    @classmethod
    def read(cls, inputs: Datasets) -> AppLog:
        """Read the log from a job's inputs, dropping invalid and duplicate events."""
        events = valid_events(inputs.read("mobile_events")).distinct()
        return cls.of(events, inputs.read("mobile_sources"))

    def rows(
        self, raw: DataFrame | None = None, counts: DataFrame | None = None
    ) -> DataFrame:
        """Join events to their install sources and add the event date and time of day.

        If the events aren't persisted, pass the ``raw`` log to make hot key detection cheaper.
        If a per-user event ``count`` is already available, pass it as ``counts`` instead.
        """
        joined = salted_lookup(
            self.events, self.installs, ["user_id"], census=raw, counts=counts
        )
        return joined.select(
            "user_id",
            "source",
            "event_time",
            "event_name",
            utc_date("event_time").alias("event_date"),
            time_of_day("event_time").alias("time_of_day"),
        )

    def per_install(self, user_aggregates: DataFrame) -> DataFrame:
        """Join per-user aggregates to installs, repeating each row for every user ``source``."""
        return user_aggregates.join(self.installs, "user_id")


def user_actions(log: AppLog) -> DataFrame:
    """Return the ``events`` count and the first and last timestamps per user and event name."""
    actions = log.events.groupBy("user_id", "event_name").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("events"),
    )
    return _join_installs(log, actions)


def _join_installs(log: AppLog, user_aggregates: DataFrame) -> DataFrame:
    """Keep aggregates for users with an install record, counting ``events`` once per source."""
    group_columns = user_aggregates.drop("events").columns
    return (
        log.per_install(user_aggregates)
        .groupBy(*group_columns)
        .agg(*sum_columns(["events"]))
    )


def log_overview(actions: DataFrame) -> DataFrame:
    """Summarize the log's size, date range and distribution of events per user in one row."""
    totals = actions.agg(
        *sum_columns(["events"]),
        count_distinct("event_name").alias("event_kinds"),
        utc_date(F.min("first_time")).alias("first_date"),
        utc_date(F.max("last_time")).alias("last_date"),
    )
    user_stats = describe(
        actions.groupBy("user_id").agg(*sum_columns(["events"])), ["events"]
    )
    user_stats = cast_columns(user_stats, {"minimum": "bigint", "maximum": "bigint"})
    return with_scalar_columns(totals, user_stats).selectExpr(
        "events",
        "event_kinds",
        "n AS users",
        "first_date",
        "last_date",
        *user_stats.columns[2:],
    )


def daily_events(log: AppLog) -> DataFrame:
    """Count events, users, new users and users who viewed contacts, per day."""
    user_days = log.events.groupBy(
        "user_id", utc_date("event_time").alias("event_date")
    ).agg(
        count("*").alias("events"),
        bool_or(col("event_name") == CONTACTS).alias("converted"),
    )
    is_new = col("event_date") == F.min("event_date").over(
        Window.partitionBy("user_id")
    )
    return (
        _join_installs(log, user_days)
        .withColumn("is_new", is_new)
        .groupBy("event_date")
        .agg(
            *sum_columns(["events"]),
            count("*").alias("users"),
            count_if("is_new").alias("new_users"),
            count_if("converted").alias("contact_users"),
        )
    )
