"""App sessionization, session statistics and install source comparison."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, nullifzero

from tallywell.functions.numbers import ratio
from tallywell.functions.times import elapsed_units
from tallywell.operators.joins import align_on_key
from tallywell.operators.profiling import describe
from tallywell.operators.quantiles import quantiles
from tallywell.operators.reshape import union_all
from tallywell.operators.sessions import activity_spans, merge_spans
from tallywell.plans.app.events import CONTACTS, AppLog
from tallywell.session import materialize

TIMEOUT_CHOICES = (5, 10, 20, 30, 60, 120)


def contact_spans(log: AppLog) -> DataFrame:
    """Return contiguous activity spans per user and source, with a contact view as the goal."""
    is_goal = col("event_name") == CONTACTS
    return log.per_install(
        activity_spans(log.events, ["user_id"], "event_time", is_goal)
    )


def app_sessions(log: AppLog) -> DataFrame:
    """Return each user's sessions (30-minute timeout), with the idle time before each."""
    return merge_spans(contact_spans(log), ["user_id"]).selectExpr(
        "user_id",
        "session_seq",
        "session_start",
        "session_end",
        "duration_seconds",
        "events",
        "goal_time IS NOT NULL AS reached_contacts",
        "idle_seconds",
    )


def session_stats(sessions: DataFrame) -> DataFrame:
    """Summarize the distributions of session duration, sessions per user and events per session.

    Zero-duration sessions are single taps and are excluded from sessions per user.
    """
    per_session = sessions.selectExpr(
        "duration_seconds AS duration_all",
        "nullif(duration_seconds, 0) AS duration_positive",
        "events AS events_per_session",
    )
    nonzero_sessions_by_user = sessions.filter("duration_seconds > 0").groupBy(
        "user_id"
    )
    per_user = nonzero_sessions_by_user.agg(count("*").alias("sessions_per_user"))
    return describe(
        union_all([per_session, per_user]), [*per_session.columns, "sessions_per_user"]
    )


def timeout_sensitivity(
    log: AppLog, timeout_minutes: Sequence[int] = TIMEOUT_CHOICES
) -> DataFrame:
    """Compute the session count, mean duration and mean event count for each candidate timeout.

    The log is sessionized once, with the shortest timeout; longer ones only merge adjacent sessions.
    """
    min_timeout = timedelta(minutes=min(timeout_minutes))
    spans = activity_spans(log.events, ["user_id"], "event_time", timeout=min_timeout)
    base_sessions = merge_spans(log.per_install(spans), ["user_id"], min_timeout)
    timeouts = explode(lit(list(timeout_minutes)))
    is_within_timeout = "(idle_seconds <= 60 * timeout_minutes) IS TRUE"
    by_timeout = base_sessions.withColumn("timeout_minutes", timeouts).groupBy(
        "timeout_minutes"
    )
    session_count = expr(f"count_if(NOT {is_within_timeout})")
    total_seconds = expr(
        f"sum(duration_seconds + IF({is_within_timeout}, idle_seconds, 0))"
    )
    return by_timeout.agg(
        session_count.alias("sessions"),
        ratio(total_seconds, session_count).alias("mean_seconds"),
        ratio(F.sum("events"), session_count).alias("mean_events"),
    )


def source_quality(log: AppLog) -> DataFrame:
    """Compute session metrics, conversion rate and time to contact view per install source."""
    user_keys = ["user_id", "source"]
    sessions = materialize(
        merge_spans(contact_spans(log).dropna(subset="source"), user_keys)
    )
    seconds_to_contact = elapsed_units(F.min("session_start"), F.min("goal_time"))
    users = sessions.groupBy(*user_keys).agg(
        seconds_to_contact.alias("wait"), count("*").alias("sessions")
    )
    users = materialize(users.drop("user_id"))

    counts = users.groupBy("source").agg(
        count("*").alias("users"),
        F.sum("sessions").alias("sessions"),
        count("wait").alias("converters"),
    )
    nonzero_duration = nullifzero("duration_seconds")
    source_metrics = [
        counts,
        quantiles(
            sessions, ["source"], nonzero_duration, {"median_session_seconds": 0.5}
        ),
        quantiles(users, ["source"], "wait", {"median_seconds_to_contact": 0.5}),
    ]
    return align_on_key(source_metrics, ["source"]).select(
        "source",
        "users",
        "sessions",
        "median_session_seconds",
        "converters",
        ratio("converters", "users").alias("conversion"),
        "median_seconds_to_contact",
    )
