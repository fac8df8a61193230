"""Sessionization and step numbering without sorting all of a user's events in one task.

Time is bucketed into slots the length of the timeout, so all of a user's events in a slot belong
to the same session. Events are aggregated per slot, and only those aggregates are sorted per user.
With a 30-minute timeout, that is at most 48 rows per user per day, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
    unix_micros,
    when,
)

from tallywell.functions.aggregates import earliest_non_null
from tallywell.functions.times import elapsed_units, to_micros, period_number
from tallywell.operators.cleaning import filter_not_null
from tallywell.operators.windows import running_sum

TIMEOUT = timedelta(minutes=30)


def activity_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_goal: Column | None = None,
    timeout: timedelta = TIMEOUT,
) -> DataFrame:
    """Aggregate events into per-slot spans with bounds, ``events`` count and first ``goal_time``."""
    goal_time = when(lit(False) if is_goal is None else is_goal, col(time_col))
    slotted = events.withColumn("_slot", period_number(time_col, timeout))
    return _summarize_slots(
        slotted, keys, time_col, F.min(goal_time).alias("goal_time")
    ).drop("_slot")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], timeout: timedelta = TIMEOUT
) -> DataFrame:
    """Merge spans that overlap or are within the timeout into numbered sessions with durations.

    Spans can be existing sessions, which lets late-arriving events merge into stored sessions.
    """
    previous_end = lag("session_end").over(
        Window.partitionBy(*keys).orderBy("session_seq")
    )
    return (
        _with_session_seq(spans, keys, timeout)
        .groupBy(*keys, "session_seq")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.min("goal_time").alias("goal_time"),
        )
        .withColumn("duration_seconds", elapsed_units("session_start", "session_end"))
        .withColumn("idle_seconds", elapsed_units(previous_end, "session_start"))
    )


def session_steps(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name_col: str,
    goal: str | None = None,
    multiplicity_df: DataFrame | None = None,
    timeout: timedelta = TIMEOUT,
) -> DataFrame:
    """Return each event with its ``session_seq``, 1-based ``step`` and ``next_name``.

    Events with a null key, time or name are dropped; the rest are ordered by time, then name. If
    ``goal`` is given, each session is truncated after its first event with that name. If
    ``multiplicity_df`` is given, each event is repeated once per row with the same key in it. This
    is equivalent to joining the two first, but avoids shuffling the events by key.
    """
    slot_keys = [*keys, "_slot"]
    session_keys = [*keys, "session_seq"]
    is_goal = col(name_col).eqNullSafe(goal).cast("int")
    slotted = events.select(
        *keys, time_col, name_col, period_number(time_col, timeout).alias("_slot")
    )
    slotted = filter_not_null(slotted, [*slot_keys, name_col]).repartition(*slot_keys)

    first_event = earliest_non_null(name_col, time_col)["value"].alias("opening")
    slots = _summarize_slots(
        slotted, keys, time_col, F.sum(is_goal).alias("goals"), first_event
    )
    if multiplicity_df is None:
        slots = slots.withColumn("_copies", lit(1))
    else:
        slots = slots.join(
            multiplicity_df.groupBy(*keys).agg(count("*").alias("_copies")), list(keys)
        )
    earlier_events = running_sum("events", session_keys, "_slot") - col("events")
    slot_metadata = _with_session_seq(slots, keys, timeout).select(
        *slot_keys,
        "session_seq",
        "_copies",
        (earlier_events * col("_copies")).alias("_earlier_steps"),
        (running_sum("goals", session_keys, "_slot") - col("goals")).alias(
            "_earlier_goals"
        ),
        lead("opening")
        .over(Window.partitionBy(*session_keys).orderBy("_slot"))
        .alias("_sequel"),
    )

    slot_window = Window.partitionBy(*slot_keys).orderBy(time_col, name_col, "_copy")
    earlier_goals_in_slot = (
        running_sum(is_goal, slot_keys, time_col, name_col, "_copy") - is_goal
    )
    joined = slotted.join(slot_metadata, slot_keys)
    steps = joined.withColumn("_copy", expr("explode(sequence(1, _copies))")).select(
        *session_keys,
        (col("_earlier_steps") + row_number().over(slot_window)).alias("step"),
        time_col,
        name_col,
        coalesce(lead(name_col).over(slot_window), "_sequel").alias("next_name"),
        (col("_earlier_goals") + earlier_goals_in_slot).alias("_goals"),
    )
    return (steps if goal is None else steps.filter("_goals = 0")).drop("_goals")


def _summarize_slots(
    slotted: DataFrame, keys: Sequence[str], time_col: str, *extra_aggs: Column
) -> DataFrame:
    return slotted.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        count("*").alias("events"),
        *extra_aggs,
    )


def _with_session_seq(
    spans: DataFrame, keys: Sequence[str], timeout: timedelta
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_micros("session_start") - unix_micros(
        max_previous_end
    ) > to_micros(timeout)
    return spans.withColumn(
        "session_seq", (count_if(is_new_session).over(window) + 1).cast("int")
    )
