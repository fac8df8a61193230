"""Analyses of how each user action relates to conversion (viewing a seller's contacts).

Every function takes the per-user ``actions`` from :func:`tallywell.plans.app.events.user_actions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    stack,
    when,
)

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import rounded_percent
from tallywell.operators.correlation import (
    correlation_matrix,
    count_moments,
    pearson_from_sums,
)
from tallywell.operators.funnels import first_time_aggregates, funnel
from tallywell.operators.joins import mark_exists, with_scalar_columns
from tallywell.operators.reshape import literal_rows, union_all
from tallywell.operators.significance import group_ztest
from tallywell.plans.app.events import CONTACTS

# The app's canonical event names, after merging aliases.
ACTIONS = (
    "advert_open",
    "contacts_call",
    "contacts_show",
    "favorites_add",
    "map",
    "photos_show",
    "search",
    "tips_click",
    "tips_show",
)
# Recommendations are shown automatically, so they do not indicate user intent.
AUTOMATIC_EVENT = "tips_show"

# Conversion paths to report as funnels.
SCENARIOS = (
    ("map", "tips_show", CONTACTS),
    ("tips_show", CONTACTS),
    ("photos_show", CONTACTS),
    ("advert_open", "tips_show", CONTACTS),
    ("search", "photos_show", CONTACTS),
    ("search", CONTACTS),
)
# (base event, extra event) pairs to test for a difference in conversion rate.
SEGMENTS = (("tips_show", "tips_click"), ("search", "photos_show"))


def scenario_funnels(
    actions: DataFrame, scenarios: Sequence[Sequence[str]] = SCENARIOS
) -> DataFrame:
    """Build ordered funnels that end with viewing a seller's contacts."""
    steps = (step for scenario in scenarios for step in scenario)
    users = actions.groupBy("user_id").agg(
        *first_time_aggregates("event_name", "first_time", steps)
    )
    return funnel(users, scenarios)


def event_matrix(actions: DataFrame, event_names: Sequence[str] = ACTIONS) -> DataFrame:
    """Pivot to one row per user with event counts and the first event and first contact times.

    Events not in ``event_names`` are counted in ``n_other``.
    """
    event_name = col("event_name")
    conditions = {
        **{f"n_{name}": event_name == name for name in event_names},
        "n_other": ~event_name.isin(*event_names),
    }
    return actions.groupBy("user_id").agg(
        *(
            _count_events_where(condition).alias(column)
            for column, condition in conditions.items()
        ),
        F.min("first_time").alias("first_event_time"),
        F.min(when(event_name == CONTACTS, col("first_time"))).alias(
            "first_contact_time"
        ),
    )


def event_correlation(actions: DataFrame) -> DataFrame:
    """Compute correlations between per-user event counts, treating contact views as binary."""
    matrix = correlation_matrix(
        _with_intensity(actions), "user_id", "event_name", "intensity"
    )
    return matrix.toDF("event_x", "event_y", "r")


def segment_tests(
    actions: DataFrame, segments: Sequence[tuple[str, str]] = SEGMENTS
) -> DataFrame:
    """Test the conversion rate of users with both events (a) against only the base event (b)."""
    event_names = list(
        dict.fromkeys([CONTACTS, *(name for pair in segments for name in pair)])
    )
    users = actions.filter(col("event_name").isin(event_names)).groupBy("user_id")
    # Add a placeholder user in neither group so each segment has a row even if the log is empty.
    placeholder_user = literal_rows(actions.sparkSession, [([],)], "done array<string>")
    users = union_all(
        [users.agg(collect_set("event_name").alias("done")), placeholder_user]
    )
    keys = ["base_event", "extra_event"]
    pairs = stack(
        lit(len(segments)), *(lit(name) for pair in segments for name in pair)
    )
    has_base, has_extra = (array_contains("done", col(key)) for key in keys)
    converted = array_contains("done", CONTACTS)
    user_segments = users.select("done", pairs.alias(*keys))
    return group_ztest(
        user_segments, has_base & has_extra, has_base & ~has_extra, converted, keys
    )


def action_report(actions: DataFrame) -> DataFrame:
    """Report each action's reach, usage among converters and correlation with conversion."""
    event_name = col("event_name")
    flagged = mark_exists(
        actions, actions.filter(event_name == CONTACTS), ["user_id"], "is_converter"
    )
    per_action = (
        _with_intensity(flagged)
        .groupBy("event_name")
        .agg(
            *sum_columns(["events"]),
            count("*").alias("users"),
            count_if("is_converter").alias("converters"),
            _count_events_where(col("is_converter")).alias("among_converters"),
            expr("sum(IF(is_converter, intensity, 0)) AS products"),
            *count_moments("intensity"),
        )
    )
    totals = actions.agg(
        count_distinct("user_id").alias("n"),
        count_if(event_name == CONTACTS).alias("converted"),
    )
    is_intent_signal = ~event_name.isin(CONTACTS, AUTOMATIC_EVENT)
    conversion_pct = rounded_percent("converters", "users", 1)
    r = pearson_from_sums("n", "total", "squares", "converted", "converted", "products")
    return with_scalar_columns(per_action, totals).select(
        "event_name",
        "events",
        "users",
        rounded_percent("users", "n", 1).alias("users_pct"),
        "converters",
        when(is_intent_signal, col("among_converters")).alias("converter_events"),
        when(event_name != AUTOMATIC_EVENT, conversion_pct).alias("conversion_pct"),
        r.alias("target_r"),
    )


def _count_events_where(condition: Column) -> Column:
    return F.sum(when(condition, col("events")).otherwise(0))


def _with_intensity(actions: DataFrame) -> DataFrame:
    intensity = when(col("event_name") == CONTACTS, 1).otherwise(col("events"))
    return actions.withColumn("intensity", intensity)
