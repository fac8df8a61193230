"""Property-based tests that check invariants on inputs generated by Hypothesis."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallywell.functions.times import monday_of
from tallywell.operators import cohorts
from tallywell.operators.funnels import first_time_aggregates, funnel
from tallywell.operators.sessions import merge_spans
from tallywell.plans.feed import audience
from tests.support import assert_rows_match, at, day, create_df, sessionize

EVENTS_SCHEMA = "user_id bigint, time timestamp, name string"
TIMESTAMP_STRATEGY = st.integers(0, 2000).map(
    lambda n: at("2025-03-01") + n * timedelta(minutes=15)
)
rows = st.tuples(st.integers(0, 4), TIMESTAMP_STRATEGY, st.sampled_from("abc"))
logs = st.lists(rows, min_size=12, max_size=60)
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(logs)
def test_retention_starts_at_one_and_conversion_is_non_decreasing(spark, events):
    events_df = create_df(spark, events, EVENTS_SCHEMA)
    cohort = events_df.groupBy("user_id").agg(F.min("time").alias("first_ts"))
    assert min(cohorts.retention(cohort, events_df, "time").collect()).retention == 1
    curve = cohorts.conversion(cohort, events_df.filter("name = 'a'"), "time")
    rates = [row.conversion for row in sorted(curve.collect())]
    assert rates == sorted(rates) and rates[-1] <= 1


@few_examples
@given(logs)
def test_funnel_counts_are_non_increasing(spark, events):
    users = (
        create_df(spark, events, EVENTS_SCHEMA)
        .groupBy("user_id")
        .agg(*first_time_aggregates("name", "time", "abc"))
    )
    counts = [row.users for row in sorted(funnel(users, ["abc"]).collect())]
    assert counts == sorted(counts, reverse=True)
    assert counts[0] == len({user for user, _, name in events if name == "a"})


@few_examples
@given(logs)
def test_previous_week_users_are_retained_or_churned(spark, events):
    active_users = Counter(
        week for _, week in {(user, monday_of(time.date())) for user, time, _ in events}
    )
    flow = audience.audience_flow(
        create_df(spark, events, EVENTS_SCHEMA), day("2026-01-01")
    )
    for week in audience.pivot_audience_flow(flow).collect():
        assert week.retained_users - week.gone_users == active_users[week.previous_week]
        assert week.retained_users + week.new_users == active_users[week.this_week]


@few_examples
@given(logs)
def test_merged_partial_sessions_match_full_sessionization(spark, events):
    def build_sessions(batch):
        return sessionize(
            create_df(spark, batch, EVENTS_SCHEMA),
            ["user_id"],
            "time",
            col("name") == "a",
        )

    partial_sessions = build_sessions(events[::2]).unionByName(
        build_sessions(events[1::2])
    )
    assert_rows_match(
        merge_spans(partial_sessions, ["user_id"]), build_sessions(events).collect()
    )
