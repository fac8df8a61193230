"""Tests for sessionization, session steps, funnels and ranking against pure Python references."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc

from tallywell.operators.funnels import first_time_aggregates, funnel
from tallywell.operators.ranking import latest_rows, top_rows, with_rank
from tallywell.operators.sessions import TIMEOUT, session_steps
from tallywell.session import override_conf
from tests.support import assert_rows_match, at, create_df, sessionize

START_TIME = at("2025-05-05")
EVENTS_SCHEMA = "user string, time timestamp, name string"


def generate_random_events(seed):
    rng = random.Random(seed)
    gap_seconds = [0, 0, 1, 600, 1799, 1800, 1800.000001, 1801, 7200]
    return [
        (user, START_TIME + timedelta(seconds=offset), rng.choice("aabgZ"))
        for user in "uvw"
        for offset in itertools.accumulate(rng.choices(gap_seconds, k=120))
    ]


def reference_sessionize(events, timeout=TIMEOUT):
    for user, user_events in itertools.groupby(
        sorted(events), key=lambda event: event[0]
    ):
        sessions = []
        for event in user_events:
            if not sessions or event[1] - sessions[-1][-1][1] > timeout:
                sessions.append([])
            sessions[-1].append(event)
        yield from (
            (user, session_seq, rows)
            for session_seq, rows in enumerate(sessions, start=1)
        )


def test_gap_equal_to_timeout_continues_session(spark):
    times = [START_TIME + timedelta(seconds=s) for s in (0, 1800, 3601)]
    sessions = sessionize(
        create_df(spark, [("u", t, "a") for t in times], EVENTS_SCHEMA),
        ["user"],
        "time",
    )
    actual = sessions.select(
        "session_seq", "events", "duration_seconds", "idle_seconds"
    )
    assert_rows_match(actual, [(1, 2, 1800, None), (2, 1, 0, 1801)])


@pytest.mark.parametrize("timeout", [TIMEOUT, timedelta(seconds=700)])
def test_sessions_match_reference_implementation(spark, timeout):
    events = generate_random_events(1)
    events_df = create_df(spark, events, EVENTS_SCHEMA).repartition(5)
    actual = sessionize(events_df, ["user"], "time", col("name") == "g", timeout)
    expected = []
    for user, session_seq, rows in reference_sessionize(events, timeout):
        goal_time = next((time for _, time, name in rows if name == "g"), None)
        expected.append(
            (user, session_seq, rows[0][1], rows[-1][1], len(rows), goal_time)
        )
    assert_rows_match(actual.drop("duration_seconds", "idle_seconds"), expected)


@pytest.mark.parametrize("goal", [None, "g"])
@pytest.mark.parametrize("copies", [None, "uuuv"])
def test_session_steps_match_reference_implementation(spark, goal, copies):
    events = generate_random_events(2)
    joined_events = [
        event for event in events for user in copies or "uvw" if user == event[0]
    ]
    expected = []
    for user, session_seq, rows in reference_sessionize(joined_events):
        names = [name for _, _, name in rows]
        step_count = names.index(goal) + 1 if goal in names else len(names)
        for step, (_, time, name) in enumerate(rows[:step_count], start=1):
            expected.append((user, session_seq, step, time, name, [*names, None][step]))

    events_with_nulls = [
        (None, START_TIME, "a"),
        ("u", None, "a"),
        ("u", START_TIME, None),
    ]
    events_df = create_df(spark, events + events_with_nulls, EVENTS_SCHEMA).repartition(
        5
    )
    users_df = create_df(spark, zip(copies), "user string") if copies else None
    assert_rows_match(
        session_steps(events_df, ["user"], "time", "name", goal, users_df), expected
    )


def test_funnel_requires_strictly_increasing_first_event_times(spark):
    histories = {
        "forward": "A1 B2",
        "back first": "B1 A2 B3",
        "at once": "A1 B1",
        "late": "B1",
    }
    rows = [
        (user, int(e[1]), e[0]) for user, log in histories.items() for e in log.split()
    ]
    events = create_df(spark, rows, "user string, time int, name string")
    users = events.groupBy("user").agg(
        *first_time_aggregates("name", "time", ["A", "B", "c.d"])
    )
    expected = [
        ("A>B", 1, "A", 3, 100.0, None),
        ("A>B", 2, "B", 1, 100 / 3, 100 / 3),
        ("c.d>B", 1, "c.d", 0, None, None),
        ("c.d>B", 2, "B", 0, None, None),
    ]
    assert_rows_match(funnel(users, [["A", "B"], ["c.d", "B"]]), expected)


def test_ranks_are_consecutive_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randrange(20), n)
        for n in range(600)
    ]
    df = create_df(spark, rows, "key string, score int, id int").repartition(4)
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_rank(df, ["key"], [desc("score"), "id"], "rank").collect()
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    groups = ([row for row in sorted_rows if row[0] == key] for key in ("a", "b", None))
    assert_rows_match(
        actual, [(*row, n) for group in groups for n, row in enumerate(group, 1)]
    )


def test_top_and_latest_rows(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), ("b", 0, "only")]
    df = create_df(spark, rows, "key string, version int, text string")
    assert_rows_match(latest_rows(df, ["key"], ["version"]), [rows[1], rows[3]])
    assert_rows_match(
        top_rows(df, [desc("version")], 2, "n"), [(*rows[1], 1), (*rows[1], 2)]
    )
    assert_rows_match(
        top_rows(df, ["version"], 1, "n", ["key"]), [(*rows[0], 1), (*rows[3], 1)]
    )
