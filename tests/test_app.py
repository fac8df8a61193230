"""Tests for app analyses that cannot be expressed in SQL and the end-to-end behaviour study."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallywell.operators import joins
from tallywell.operators.profiling import duplicate_report, null_profile
from tallywell.plans.app import behaviour, paths, propensity, queries
from tallywell.plans.app.events import CONTACTS, AppLog, invalid_events, valid_events
from tallywell.plans.app.study import run_behaviour_study
from tallywell.sources.datasets import Datasets
from tallywell.sources.delimited import read_delimited
from tests.brute_force import append_z_test_result
from tests.support import (
    assert_rows_match,
    get_expected_rows,
    create_df,
    with_row_counter,
    write_dataset,
)


def test_deduplicates_double_taps_but_keeps_distinct_search_types(spark):
    rows = [
        ("10:00:00.2", "search_1"),
        ("10:00:00.4", "search_1"),
        ("10:00:00", "search_2"),
    ]
    rows += [("10:00:09", "show_contacts"), ("25:00:00", "map")]
    raw_df = create_df(
        spark, [(f"2025-05-05 {t}", name, "u") for t, name in rows], "mobile_events"
    )
    log = AppLog.of(
        valid_events(raw_df).distinct(),
        create_df(spark, [("u", None)], "mobile_sources"),
    )
    steps = paths.path_steps(log).select("step", "source_event", "target_event")
    assert_rows_match(steps, [(2, "search", CONTACTS), (3, CONTACTS, None)])
    assert_rows_match(
        invalid_events(raw_df), [("2025-05-05 25:00:00", "map", "u", "bad_time")]
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_segment_conversion_ztests_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = map(
        append_z_test_result, get_expected_rows("segment_z_scores", data_dir)
    )
    assert_rows_match(queries.segment_conversion_ztests(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_conversion_probability_matches_iterated_markov_chain(spark, request, data):
    data_dir = request.getfixturevalue(data)
    transitions = Counter(
        {
            (source, target): n
            for source, target, n in get_expected_rows("session_moves", data_dir)
        }
    )
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    probabilities = Counter({CONTACTS: 1})
    for _ in range(2000):
        next_probabilities = Counter({CONTACTS: 1})
        for (source, target), n in transitions.items():
            next_probabilities[source] += (
                n / outgoing_counts[source] * probabilities[target]
            )
        probabilities = next_probabilities
    expected = [
        (name, n, transitions[name, CONTACTS] / n, probabilities[name])
        for name, n in outgoing_counts.items()
    ]
    assert_rows_match(queries.path_conversion_probability(spark, data_dir), expected)


def test_propensity_ranks_holdout_converters_higher(spark, store, sample, tmp_path):
    inputs = Datasets(spark, sample)
    scores = propensity.run_propensity_model(
        inputs, store, queries.HOLDOUT_FROM
    ).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    positive_scores, negative_scores = (
        [r.score for r in scores if r.holdout and r.converted == c]
        for c in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.65
    assert store.load("holdout_quality").first().auc == pytest.approx(auc, abs=0.01)

    # Check for target leakage: contact views and calls must not change a saved model's scores.
    for name in ("mobile_events", "mobile_sources"):
        write_dataset(tmp_path, name, pq.read_table(f"{sample}/{name}.parquet"))
    leakage_rows = [
        ("2025-05-30 10:00:00", event, r.user_id)
        for r in scores
        for event in propensity.LEAKAGE_EVENTS
    ]
    write_dataset(tmp_path, "mobile_events", leakage_rows)
    rescored_df = propensity.run_scoring(
        Datasets(spark, str(tmp_path)), store, store.root
    )
    assert_rows_match(rescored_df, [(row.user_id, row.score) for row in scores])


def test_study_writes_all_tables(spark, store, odd):
    run_behaviour_study(Datasets(spark, odd), store)
    for name in ("session_stats", "flow_nodes", "flow_edges", "scenario_funnels"):
        assert_rows_match(store.load(name), get_expected_rows(name, odd))
    assert_rows_match(store.load("sessions"), get_expected_rows("app_sessions", odd))
    assert store.load("segment_tests").count() == len(behaviour.SEGMENTS)

    raw_count = Datasets(spark, odd).read("mobile_events").count()
    valid_count = store.load("duplicate_report").first().total_rows
    assert store.load("invalid_events").count() + valid_count == raw_count

    schema = {
        "user_id": "string",
        "source": "string",
        "event_name": "string",
        "event_date": "date",
    }
    expected = [
        row[:2] + row[3:5] for row in get_expected_rows("app_events_prepared", odd)
    ]
    assert_rows_match(read_delimited(spark, store.path("events_csv"), schema), expected)


def test_study_reuses_intermediate_results_to_avoid_rescanning_inputs(
    spark, store, odd, monkeypatch
):
    raw_dfs = {
        name: Datasets(spark, odd).read(name)
        for name in ("mobile_events", "mobile_sources")
    }
    instrumented_dfs, row_counters = zip(*map(with_row_counter, raw_dfs.values()))
    monkeypatch.setattr(paths, "flow_nodes", Mock(wraps=paths.flow_nodes))
    run_behaviour_study(Mock(read=dict(zip(raw_dfs, instrumented_dfs)).get), store)
    assert [
        counter.value / df.count()
        for counter, df in zip(row_counters, raw_dfs.values())
    ] == [2, 2]
    assert paths.flow_nodes.call_count == 1

    valid_dfs = {"valid_events": valid_events(raw_dfs["mobile_events"])}
    assert_rows_match(
        store.load("duplicate_report"), duplicate_report(valid_dfs).collect()
    )
    assert_rows_match(store.load("null_profile"), null_profile(raw_dfs).collect())


def test_study_writes_data_quality_reports_when_no_events_are_valid(
    spark, store, tmp_path
):
    write_dataset(
        tmp_path, "mobile_events", [(None, "map", None)] * 2 + [("", None, "u")] * 2
    )
    write_dataset(tmp_path, "mobile_sources", [])
    assert run_behaviour_study(Datasets(spark, str(tmp_path)), store).isEmpty()
    assert_rows_match(
        store.load("duplicate_report"), [("valid_events", 0, 0, 0, 0, None)]
    )
    null_profile_df = store.load("null_profile").drop("column_name", "data_type")
    expected = [("mobile_events", 2, 2, 50.0)] * 3 + [
        ("mobile_sources", 0, 0, None)
    ] * 2
    assert_rows_match(null_profile_df, expected)


def test_export_salts_skewed_user_ids_with_or_without_installs(
    spark, store, tmp_path, monkeypatch
):
    event_counts = {"busy": 9, "unknown": 9, "quiet": 1}
    rows = [
        (f"2025-05-05 10:00:0{n}", "map", user)
        for user in event_counts
        for n in range(event_counts[user])
    ]
    write_dataset(tmp_path, "mobile_events", rows * 4)
    write_dataset(
        tmp_path, "mobile_sources", [("busy", "a"), ("busy", None), ("quiet", "a")] * 2
    )
    monkeypatch.setattr(joins, "SLICE_ROWS", 3)
    monkeypatch.setattr(joins, "materialize", Mock(wraps=joins.materialize))
    run_behaviour_study(Datasets(spark, str(tmp_path)), store)
    assert_rows_match(
        joins.materialize.call_args_list[0].args[0], [("busy", 3), ("unknown", 3)]
    )
    exported_df = read_delimited(spark, store.path("events_csv"), {"user_id": "string"})
    assert_rows_match(exported_df, [("busy",)] * 18 + [("quiet",)])
