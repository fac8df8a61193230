"""End-to-end app behaviour pipeline, from raw logs to the per-action report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tallywell.operators.profiling import (
    count_row_occurrences,
    duplicate_report,
    null_profile,
    summarize_duplicates,
)
from tallywell.plans.app import behaviour, events, paths, sessions
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

EXPORTED_COLUMNS = ("user_id", "source", "event_name", "event_date")


def run_behaviour_study(inputs: Datasets, store: ResultStore) -> DataFrame:
    """Write the study's tables and return the report relating each action to contact views."""
    raw_tables = {
        name: inputs.read(name) for name in ("mobile_events", "mobile_sources")
    }
    valid_events = events.valid_events(raw_tables["mobile_events"])
    distinct_events, invalid_events = store.save_all(
        {
            "distinct_events": lambda: count_row_occurrences(valid_events),
            "invalid_events": lambda: events.invalid_events(
                raw_tables["mobile_events"]
            ),
        }
    ).values()
    # Reuse these counts for the data quality reports and for hot key detection in the export.
    duplicate_stats = materialize(summarize_duplicates(distinct_events, ["user_id"]))
    _write_quality_reports(store, raw_tables, invalid_events, duplicate_stats)

    log = events.AppLog.of(distinct_events, raw_tables["mobile_sources"])
    log = replace(log, installs=materialize(log.installs))
    event_counts = duplicate_stats.selectExpr("user_id", "distinct_rows AS count")
    store.export_csv("events_csv", log.rows(counts=event_counts), EXPORTED_COLUMNS)

    actions, user_sessions, transitions = store.save_all(
        {
            "user_actions": lambda: events.user_actions(log),
            "sessions": lambda: sessions.app_sessions(log),
            "transitions": lambda: paths.count_initial_transitions(
                paths.path_steps(log)
            ),
        }
    ).values()
    nodes = store.save("flow_nodes", paths.flow_nodes(transitions))
    return store.save_all(
        {
            "action_report": lambda: behaviour.action_report(actions),
            "session_stats": lambda: sessions.session_stats(user_sessions),
            "flow_edges": lambda: paths.flow_edges(transitions, nodes=nodes),
            "scenario_funnels": lambda: behaviour.scenario_funnels(actions),
            "segment_tests": lambda: behaviour.segment_tests(actions),
        }
    )["action_report"]


def _write_quality_reports(
    store: ResultStore,
    raw_tables: dict[str, DataFrame],
    invalid_events: DataFrame,
    duplicate_stats: DataFrame,
) -> None:
    """Write the duplicate report and the null profile without rescanning the raw events."""
    report = duplicate_report({"valid_events": duplicate_stats}, tallied=True)
    valid_row_count = store.save("duplicate_report", report).first()["total_rows"]
    # Valid events contain no nulls, so only the invalid events need to be profiled.
    tables_to_profile = {**raw_tables, "mobile_events": invalid_events.drop("status")}
    store.save(
        "null_profile",
        null_profile(tables_to_profile, {"mobile_events": valid_row_count}),
    )
