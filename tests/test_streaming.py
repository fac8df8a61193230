"""Test streaming against batch results with out-of-order data, restarts and replayed batches."""

from __future__ import annotations

import os
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywell.plans.experiment.evaluation import Experiment
from tallywell.plans.web.vacancies import VACANCY_PREFIX, run_vacancy_extraction
from tallywell.session import override_conf
from tallywell.sources.datasets import Datasets
from tallywell.streaming.app import SessionStream
from tallywell.streaming.experiment import FunnelStream
from tallywell.streaming.feed import (
    DailyKpiStream,
    DropAlertStream,
    IntervalMetricStream,
    OutageAlertStream,
)
from tallywell.streaming.vacancies import VacancyStream
from tallywell.streaming.watermarked import (
    FinalizedAlertStream,
    FinalizedIntervalStream,
)
from tests.support import (
    Stopped,
    assert_rows_match,
    at,
    list_partition_files,
    get_expected_rows,
    run_sql,
    fail_after,
    write_dataset,
)

FEED_LOGS = ["feed_actions", "message_actions"]


def fail_before_commit_and_restart(job, monkeypatch):
    """Fail after a batch is written but before it is committed, then restart to replay it."""
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(type(job), "process", fail_after(type(job).process))
        job.catch_up()
    return job.catch_up()


def get_rewritten_days(job, files_before):
    files = list_partition_files(job.store.path(job.name))
    return sorted(day for day in files if files[day] != files_before.get(day))


def append_views(data_dir, times):
    views = [{"user_id": 1, "time": time, "action": "view"} for time in times]
    write_dataset(data_dir, "feed_actions", views)
    write_dataset(data_dir, "message_actions", [(1, 2, time) for time in set(times)])


def append_view_drop(data_dir, now):
    """Append two views at ``now`` and about ten at that time on each of the previous three days."""
    counts = {3: 11, 2: 10, 1: 9, 0: 2}
    append_views(
        data_dir, [now - timedelta(days=d) for d, n in counts.items() for _ in range(n)]
    )


@pytest.mark.parametrize(
    ("kind", "logs", "statement"),
    [
        (IntervalMetricStream, FEED_LOGS, "stream_interval_metrics"),
        (DailyKpiStream, FEED_LOGS, "stream_daily_kpis"),
        (SessionStream, ["mobile_events"], "stream_app_sessions"),
        (FunnelStream, ["experiment_events"], "stream_experiment_funnel"),
    ],
)
def test_stream_equals_batch(
    spark, store, odd, tmp_path, monkeypatch, kind, logs, statement
):
    write_dataset(
        tmp_path, "mobile_sources", pq.read_table(f"{odd}/mobile_sources.parquet")
    )
    job = kind(Datasets(spark, str(tmp_path)), store)
    for batch in range(3):
        for name in logs:
            rows = pq.read_table(f"{odd}/{name}.parquet")
            shuffled_indices = np.random.default_rng(8).permutation(len(rows))
            write_dataset(tmp_path, name, rows.take(shuffled_indices[batch::3]))
        result = (
            fail_before_commit_and_restart(job, monkeypatch)
            if batch == 1
            else job.catch_up()
        )
    assert_rows_match(result, get_expected_rows(statement, odd))


def test_late_event_merges_sessions_across_midnight(spark, store, tmp_path):
    write_dataset(tmp_path, "mobile_sources", [("u", "store")])
    job = SessionStream(Datasets(spark, str(tmp_path)), store)
    times = [
        f"2025-05-{time}:00"
        for time in ("01 10:00", "05 23:40", "06 00:40", "09 10:00")
    ]
    write_dataset(tmp_path, "mobile_events", [(time, "map", "u") for time in times])
    assert job.catch_up().count() == 4
    files_before = list_partition_files(store.path(job.name))

    late_events = [
        ("2025-05-06 00:10:00", "show_contacts", "u"),
        (f"{times[2]}.3", "map", "u"),
    ]
    write_dataset(tmp_path, "mobile_events", [*late_events, (None, "map", "u")])
    first, *merged_bounds, last = map(at, times)
    single_event_sessions = [("u", time, time, 1, False) for time in (first, last)]
    assert_rows_match(
        job.catch_up(), [*single_event_sessions, ("u", *merged_bounds, 3, True)]
    )
    assert get_rewritten_days(job, files_before) == ["2025-05-05", "2025-05-06"]
    assert store.load("live_invalid_events").count() == 1


@pytest.mark.parametrize("kind", [IntervalMetricStream, DailyKpiStream])
def test_late_batch_updates_only_affected_state_and_partitions(
    spark, store, odd, tmp_path, kind
):
    for name in FEED_LOGS:
        write_dataset(tmp_path, name, pq.read_table(f"{odd}/{name}.parquet"))
    job = kind(Datasets(spark, str(tmp_path)), store)
    job.catch_up()
    files_before = list_partition_files(store.path(job.name))
    append_views(tmp_path, [at("2025-03-25 20:05")])
    query = job.start()
    query.awaitTermination()
    assert (
        sum(operator.numRowsUpdated for operator in query.lastProgress.stateOperators)
        <= 3
    )
    assert get_rewritten_days(job, files_before) == ["2025-03-25"]


def test_funnel_recomputes_only_devices_in_batch(
    spark, store, odd, tmp_path, monkeypatch
):
    write_dataset(
        tmp_path, "experiment_events", pq.read_table(f"{odd}/experiment_events.parquet")
    )
    job = FunnelStream(Datasets(spark, str(tmp_path)), store)
    job.catch_up()
    files_before = list_partition_files(job.table.path)
    row_counts = []
    funnel = Experiment.funnel

    def funnel_spy(experiment, df):
        row_counts.append(df.count())
        return funnel(experiment, df)

    monkeypatch.setattr(Experiment, "funnel", funnel_spy)
    write_dataset(
        tmp_path, "experiment_events", [("home_view", 30, at("2025-06-09"), 248)]
    )
    assert_rows_match(
        job.catch_up(), get_expected_rows("stream_experiment_funnel", tmp_path)
    )
    assert row_counts == [1, 1] and list_partition_files(job.table.path) == files_before


def test_running_stream_alerts_when_no_events_arrive(
    spark, store, tmp_path, monkeypatch
):
    start = at("2025-04-16 20:00")
    append_views(
        tmp_path,
        [start - timedelta(days=d, minutes=-m) for d in (1, 2) for m in (0, 15)],
    )
    minute_offsets = [1, 16, 31]

    def fake_clock():
        if not minute_offsets:
            raise Stopped
        return start + timedelta(minutes=minute_offsets.pop(0))

    monkeypatch.setattr("tallywell.streaming.feed.TICK_SECONDS", 1)
    job = OutageAlertStream(
        Datasets(spark, str(tmp_path)), store, "https://bi.example", fake_clock
    )
    with override_conf(
        spark, {"spark.sql.streaming.noDataProgressEventInterval": "100"}
    ):
        pytest.raises(Stopped, job.run, "200 milliseconds")
    expected = [(f"alert-2025-04-16T20:{minute}:00Z",) for minute in ("00", "15")]
    assert_rows_match(store.outbox.read().select("message_id"), expected)

    minute_offsets.append(31)
    append_views(tmp_path, [start])
    remaining_outages = job.catch_up().select("interval_start").distinct()
    assert_rows_match(remaining_outages, [(start + timedelta(minutes=15),)])
    assert_rows_match(store.outbox.read().select("message_id"), expected)


def test_late_rows_retract_alert_without_duplicate_messages(
    spark, store, tmp_path, monkeypatch
):
    job = DropAlertStream(Datasets(spark, str(tmp_path)), store, "https://bi.example")
    now = at("2025-04-16 20:00")
    append_view_drop(tmp_path, now)
    assert_rows_match(job.catch_up(), [(now, "views", 2.0, 3, 10.0, 7.0, -80.0)])
    assert store.outbox.read().isEmpty()

    append_views(tmp_path, [now + timedelta(minutes=15)])
    assert fail_before_commit_and_restart(job, monkeypatch).count() == 1
    append_views(tmp_path, [now] * 8)
    assert job.catch_up().isEmpty()
    assert_rows_match(
        store.outbox.read().select("message_id"), [("alert-2025-04-16T20:00:00Z",)]
    )


@pytest.mark.parametrize("every", [1, 2, 5])
def test_older_fetch_does_not_overwrite_newer_fetch(
    spark, store, tmp_path, monkeypatch, every
):
    def page(page_id, slug, day, title):
        html = title and f"<h1 class=job-title>{title}"
        return (page_id, VACANCY_PREFIX + slug, at(f"2025-07-0{day}"), html)

    batches = [
        [page(5, "a", 2, "new"), page(1, "b", 1, "old"), page(2, "c", 1, "only")],
        [
            page(9, "a", 1, "older"),
            page(4, "a", 2, "lost the tie"),
            page(3, "b", 1, "won"),
        ],
        [
            page(6, "b", 3, None),
            (7, "https://jobs.example/search", at("2025-07-01"), "<p>"),
        ],
    ]
    datasets = Datasets(spark, str(tmp_path), files_per_batch=1)
    job = VacancyStream(datasets, store, buckets=2, merge_every=every)
    write_dataset(tmp_path, "stored_pages", batches[0])
    job.catch_up()
    for rows in batches[1:]:
        write_dataset(tmp_path, "stored_pages", rows)
    records = fail_before_commit_and_restart(job, monkeypatch).select(
        "page_id", "title"
    )
    assert_rows_match(records, [(5, "new"), (3, "won"), (2, "only")])


def test_changes_are_merged_before_their_slot_is_reused(spark, store, tmp_path):
    job = FunnelStream(
        Datasets(spark, str(tmp_path), files_per_batch=1), store, merge_every=2
    )
    for device in range(4):
        write_dataset(
            tmp_path,
            "experiment_events",
            [("home_view", device, at("2025-06-09"), 246)],
        )
    assert job.catch_up().filter("exp_id = 246 AND step = 1").first().devices == 4
    assert job.table.read().count() == 3


def test_streamed_vacancies_include_all_batch_results(spark, store, sample):
    datasets = Datasets(spark, sample)
    stream_df = VacancyStream(datasets, store).catch_up()
    latest = f"""SELECT DISTINCT ON (url) url, page_id, fetched_at FROM stored_pages
                 WHERE html IS NOT NULL AND starts_with(url, '{VACANCY_PREFIX}')
                 ORDER BY fetched_at DESC, page_id DESC"""
    assert_rows_match(
        stream_df.select("url", "page_id", "fetched_at"), run_sql(latest, sample)[1]
    )
    batch_df = run_vacancy_extraction(datasets, store)
    assert batch_df.exceptAll(stream_df.select(batch_df.columns)).isEmpty()


def test_watermark_emits_each_interval_once_and_drops_late_rows(spark, store, tmp_path):
    job = FinalizedIntervalStream(
        Datasets(spark, str(tmp_path)), store, timedelta(hours=1)
    )
    for event_times in (["10:00", "10:50"], ["10:05", "11:20"], ["10:06", "13:00"]):
        append_views(tmp_path, [at(f"2025-04-16 {time}") for time in event_times])
        finalized = job.catch_up().select("interval_start", "users", "views")
    counts = {"10:00": 2, "10:45": 1, "11:15": 1}
    assert_rows_match(
        finalized, [(at(f"2025-04-16 {time}"), 1, n) for time, n in counts.items()]
    )


@pytest.mark.parametrize("pace", [None, 1])
def test_watermark_does_not_drop_rows_from_lagging_source(spark, store, tmp_path, pace):
    days = [at(f"2025-04-0{n}") for n in range(1, 6)]
    for time in days:
        write_dataset(
            tmp_path, "feed_actions", [{"user_id": 1, "time": time, "action": "view"}]
        )
    for mtime, file in enumerate(sorted((tmp_path / "feed_actions.parquet").iterdir())):
        os.utime(file, (mtime, mtime))
    write_dataset(tmp_path, "message_actions", [(1, 2, time) for time in days])
    datasets = Datasets(spark, str(tmp_path), files_per_batch=pace)
    finalized = FinalizedIntervalStream(datasets, store, timedelta(hours=1)).catch_up()
    actual = finalized.select("interval_start", "views", "messages")
    assert_rows_match(actual, [(time, 1, 1) for time in days[:-1]])


def test_finalized_interval_alerts_once(spark, store, tmp_path, monkeypatch):
    datasets = Datasets(spark, str(tmp_path))
    now = at("2025-04-16 20:00")
    job = FinalizedAlertStream(
        datasets, store, timedelta(minutes=5), "https://bi.example"
    )
    append_view_drop(tmp_path, now)
    job.catch_up()
    assert store.outbox.read().isEmpty()
    append_views(tmp_path, [now + timedelta(minutes=20)])
    fail_before_commit_and_restart(job, monkeypatch)
    assert_rows_match(
        store.outbox.read().select("message_id"), [("alert-2025-04-16T20:00:00Z",)]
    )
