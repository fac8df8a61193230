"""Tests for the activity mart, KPI report, alerts and audience estimates."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, timestamp_seconds, unix_seconds

from tallywell.functions.times import utc_date
from tallywell.plans.feed import LOGS, activity, alerts, audience, messenger, queries
from tallywell.plans.feed.ingest import (
    ingest,
    summarize_logs,
    run_ingest,
    get_log_table,
)
from tallywell.plans.feed.mart import ActivityMart, run_daily_load
from tallywell.plans.feed.metrics import combined_actions, logged_intervals
from tallywell.plans.feed.outages import alerts_until, run_outage_alerts
from tallywell.plans.feed.report import run_kpi_report
from tallywell.session import override_conf
from tallywell.sources.datasets import Datasets
from tallywell.sources.tables import PartitionedTable
from tests.brute_force import find_connected_components
from tests.support import (
    Stopped,
    assert_rows_match,
    at,
    list_partition_files,
    day,
    get_expected_rows,
    create_df,
    with_row_counter,
    run_sql,
    fail_after,
    write_dataset,
)


def views(spark, *rows):
    """Create a DataFrame of feed views from ``(user, time, os)`` rows."""
    records = [
        {"user_id": u, "time": at(t), "action": "view", "os": os} for u, t, os in rows
    ]
    return create_df(spark, records, "feed_actions")


def messages(spark, *rows):
    return create_df(
        spark,
        [(sender, receiver, at(time)) for sender, receiver, time in rows],
        "message_actions",
    )


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * abs(exact))


def test_message_activity_counts_senders_and_receivers(spark):
    messages_df = messages(
        spark, *((a, b, "2025-04-01") for a, b in [(0, 1), (0, 1), (0, 2), (1, 0)])
    )
    result_df = activity.user_activity(views(spark), messages_df).select(
        "user_id", *activity.MESSAGE_MEASURES
    )
    assert_rows_match(result_df, [(0, 1, 3, 1, 2), (1, 2, 1, 1, 1), (2, 1, 0, 1, 0)])


@pytest.mark.parametrize("user", [1, None])
def test_slice_coverage_counts_user_day_once_across_attribute_sets(spark, user):
    april_1, april_8, april_9 = (at(f"2025-04-0{n}") for n in (1, 8, 9))
    time_os_pairs = [
        (None, "z"),
        (april_1, "a"),
        (april_1, None),
        (april_8, None),
        (april_8, "A"),
    ] * 2
    feed_rows = [
        {"user_id": user, "time": time, "os": os} for time, os in time_os_pairs
    ]
    message_rows = [(user, user, time) for time in (None, april_8, april_9)] * 2
    logs = create_df(spark, feed_rows, "feed_actions"), create_df(
        spark, message_rows, "message_actions"
    )
    expected = [
        (None, 1, 0, 0, 2, 0, 0),
        (april_1.date(), 1, 0, 1, 0, 0, 0),
        (april_8.date(), 1, 0, 1, 2, 0, 4),
        (april_9.date(), 1, 0, 1, 2, 0, 2),
    ]
    assert_rows_match(activity.slice_coverage(*logs), expected)


def test_daily_load_overwrites_only_target_partition(spark, store):
    feed_df = views(spark, (1, "2025-04-01 23:59:59", "a"), (1, "2025-04-02", "a"))
    mart = ActivityMart(feed_df, messages(spark), store)
    for run_date in ("2025-04-02", "2025-04-03"):
        mart.load_yesterday(day(run_date))
    assert mart.table.read().count() == 2
    ActivityMart(views(spark), messages(spark), store).load_yesterday(day("2025-04-03"))
    assert_rows_match(
        mart.table.read(), [(day("2025-04-01"), "os", "a", 1, 0, 0, 0, 0, 0)]
    )


def test_daily_load_prunes_log_partitions(spark, store, tmp_path):
    logs = [views(spark, (1, "2025-04-08", "a")), messages(spark, (1, 2, "2025-04-15"))]
    for name, log_df in zip(LOGS, logs):
        log_dir = tmp_path / f"{name}.parquet"
        log_df.withColumn("log_date", utc_date("time")).write.parquet(
            str(log_dir), None, "log_date"
        )
        # Write a deliberately corrupt file; the job fails if this partition is read.
        (log_dir / "log_date=2025-04-07").mkdir()
        (log_dir / "log_date=2025-04-07" / "part.parquet").write_text("broken")
    loaded_df = run_daily_load(Datasets(spark, str(tmp_path)), store, day("2025-04-16"))
    assert_rows_match(loaded_df, [(day("2025-04-15"), "os", "a", 0, 0, 0, 1, 0, 1)])


def test_interrupted_backfill_resumes_without_reprocessing_days(
    spark, store, monkeypatch
):
    days = ["1999-01-01", "2025-04-01", "2025-04-02"]
    feed_df = views(spark, *((1, d, "a") for d in [*days, "2025-04-03"]))
    mart = ActivityMart(feed_df, messages(spark), store)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            PartitionedTable, "mark_done", fail_after(PartitionedTable.mark_done)
        )
        mart.backfill(days_per_commit=2)
    committed_files = list_partition_files(mart.table.path)

    assert mart.backfill(last=day(days[2])) == [day(days[2])]
    assert mart.backfill(last=day(days[2])) == []
    assert committed_files.items() < list_partition_files(mart.table.path).items()
    assert_rows_match(
        mart.table.read().select("event_date", "views"), [(day(d), 1) for d in days]
    )


def test_backfill_loads_missing_and_incomplete_days(spark, store):
    def create_mart(*times):
        feed_df = views(spark, *((1, f"2025-04-{time}", "a") for time in times))
        return ActivityMart(feed_df, messages(spark), store)

    april_1, april_2, april_3 = (day(f"2025-04-0{n}") for n in (1, 2, 3))
    assert create_mart("01", "03 08:00").backfill() == [april_1, april_3]
    updated_mart = create_mart("01", "01", "02", "03 08:00", "03 20:00")
    committed_files = list_partition_files(updated_mart.table.path)[str(april_1)]
    assert updated_mart.backfill() == [april_2, april_3]
    assert (
        list_partition_files(updated_mart.table.path)[str(april_1)] == committed_files
    )
    assert updated_mart.backfill(april_1, april_1, force=True) == [april_1]
    loaded_df = updated_mart.table.read().select("event_date", "views")
    assert_rows_match(loaded_df, [(april_1, 2), (april_2, 1), (april_3, 2)])


def test_ingest_preserves_existing_files_and_is_idempotent_on_retry(
    spark, store, monkeypatch
):
    initial_df = views(
        spark, (1, "2025-04-01 23:59:59", "a"), *[(2, "2025-04-02", None)] * 2
    )
    late_df = views(spark, (3, "2025-04-02 12:00", "b"))
    ingest(store, 1, initial_df, messages(spark))
    initial_files = set(Path(store.root).rglob("*.snappy.parquet"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "replace", fail_after(PartitionedTable.replace))
        ingest(store, 2, late_df, messages(spark))
    ingest(store, 2, late_df, messages(spark))
    files_after_retry = set(Path(store.root).rglob("*.snappy.parquet"))
    ingest(store, 2, late_df, messages(spark))

    assert (
        initial_files
        < files_after_retry
        == set(Path(store.root).rglob("*.snappy.parquet"))
    )
    stored_df = Datasets(spark, store.root).read("feed_actions")
    assert_rows_match(stored_df, initial_df.union(late_df).collect())


def test_log_summary_counts_distinct_rows_and_users_across_hours_and_batches(
    spark, store
):
    day_start = "2025-04-01 00:00"
    day_end = "2025-04-01 23:59:59"
    duplicates = [(1, day_start, None), (None, day_start, "a")]
    null_time_df = create_df(spark, [(1, 2, None)] * 2, "message_actions")
    assert summarize_logs(store).count() == 0
    ingest(
        store,
        1,
        views(spark, *duplicates, *duplicates, (1, day_end, "a")),
        null_time_df,
    )
    ingest(
        store,
        2,
        views(spark, *duplicates, (1, day_end, "A"), (2, day_end, "a")),
        messages(spark),
    )
    expected = [
        ("feed_actions", day("2025-04-01"), 9, 5, 2, at(day_start), at(day_end), 2),
        ("message_actions", None, 2, 1, 1, None, None, 1),
    ]
    assert_rows_match(summarize_logs(store), expected)


def test_ingest_and_log_summary_each_scan_input_twice(spark, store, monkeypatch):
    monkeypatch.setattr("tallywell.sources.tables.ROWS_PER_SORT", 10)
    feed_df, rows_read = with_row_counter(
        views(spark, *((n, f"2025-04-01 {n:02}:00", "a") for n in range(24)))
    )
    ingest(store, 1, feed_df, messages(spark))
    assert rows_read.value == 2 * 24

    stored_df, rows_read = with_row_counter(get_log_table(store, "feed_actions").read())
    logs = iter([stored_df, get_log_table(store, "message_actions").read()])
    monkeypatch.setattr(PartitionedTable, "read", lambda _: next(logs))
    assert [row[2:5] for row in summarize_logs(store).collect()] == [(24, 24, 24)]
    assert rows_read.value == 2 * 24


def test_ingest_splits_large_partition_into_balanced_time_ordered_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tallywell.sources.tables.ROWS_PER_SORT", 500)
    uniform_rows = [(1, n, f"2025-04-01 {n % 24:02}:00") for n in range(1200)]
    skewed_rows = [(1, n, "2025-04-01 12:00") for n in range(2000)]
    ingest(store, 1, views(spark), messages(spark, *uniform_rows, *skewed_rows))
    files = Path(store.root).glob("message_actions.parquet/*/*/*.parquet")
    times_per_file = sorted(pq.read_table(file)["time"].to_pylist() for file in files)
    times = [time for file_times in times_per_file for time in file_times]
    assert len(times_per_file) == 7 and max(map(len, times_per_file)) < 550
    assert len(times) == 3200 and times == sorted(times)


def test_repartitioned_batch_preserves_nulls_duplicates_and_outlier_timestamps(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tallywell.sources.tables.ROWS_PER_SORT", 5)
    epoch_seconds = [None, -1, 0, 1_743_465_600, 1_743_465_600_000]
    rows = [(user, None, ts) for ts in epoch_seconds for user in (1, 1, None)]
    messages_df = create_df(
        spark, rows, "user_id bigint, receiver_id bigint, time bigint"
    )
    ingest(
        store,
        1,
        views(spark),
        messages_df.withColumn("time", timestamp_seconds("time")),
    )
    stored_df = Datasets(spark, store.root).read("message_actions")
    assert_rows_match(stored_df.withColumn("time", unix_seconds("time")), rows)
    summary_df = summarize_logs(store).select(
        unix_seconds("last_time"), "row_count", "distinct_rows"
    )
    assert_rows_match(summary_df, [(ts, 3, 2) for ts in epoch_seconds])


def get_mean_groups_per_task(df):
    """Yield the mean number of groups per task for each aggregate in an already executed plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("Aggregate"):
            yield node.metrics().apply(
                "numOutputRows"
            ).value() / node.execute().getNumPartitions()
        stack += [node.children().apply(n) for n in range(node.children().size())]


@pytest.mark.parametrize(("rows", "users"), [(1000, 1000), (4000, 4000), (4000, 1)])
def test_log_summary_task_size_stays_bounded_as_log_grows(
    spark, store, monkeypatch, rows, users
):
    monkeypatch.setattr("tallywell.plans.feed.ingest.ROWS_PER_TASK", 500)
    message_rows = [
        (n % users, 0, at("2025-04-01") + timedelta(seconds=20 * n))
        for n in range(rows)
    ]
    feed_rows = [{"user_id": user, "time": time} for user, _, time in message_rows]
    ingest(
        store,
        1,
        create_df(spark, feed_rows, "feed_actions"),
        create_df(spark, message_rows, "message_actions"),
    )
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        summary_df = summarize_logs(store)
        assert [(row.distinct_rows, row.users) for row in summary_df.collect()] == [
            (rows, users)
        ] * 2
        assert max(get_mean_groups_per_task(summary_df)) <= 500


def test_scheduled_jobs_prune_ingested_log_partitions(spark, store, odd):
    run_ingest(Datasets(spark, odd), store, 1)
    inputs = Datasets(spark, store.root)
    start_date = day("2025-04-08")
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        recent_df = inputs.read("feed_actions", start_date)
        row_count = len(recent_df.collect())
        scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == row_count
    assert row_count == len(
        run_sql(f"SELECT 1 FROM feed_actions WHERE time >= '{start_date}'", odd)[1]
    )

    # Deliberately corrupt the March partitions; any job that reads them fails.
    for file in Path(store.root).glob("*/log_date=2025-03-*/*/*.parquet"):
        file.write_text("broken")
    mart_df = run_daily_load(inputs, store, queries.RUN_DATE)
    assert_rows_match(mart_df, get_expected_rows("daily_activity_mart", odd))
    scores_df = alerts.run_drop_alerts(inputs, store, queries.NOW, queries.DASHBOARD)
    assert_rows_match(scores_df, get_expected_rows("metric_drop_alerts", odd))
    assert run_outage_alerts(inputs, store, queries.NOW, queries.DASHBOARD).count() == 6


def test_ongoing_outage_posts_one_alert_per_interval(spark, store, tmp_path):
    start = at("2025-04-16 20:00")
    interval = timedelta(minutes=15)
    times = [
        start - timedelta(days=d) + n * interval for d in (1, 2, 3) for n in (0, 1)
    ]
    share_rows = [{"user_id": 1, "time": time, "action": "share"} for time in times]
    write_dataset(tmp_path, "feed_actions", share_rows)
    write_dataset(tmp_path, "message_actions", [(1, 2, time) for time in times])
    for elapsed_intervals in (1.1, 2.1, 2.2):
        now = start + elapsed_intervals * interval
        scores_df = run_outage_alerts(
            Datasets(spark, str(tmp_path)), store, now, "https://bi.example"
        )
    alerts_df = scores_df.filter("is_alert").select(
        "metric", "value", "baseline_points"
    )
    assert_rows_match(
        alerts_df, [(name, 0.0, 3) for name in ("users", "messages", "message_users")]
    )
    outbox_df = store.outbox.read().select("message_id")
    assert_rows_match(
        outbox_df, [(f"alert-2025-04-16T20:{minute}:00Z",) for minute in ("00", "15")]
    )


def test_outlier_timestamp_does_not_extend_outage_time_grid(spark):
    feed_df = views(
        spark, *((1, d, "a") for d in ("2025-04-13", "2025-04-14", "9999-01-01"))
    )
    intervals_df = logged_intervals(combined_actions(feed_df, messages(spark)))
    alerts_df = alerts_until(intervals_df, at("2025-04-15 08:00")).select(
        "interval_start", "metric"
    )
    assert_rows_match(
        alerts_df, [(at("2025-04-15"), "users"), (at("2025-04-15"), "views")]
    )


def test_merge_late_updates_only_affected_partitions(spark, store):
    feed_df = views(
        spark, (1, "2025-03-20", "a"), (1, "2025-03-25", "a"), (1, "2025-03-26", "a")
    )
    mart = ActivityMart(
        feed_df, messages(spark, (2, 9, "2025-04-01"), (2, 9, "2025-04-02")), store
    )
    mart.backfill()
    unaffected_files = list_partition_files(mart.table.path)["2025-03-20"]

    late_df = views(spark, (1, "2025-03-25 13:00", "a"), (2, "2025-03-25 13:00", "b"))
    columns = ["event_date", "dimension_value", "views", "messages_sent", "outcome"]
    expected = [
        (day("2025-03-20"), "a", 1, 0, "unchanged"),
        (day("2025-03-25"), "a", 2, 0, "updated"),
        (day("2025-03-25"), "b", 1, 0, "inserted"),
        (day("2025-03-26"), "a", 1, 0, "unchanged"),
        (day("2025-04-01"), "b", 0, 1, "inserted"),
    ]
    assert_rows_match(
        mart.merge_late(1, late_df, messages(spark)).select(columns), expected
    )
    replayed_df = mart.merge_late(1, late_df, messages(spark)).select(columns)
    assert_rows_match(replayed_df, [(*row[:-1], "unchanged") for row in expected])
    assert list_partition_files(mart.table.path)["2025-03-20"] == unaffected_files

    mart.load_yesterday(day("2025-03-26"))
    assert_rows_match(
        mart.table.read().select(columns[:-1]), [row[:-1] for row in expected]
    )


def test_merge_late_scans_batch_once_and_preserves_nulls_and_duplicates(spark, store):
    mart = ActivityMart(views(spark, (1, "2025-03-24", "a")), messages(spark), store)
    feed_df = views(spark, *[(None, "2025-03-25 23:59:59", "b")] * 2)
    messages_df = create_df(
        spark, [*[(1, None, at("2025-03-24"))] * 2, (1, 2, None)], "message_actions"
    )
    late_dfs, row_counters = zip(*map(with_row_counter, (feed_df, messages_df)))
    merged_df = mart.merge_late(1, *late_dfs)
    expected = [
        (day("2025-03-24"), "os", "a", 1, 0, 0, 2, 0, 1, "inserted"),
        (day("2025-03-25"), "os", "b", 2, 0, 0, 0, 0, 0, "inserted"),
    ]
    assert_rows_match(merged_df, expected)
    assert [counter.value for counter in row_counters] == [2, 3]


def test_empty_late_batch_rewrites_no_partitions_even_with_reused_id(spark, store):
    mart = ActivityMart(views(spark), messages(spark), store)
    mart.merge_late(1, views(spark, (1, "2025-03-25", "a")), messages(spark))
    initial_files = list_partition_files(mart.table.path)
    for batch_id in (1, 2):
        merged_df = mart.merge_late(batch_id, views(spark), messages(spark))
        assert_rows_match(merged_df.select("views", "outcome"), [(1, "unchanged")])
    assert list_partition_files(mart.table.path) == initial_files


def test_kpi_report_rerun_does_not_duplicate_digest(spark, store, tmp_path):
    write_dataset(
        tmp_path, "feed_actions", [(1, at("2025-04-15"), "like", 0, 20, "a", "ads")]
    )
    write_dataset(tmp_path, "message_actions", [])
    for _ in range(2):
        run_kpi_report(Datasets(spark, str(tmp_path)), store, day("2025-04-16"))
    lines = [
        "Key metrics for 2025-04-15:",
        "DAU: 1 (organic: 0, ads: 1)",
        "views: 0",
        "likes: 1",
    ]
    digest = "\n".join([*lines, "CTR: n/a", "count messages: 0"])
    assert_rows_match(store.outbox.read(), [("kpi-2025-04-16", digest)])
    assert store.load("weekly_audience_flow").count() == 1


def test_drop_alert_posts_once_and_only_when_metric_drops(spark, store, tmp_path):
    interval_start = at("2025-04-16 20:00")
    view_counts = {3: 9, 2: 10, 1: 11, 0: 2}
    rows = [
        (1, interval_start - timedelta(days=d), "view")
        for d, n in view_counts.items()
        for _ in range(n)
    ]
    rows.append((1, interval_start + timedelta(minutes=15), "view"))
    write_dataset(
        tmp_path, "feed_actions", [(*row, None, None, None, None) for row in rows]
    )
    write_dataset(tmp_path, "message_actions", [])
    inputs = Datasets(spark, str(tmp_path))
    now = interval_start + timedelta(minutes=15, seconds=30)

    alerts.run_drop_alerts(inputs, store, now - timedelta(days=1), "https://bi.example")
    assert store.outbox.read().isEmpty()
    for _ in range(2):
        alerts.run_drop_alerts(inputs, store, now, "https://bi.example")
    (message,) = store.outbox.read().collect()
    assert message.text.splitlines() == [
        "views is 2, -80.00% against its usual level",
        "Interval of 2025-04-16T20:00:00Z: https://bi.example",
    ]


@pytest.mark.parametrize(
    ("now", "scored"),
    [
        ("2025-04-16 20:15:00", ("2025-04-15 20:00", 12)),
        ("2025-04-16 20:15:01", ("2025-04-16 20:00", 13)),
        ("2025-04-29 12:00:00", ("2025-04-16 20:00", 1)),
        ("2025-05-01 12:00:00", None),
    ],
)
def test_latest_closed_interval_and_baseline_use_two_week_lookback(spark, now, scored):
    feed_df = views(
        spark, *((1, f"2025-04-{day:02} 20:05", "a") for day in range(1, 17))
    )
    scores_df = alerts.score_latest(combined_actions(feed_df, messages(spark)), at(now))
    result_df = scores_df.filter("metric = 'views'").select(
        "interval_start", "baseline_points"
    )
    assert_rows_match(result_df, [(at(scored[0]), scored[1])] if scored else [])


def test_digests_list_every_dropped_metric(spark, sample):
    digests = queries.alert_digests(spark, sample).collect()
    assert_rows_match(
        [row[:-1] for row in digests], get_expected_rows("alerting_intervals", sample)
    )
    for digest in digests:
        *lines, link = digest.message.split("\n")
        assert [line.split()[0] for line in lines] == digest.metrics.split(",")
        assert link.endswith(queries.DASHBOARD)


def test_estimated_audience_flow_matches_exact_counts_on_sample(spark, sample):
    flow_df = audience.pivot_audience_flow(queries.audience_flow_approx(spark, sample))
    assert_rows_match(flow_df, get_expected_rows("weekly_audience_flow", sample))


def test_estimated_audience_flow_is_accurate_for_common_and_rare_statuses(spark):
    user_id_ranges = {
        "03-03": (0, 200_000),
        "03-10": (100_000, 300_000),
        "03-17": (100_003, 300_001),
    }
    rows = [
        (at(f"2025-{week}"), *id_range) for week, id_range in user_id_ranges.items()
    ]
    feed_df = create_df(spark, rows, "time timestamp, a int, b int")
    feed_df = feed_df.select(
        "time", expr("explode(sequence(bigint(a), b - 1)) AS user_id")
    )
    exact = {
        row[:3]: row[3]
        for row in audience.audience_flow(feed_df, queries.RUN_DATE).collect()
    }
    estimates = audience.estimated_audience_flow(
        feed_df, queries.RUN_DATE, bits=15
    ).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    assert all(is_close(row[3], exact[row[:3]]) for row in estimates)
    assert any(row[3] != exact[row[:3]] for row in estimates)


def test_rolling_users_are_close_to_exact_counts(spark, sample):
    estimates = sorted(queries.rolling_active_users_approx(spark, sample).collect())
    exact = sorted(get_expected_rows("rolling_active_users", sample))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(all(map(is_close, a[3:], b[3:])) for a, b in zip(estimates, exact))


def test_high_cardinality_rolling_estimates_ignore_order_and_duplicates(spark):
    def collect_estimates(df):
        return sorted(audience.rolling_active_users(df).drop("actions").collect())

    columns = [
        "id AS user_id",
        "timestamp_seconds(id) AS time",
        "string(NULL) AS source",
    ]
    feed_df = spark.range(0, 2 * 86400, 1, 1).selectExpr(*columns)
    first_day, second_day = collect_estimates(feed_df)
    assert [first_day, second_day] == collect_estimates(
        feed_df.union(feed_df).repartition(7)
    )
    assert is_close(second_day.dau, 86400) and is_close(second_day.wau, 2 * 86400)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_mutual_contact_components_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = set(
        run_sql("SELECT user_id, receiver_id FROM message_actions", data_dir)[1]
    )
    mutual_edges = [(a, b) for a, b in edges if a != b and (b, a) in edges]
    expected = [
        (user, component[0], len(component), sum(a == user for a, _ in mutual_edges))
        for component in find_connected_components(
            {user for edge in edges for user in edge}, mutual_edges
        )
        for user in component
    ]
    assert_rows_match(
        messenger.mutual_contact_components(
            Datasets(spark, data_dir).read("message_actions")
        ),
        expected,
    )
