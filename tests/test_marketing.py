"""Tests for cohort metrics, the profile table, file ingestion and the end-to-end payback study."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, month, pmod, sort_array, struct

from tallywell.operators import cohorts
from tallywell.plans.marketing import profiles
from tallywell.plans.marketing.logs import (
    COSTS,
    LOGS,
    PURCHASES,
    VISITS,
    run_files_load,
)
from tallywell.plans.marketing.profile_table import ProfileTable
from tallywell.plans.marketing.study import run_payback_study
from tallywell.sources.datasets import Datasets
from tallywell.sources.tables import PartitionedTable
from tests.support import (
    Stopped,
    assert_rows_match,
    at,
    list_partition_files,
    day,
    get_expected_rows,
    create_df,
    fail_after,
)


def create_valid_logs(spark, visits=(), purchases=(), costs=()):
    visits = [{"user_id": u, "channel": c, "session_start": t} for u, c, t in visits]
    log_rows = (visits, purchases, costs)
    return [
        log.usable(create_df(spark, rows, log.name))
        for log, rows in zip(LOGS, log_rows)
    ]


def collect_curves(df, key, metric):
    curve = sort_array(collect_list(struct("lifetime", metric)))[metric]
    return dict(df.groupBy(key).agg(curve).collect())


def test_cohort_metrics_match_worked_example(spark):
    visits, purchases, costs = create_valid_logs(
        spark,
        [
            *(
                (1, "ads", t)
                for t in ("01.01.2024 23:00", "02.01.2024 01:00", "03.01.2024 00:00")
            ),
            (2, "ads", "01.01.2024 10:00"),
            (3, "organic", "01.01.2024 12:00"),
            (4, "ads", "02.01.2024 09:00"),
        ],
        [(1, "2024-01-01 23:30:00", 4.0), (1, "2024-01-04 00:00:00", 8.0)],
        [("2024-01-01", "ads", 10.0)],
    )
    users = profiles.with_acquisition_cost(
        profiles.user_profiles(visits, purchases), costs
    )
    assert dict(users.select("user_id", "acquisition_cost").collect()) == {
        1: 5,
        2: 5,
        3: 0,
        4: 0,
    }

    cohort = cohorts.filter_mature_users(users, day("2024-01-03"), horizon=3)
    retention_df = cohorts.retention(
        cohort, visits, "session_start", ["payer"], horizon=3
    )
    assert collect_curves(retention_df, "payer", "retention") == {
        True: [1, 1, 0],
        False: [1, 0, 0],
    }
    payback_df = cohorts.payback(cohort, purchases, "event_dt", ["channel"], horizon=3)
    assert collect_curves(payback_df, "channel", "ltv") == {
        "ads": [2, 2, 6],
        "organic": [0, 0, 0],
    }
    assert collect_curves(payback_df, "channel", "roi") == {
        "ads": [0.4, 0.4, 1.2],
        "organic": [None] * 3,
    }
    conversion_df = cohorts.conversion(cohort, purchases, "event_dt", horizon=2)
    assert_rows_match(conversion_df, [(0, 3, 1, 1 / 3), (1, 3, 1, 1 / 3)])


def test_missing_dates_are_filled_from_other_series(spark):
    rows = [("a", day("2024-01-01"), 2, 0.5), ("b", day("2024-01-05"), 1, 1.0)]
    history = create_df(
        spark, rows, "series string, dt date, cohort_size bigint, value double"
    )
    filled_rows = [("a", day("2024-01-05"), 0, None), ("b", day("2024-01-01"), 0, None)]
    assert_rows_match(
        cohorts.fill_missing_dates(history, [], ["series"]), rows + filled_rows
    )


def test_incremental_merge_matches_full_load_after_failure_and_replay(
    spark, store, odd, monkeypatch
):
    logs = [log.read(Datasets(spark, odd)) for log in LOGS]
    table = ProfileTable(store)

    def merge_batch(batch_id):
        table.merge(
            batch_id,
            *(df.filter(pmod(F.hash(*df.columns), 3) == batch_id) for df in logs),
        )

    merge_batch(2)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "revise", fail_after(PartitionedTable.revise))
        merge_batch(0)
    for batch_id in (2, 0, 1, 0):
        merge_batch(batch_id)
    assert_rows_match(
        table.read().drop("first_delivery"), get_expected_rows("user_profiles", odd)
    )


def test_late_arriving_visit_reassigns_cohort_and_recomputes_cac_for_both_dates(
    spark, store
):
    table = ProfileTable(store)
    initial_visits = [(1, "ads", "05.02.2024 10:00"), (2, "ads", "05.02.2024 11:00")]
    initial_visits += [(3, "ads", "01.03.2024 10:00"), (4, "ads", "01.04.2024 10:00")]
    costs = [("2024-01-09", "ads", 6.0), ("2024-02-05", "ads", 10.0)]
    table.merge(
        1,
        *create_valid_logs(
            spark, initial_visits, [(5, "2024-01-01 00:00:00", None)], costs
        ),
    )
    april_files = list_partition_files(store.path("profiles"))["2024-04-01"]
    table.merge(
        2,
        *create_valid_logs(
            spark, [(user, "ads", "09.01.2024 10:00") for user in (1, 3, 5)]
        ),
    )

    actual = table.read().select(
        "user_id", month("dt"), "acquisition_cost", "first_delivery"
    )
    expected = [(1, 1, 2, 1), (2, 2, 10, 1), (3, 1, 2, 1), (4, 4, 0, 1), (5, 1, 2, 2)]
    assert_rows_match(actual, expected)
    assert_rows_match(table.read().filter("payer").select("user_id"), [(5,)])
    assert list_partition_files(store.path("profiles"))["2024-04-01"] == april_files


def test_file_ingestion_loads_or_quarantines_every_row(spark, store, tmp_path):
    # Synthetic CSV exports with deliberately corrupted fields.
    files = {
        "visits": [
            "User Id,Region,Device,Channel,Session Start,Session End",
            '1,Österreich,phone,"mail, ""bulk"" ",01.10.2024 09:00,soon',
            "2,UK,phone,ads,31.11.2024 09:00,",
            "x7,UK,phone,ads,02.10.2024 09:00,",
            "3,UK,phone,ads,03.10.2024 09:00,,surplus",
            "4,UK",
        ],
        "purchases": ["User Id,Event Dt,Revenue", *["1,2024-10-01 10:00:00,4.5"] * 2],
        "ad_costs": ["dt,Channel,costs", '2024-10-01,"",3', "total,ads,NaN"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    expected = [
        ("visits", "loaded", 1, 1, *[at("2024-10-01 09:00")] * 2, 0.0),
        ("visits", "bad_time", 1, 1, None, None, 0.0),
        ("visits", "no_key", 1, 0, *[at("2024-10-02 09:00")] * 2, 0.0),
        ("visits", "ragged", 2, 2, *[at("2024-10-03 09:00")] * 2, 0.0),
        ("purchases", "loaded", 2, 1, *[at("2024-10-01 10:00")] * 2, 9.0),
        ("ad_costs", "no_key", 1, 0, *[at("2024-10-01")] * 2, 3.0),
        ("ad_costs", "bad_time", 1, 1, None, None, 0.0),
    ]
    assert_rows_match(run_files_load(Datasets(spark, str(tmp_path)), store), expected)
    expected_visit = (
        1,
        "Österreich",
        "phone",
        'mail, "bulk" ',
        at("2024-10-01 09:00"),
        None,
    )
    assert_rows_match(store.load("visits"), [expected_visit])
    quarantine_df = store.load("visits_quarantine").select(
        "user_id", "status", "ragged_line"
    )
    malformed_rows = [(line[0], "ragged", line) for line in files["visits"][-2:]]
    assert_rows_match(
        quarantine_df,
        [("2", "bad_time", None), ("x7", "no_key", None), *malformed_rows],
    )


def test_payback_study_writes_all_tables(spark, store, odd):
    inputs = Datasets(spark, odd)
    run_payback_study(inputs, store)
    for log in (VISITS, PURCHASES, COSTS):
        stored_count = (
            store.load(log.name).count() + store.load(f"{log.name}_quarantine").count()
        )
        assert stored_count == inputs.read(log.name).count()
    table_names = [
        "user_profiles",
        "payer_share",
        "spend_share",
        "spend_trend",
        "cac_by_channel",
    ]
    table_names += [
        "retention_curves",
        "conversion_curves",
        "ltv_roi_curves",
        "retention_trend",
    ]
    for name in table_names:
        assert_rows_match(store.load(name), get_expected_rows(name, odd))
    assert_rows_match(
        store.load("economics_trend"), get_expected_rows("cohort_economics_trend", odd)
    )
    assert (
        store.load("null_profile").count(),
        store.load("duplicate_report").count(),
    ) == (12, 3)
