"""End-to-end tests for the experiment report."""

from __future__ import annotations

import pytest

from tallywell.plans.experiment.evaluation import Experiment, run_experiment_report
from tallywell.sources.datasets import Datasets
from tests.brute_force import append_z_test_result
from tests.support import assert_rows_match, at, get_expected_rows, write_dataset


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_report_tables(spark, store, request, data):
    data_dir = request.getfixturevalue(data)
    z_tests_df = run_experiment_report(Datasets(spark, data_dir), store, Experiment())
    assert_rows_match(
        z_tests_df,
        map(append_z_test_result, get_expected_rows("reach_z_scores", data_dir)),
    )
    assert_rows_match(
        store.load("funnel"), get_expected_rows("experiment_funnel", data_dir)
    )


def test_leak_detection_excludes_invalid_rows(spark, store, tmp_path):
    noon = at("2025-06-09 12:00")
    rows = [("home", 1, noon, 1), ("home", 1, None, 2), ("home", 1, noon, 0)]
    rows += [("cart", 2, noon, 1), ("home", 2, noon, 2)]
    write_dataset(tmp_path, "experiment_events", rows)
    experiment = Experiment(controls=(1,), treatment=2, steps=("home", "cart"))
    z_tests_df = run_experiment_report(
        Datasets(spark, str(tmp_path)), store, experiment
    )
    untestable_result = (1, 1, 0, 0, None, None, False)
    assert_rows_match(
        z_tests_df,
        [("home", name, *untestable_result) for name in ("1-2", "controls-2")],
    )
    assert store.load("invalid_rows").count() == 2
    assert_rows_match(store.load("leaking_devices").select("device_id_hash"), [(2,)])
