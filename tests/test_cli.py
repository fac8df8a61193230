"""Tests for the command-line entry points."""

from __future__ import annotations

import inspect
from unittest.mock import MagicMock

import pytest

from tallywell.cli import JOBS, build_parser, main
from tallywell.queries import get_all_queries
from tallywell.sources.datasets import Datasets
from tallywell.sources.warehouse import CatalogWarehouse, JdbcPartitioning
from tests.support import assert_rows_match, get_expected_rows, run_sql

REQUIRED_OPTIONS = {
    "dashboard": "https://bi.example",
    "holdout-from": "2024-01-01",
    "holdout-year": "2016",
    "late-input": "late",
    "delivery": "1",
    "city": "Town",
    "lateness": "30",
    "model-folder": "models",
    "name": "spend_share",
}


@pytest.mark.parametrize("job", JOBS)
def test_cli_options_match_job_signature(job):
    job_fn, options = JOBS[job]
    required_args = [
        f"--{name}={value}"
        for name, value in REQUIRED_OPTIONS.items()
        if name in options
    ]
    parsed_args = vars(
        build_parser().parse_args([job, "--input=in", "--output=out", *required_args])
    )
    param_names = [option.replace("-", "_") for option in options]
    inspect.signature(job_fn).bind(
        "inputs", "store", **{name: parsed_args[name] for name in param_names}
    )


@pytest.mark.parametrize(
    ("arguments", "table", "statement"),
    [
        (
            ["activity-mart", "--run-date=2025-04-16"],
            "activity_mart",
            "daily_activity_mart",
        ),
        (["profiles-merge", "--delivery=1"], "profiles", "user_profiles"),
        (["query", "--name=spend_share"], "spend_share", "spend_share"),
        (["experiment-report"], "funnel", "experiment_funnel"),
        (["stream-funnel", "--buckets=2"], "live_funnel", "stream_experiment_funnel"),
    ],
)
def test_job_writes_output_table(spark, store, odd, arguments, table, statement):
    main([*arguments, "--input", odd, "--output", store.root], spark)
    assert store.load(table).count() == len(get_expected_rows(statement, odd))


def test_query_uses_run_date_and_city_options(spark, store, odd):
    def run_query(name, *options):
        main(
            [
                "query",
                f"--name={name}",
                *options,
                "--input",
                odd,
                "--output",
                store.root,
            ],
            spark,
        )
        return store.load(name)

    assert (
        run_query("user_visit_weeks", "--run-date=2025-03-18")
        .filter("status <> 'new'")
        .isEmpty()
    )
    assert run_query("user_visit_weeks").dropna(subset="status").isEmpty()
    assert not run_query("price_by_distance", "--city=поселок А").isEmpty()
    with pytest.raises(SystemExit, match="--city"):
        run_query("price_by_distance")


def test_warehouse_load_forwards_jdbc_partitioning(spark, monkeypatch):
    warehouse = MagicMock()
    monkeypatch.setattr("tallywell.cli.open_warehouse", lambda *_: warehouse)
    main(
        ["warehouse-load", "--warehouse=w", "--table=t", "--split", "n", "0", "9", "3"],
        spark,
    )
    partitioning_args = {call.args[1] for call in warehouse.read_query.call_args_list}
    assert partitioning_args == {JdbcPartitioning("n", "0", "9", "3")}


def test_list_command_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(get_all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_warehouse_load(spark, odd, tmp_path):
    CatalogWarehouse(spark, "chat").create(str(tmp_path))
    Datasets(spark, odd).read("message_actions").write.saveAsTable(
        "chat.message_actions"
    )
    main(["warehouse-load", "--warehouse=chat", "--table=daily"], spark)
    sql = """SELECT count(*), count(DISTINCT user_id), count(DISTINCT receiver_id), time::DATE
             FROM message_actions GROUP BY 4"""
    assert_rows_match(spark.table("chat.daily"), run_sql(sql, odd)[1])
