"""Tests that check each query against its reference SQL and on empty input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywell.expected import load_expected_sql, has_expected_sql
from tallywell.queries import get_all_queries
from tallywell.sources.schemas import SCHEMAS
from tests.support import assert_rows_match, run_sql, write_dataset

QUERIES = get_all_queries()
# Reports with a fixed set of rows. All other queries return no rows for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "app_log_overview": 1,
    "cac_by_channel": 1,
    "duplicate_report": 10,
    "experiment_funnel": 12,
    "experiment_group_audit": 3,
    "experiment_sensitivity": 4,
    "listing_cleaning_audit": 7,
    "listing_summary_stats": 12,
    "live_outage_alerts": 30,
    "null_profile": 50,
    "raw_listing_distributions": 330,
    "scenario_funnels": 15,
    "segment_conversion_ztests": 2,
    "session_stats": 4,
    "stream_experiment_funnel": 12,
    "user_score_ttests": 2,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_dataset(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently as planning dominates small ones."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (c["name"], c["data"]): pool.submit(
            run_query, c["name"], request.getfixturevalue(c["data"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", list(filter(has_expected_sql, QUERIES)))
def test_query_matches_reference_sql(request, results, name, data):
    expected_columns, expected_rows = run_sql(
        load_expected_sql(name), request.getfixturevalue(data)
    )
    columns, rows = results[name, data].result()
    assert columns == expected_columns
    assert_rows_match(rows, expected_rows)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, name, data):
    _, rows = results[name, data].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
