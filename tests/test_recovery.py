"""Tests that results are unchanged after losing an executor's shuffle output and cached blocks."""

from __future__ import annotations

import pytest

from tallywell.operators.joins import salted_lookup
from tallywell.queries import get_all_queries
from tallywell.session import override_conf
from tests.support import assert_rows_match, simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["messenger_circles", "category_value_counts", "session_stats"]
)
def test_query_returns_same_rows_after_executor_loss(spark, odd, name):
    result = get_all_queries()[name](spark, odd)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_rows_match(result, expected)


def test_salted_join_returns_same_rows_after_executor_loss(spark):
    left = spark.range(0, 900, 1, 6).selectExpr(
        "id AS n", "IF(id % 3 = 0, 0, id) AS id"
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = salted_lookup(left, spark.range(900), ["id"], slice_rows=50)
        joined.collect()
        simulate_executor_loss(spark)
        assert_rows_match(joined, left.collect())
