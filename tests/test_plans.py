"""Tests for physical plan properties that affect scalability on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tallywell.operators import cohorts
from tallywell.operators.joins import (
    lookup_join,
    salted_lookup,
    prefilter_by_keys,
    stored_lookup_join,
)
from tallywell.operators.ranking import top_rows
from tallywell.plans.app import queries as app
from tallywell.plans.experiment import queries as experiment
from tallywell.plans.feed import queries as feed
from tallywell.plans.feed.activity import activity_slices
from tallywell.plans.feed.report import recent_kpis
from tallywell.plans.marketing import queries as marketing
from tallywell.plans.web import geocoding, pages, vacancies
from tallywell.session import materialize, override_conf
from tallywell.sources.datasets import Datasets
from tests.support import assert_rows_match, create_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def final_plan(spark, capsys):
    """Disable auto-broadcast and yield a helper that runs a DataFrame and returns its final plan."""

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    with override_conf(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield execute_and_explain


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, final_plan):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "rand(1) AS x"
    )
    key_counts = df.groupBy("key").count()
    joined = (
        lookup_join(df, key_counts, ["key"])
        .groupBy("key")
        .agg(expr("sum(x / count) AS mean"))
    )
    low_skew_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with override_conf(spark, low_skew_threshold_conf):
        assert "skew=true" in final_plan(joined.agg(F.max("mean")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    left = spark.range(0, 400, 1, 8).selectExpr(
        "array(1, 2, NULL, id)[int(id % 4)] AS k"
    )
    right = create_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (7, "d")], "k bigint, v string"
    )
    expected = lookup_join(left, right, ["k"], how).collect()
    assert_rows_match(salted_lookup(left, right, ["k"], how, slice_rows=30), expected)


def test_salted_lookup_distributes_duplicate_rows_without_aqe(spark):
    left = spark.range(0, 6400, 1, 32).selectExpr("IF(id % 2 = 0, 0, id) AS id")
    with override_conf(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = salted_lookup(left, spark.range(6400), ["id"], slice_rows=100)
        partition_sizes = [
            n
            for _, n in joined.select(spark_partition_id()).groupBy(1).count().collect()
        ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 1600


@pytest.mark.parametrize("limit", ["-1", "1k", "10m"])
def test_stored_lookup_join_avoids_skew_above_and_below_broadcast_threshold(
    spark, limit
):
    left = materialize(
        spark.range(0, 6400, 1, 32).selectExpr("IF(id % 2 = 0, 0, id) AS id")
    )
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.minPartitionNum": "32",
    }
    with override_conf(spark, no_aqe_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr("tallywell.operators.joins.SLICE_ROWS", 100)
        joined = stored_lookup_join(
            left, materialize(spark.range(6400)), ["id"], "left"
        )
        partition_sizes = [
            n
            for _, n in joined.select(spark_partition_id()).groupBy(1).count().collect()
        ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 1600


def test_salted_lookup_salts_all_hot_keys(spark):
    left = spark.range(0, 48_000, 1, 32).selectExpr("id % 1500 AS id")
    with override_conf(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = salted_lookup(left, spark.range(1500), ["id"], slice_rows=2)
        partitions_per_key = (
            joined.select("id", spark_partition_id()).distinct().groupBy("id").count()
        )
        assert partitions_per_key.filter("count > 1").count() == 1500


def test_path_steps_scans_events_once_and_sorts_only_within_time_buckets(
    spark, sample, final_plan
):
    plan = final_plan(app.path_steps(spark, sample))
    assert plan.count("mobile_events.parquet") == 1
    assert all("_slot" in sort for sort in re.findall(r"Sort \[.*event_time.*", plan))


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (feed.user_daily_activity, "message_actions"),
        (feed.alert_backtest, "feed_actions"),
        (feed.weekly_audience_flow, "feed_actions"),
        (feed.rolling_active_users_approx, "feed_actions"),
        (app.app_sessions, "mobile_events"),
        (app.scenario_funnels, "mobile_events"),
        (experiment.experiment_daily_progress, "experiment_events"),
        (marketing.ltv_roi_curves, "purchases"),
    ],
)
def test_query_scans_once_and_avoids_unscalable_operators(
    spark, sample, final_plan, query, dataset
):
    plan = final_plan(query(spark, sample))
    assert plan.count(f"{dataset}.parquet") == 1
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython|SinglePartition", plan
    )


def test_recent_kpis_pushes_down_date_filters_and_prunes_columns(
    spark, sample, final_plan
):
    logs = map(Datasets(spark, sample).read, ("feed_actions", "message_actions"))
    scans = re.findall("FileScan.*", final_plan(recent_kpis(*logs, feed.RUN_DATE)))
    assert len(scans) == 2
    assert all(
        "GreaterThanOrEqual(time" in scan and "gender" not in scan for scan in scans
    )


def test_activity_mart_scans_feed_once(spark, sample, final_plan):
    logs = map(Datasets(spark, sample).read, ("feed_actions", "message_actions"))
    plan = final_plan(activity_slices(*logs, feed.RUN_DATE, feed.RUN_DATE))
    assert plan.count("feed_actions.parquet") == 1


def test_activity_mart_sorts_user_days_once_without_reaggregating(
    spark, sample, final_plan
):
    logs = map(Datasets(spark, sample).read, ("feed_actions", "message_actions"))
    plan = final_plan(activity_slices(*logs, feed.RUN_DATE, feed.RUN_DATE))
    assert plan.count("Sort [") == plan.count("Window [") == 1
    assert not re.search("ObjectHashAggregate|SortAggregate", plan)


def test_payback_distributes_skewed_user_across_partitions(spark, monkeypatch):
    captured_joins = []

    def salted_lookup_spy(*args, **kwargs):
        captured_joins.append(salted_lookup(*args, **kwargs, slice_rows=100))
        return captured_joins[0]

    monkeypatch.setattr(cohorts, "salted_lookup", salted_lookup_spy)
    time_expr = "timestamp_seconds(id) AS time"
    purchases = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS user_id", time_expr, "1D revenue"
    )
    cohort = spark.range(6000).selectExpr(
        "id AS user_id", "timestamp_seconds(0) AS first_ts", "2D AS acquisition_cost"
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with override_conf(spark, {**NO_BROADCAST_CONF, **no_aqe_conf}):
        curve = cohorts.payback(cohort, purchases, "time", horizon=1)
        assert_rows_match(curve, [(0, 6000, 1.0, 2.0, 0.5)])
        partition_sizes = (
            captured_joins[0].select(spark_partition_id()).groupBy(1).count().collect()
        )
    assert max(n for _, n in partition_sizes) < 1500


def get_shuffled_columns(df):
    """Return the names of all columns that pass through a shuffle in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    column_names = set()
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            column_names.update(node.schema().fieldNames())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return column_names


def test_html_is_parsed_once_and_never_shuffled(spark, sample, final_plan):
    stored_pages, addresses = map(
        Datasets(spark, sample).read, ("stored_pages", "addresses")
    )
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        cases = [
            (
                pages.parse_linked_pages(
                    stored_pages, pages.JOB_LISTS, vacancies.parse_vacancies
                ),
                1,
            ),
            (pages.extract_result_links(stored_pages, pages.JOB_LISTS), 0),
            (geocoding.geocode(addresses, stored_pages), 0),
        ]
        for result, expected_udf_nodes in cases:
            assert final_plan(result).count("EvalPython") == expected_udf_nodes
            assert get_shuffled_columns(result) & {"url", "html"} == {"url"}


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    filtered = prefilter_by_keys(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    assert filtered.filter("id % 10 = 0").count() == 20_000 <= filtered.count() < 20_200


def test_top_rows_applies_group_limit_before_shuffle(spark, final_plan):
    df = spark.range(0, 100, 1, 2).withColumn("key", col("id") % 2)
    plan = final_plan(top_rows(df, ["id"], 3, "n", ["key"]))
    assert re.search("WindowGroupLimit.*Partial", plan)
