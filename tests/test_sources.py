"""Tests for datasets, delimited files, tables, the outbox, warehouses and checkpoint storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallywell.session import (
    materialize,
    run_concurrently,
    get_checkpoint_dir,
    intermediate_table_scope,
)
from tallywell.sources.datasets import Datasets
from tallywell.sources.delimited import export_delimited, read_delimited
from tallywell.sources.tables import PartitionedTable
from tallywell.sources.warehouse import (
    CatalogWarehouse,
    JdbcPartitioning,
    open_warehouse,
)
from tallywell.streaming.experiment import FunnelStream
from tests.support import Stopped, assert_rows_match, at, day, create_df, fail_after

ROW_SCHEMA = "part int, n int"


@pytest.fixture
def table(store):
    return store.table("numbers", {"part": "int", "n": "int"}, "part")


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_round_trip(spark, tmp_path, sep):
    texts = [
        " outer ",
        'a,"b"\tc',
        "back\\slash",
        "two\nlines",
        "Ёж",
        "#1",
        "",
        None,
        "null",
    ]
    rows = [(2**63 - 1 - n, text) for n, text in enumerate(texts)] + [(None, None)]
    path = str(tmp_path / "export")
    export_delimited(
        create_df(spark, rows, "`User Id` bigint, Text string"), path, sep=sep
    )
    schema = {"user_id": "bigint", "text": "string"}
    assert_rows_match(read_delimited(spark, path, schema, sep, multiline=True), rows)


def test_reads_datasets_from_files_and_catalog_tables(spark, tmp_path):
    lines = "Time\tExtra\tReceiverId\tUser Id\n2025-03-09 02:30:00\tx\t2\t1\nsoon\ty\tmany\t3\n"
    (tmp_path / "message_actions.tsv").write_text(lines)
    expected = [(1, 2, at("2025-03-09 02:30")), (3, None, None)]
    messages = Datasets(spark, str(tmp_path)).read("message_actions")
    assert_rows_match(messages, expected)

    CatalogWarehouse(spark, "logs").create(str(tmp_path / "logs"))
    messages.write.saveAsTable("logs.message_actions")
    assert_rows_match(Datasets(spark, "catalog:logs").read("message_actions"), expected)


@pytest.mark.parametrize("multiline", [False, True])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, multiline):
    dataset_dir = tmp_path / "message_actions.csv"
    dataset_dir.mkdir()
    (dataset_dir / "a.csv").write_text(
        "User Id,Receiver Id,Time\n1,2,2025-03-09 02:30:00\n"
    )
    (dataset_dir / "b.csv").write_text(
        "Receiver Id,User Id,Time\n4,3,2025-03-09 02:30:00\n"
    )
    messages = Datasets(spark, str(tmp_path), multiline).read("message_actions")
    with pytest.raises(Exception, match="header does not conform"):
        messages.select("user_id").collect()


def test_ignores_unnamed_index_column_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "addresses.csv").write_text(
        ",Address,Category\n0,Mill 1,shop\n", "utf-8-sig"
    )
    assert_rows_match(
        Datasets(spark, str(tmp_path)).read("addresses"), [("Mill 1", "shop")]
    )


def test_rows_with_wrong_field_count_are_read_as_null(spark, tmp_path):
    # Synthetic CSV with two deliberately malformed rows.
    (tmp_path / "addresses.csv").write_text(
        "Address,Category\nMill 1,shop\nMill,2,shop\nMill 3\n"
    )
    categories = Datasets(spark, str(tmp_path)).read("addresses").select("category")
    assert_rows_match(categories, [("shop",), (None,), (None,)])


def test_partitioned_dataset_supports_batch_and_streaming_reads(spark, store, tmp_path):
    rows = [("home_view", device, at(f"2025-06-1{device}"), 246) for device in (1, 2)]
    events = create_df(spark, rows, "experiment_events").withColumn(
        "load", col("device_id_hash")
    )
    events.write.parquet(
        str(tmp_path / "experiment_events.parquet"), partitionBy="load"
    )
    inputs = Datasets(spark, str(tmp_path))
    assert_rows_match(inputs.read("experiment_events"), rows)
    assert FunnelStream(inputs, store).catch_up().agg(F.sum("devices")).first()[0] == 2


@pytest.mark.parametrize("method", [Datasets.read, Datasets.stream])
def test_missing_dataset_raises_file_not_found(spark, tmp_path, method):
    with pytest.raises(FileNotFoundError, match="visits"):
        method(Datasets(spark, str(tmp_path)), "visits")


def test_replace_overwrites_only_incoming_and_listed_partitions(spark, table):
    assert table.read().isEmpty()
    table.replace(create_df(spark, [(1, 1), (2, 2), (3, 3)], ROW_SCHEMA))
    table.replace(create_df(spark, [(1, 10), (4, 40)], ROW_SCHEMA), [1, 2, 9])
    assert table.partitions() == ["1", "2", "3", "4"]
    assert_rows_match(table.read(), [(1, 10), (3, 3), (4, 40)])
    assert_rows_match(table.read([2, 3, 9]), [(3, 3)])
    table.replace(create_df(spark, [], ROW_SCHEMA), [3])
    assert_rows_match(table.read(), [(1, 10), (4, 40)])


@pytest.mark.parametrize("ties", [1, 4000])
def test_large_partition_is_split_into_sorted_files_of_bounded_size(
    spark, store, monkeypatch, ties
):
    monkeypatch.setattr("tallywell.sources.tables.ROWS_PER_SORT", 500)
    schema = {"part": "int", "n": "bigint", "id": "bigint"}
    table = store.table("sorted", schema, "part", sort_by=["n"])
    df = spark.range(4000, 0, -1, 1).selectExpr(
        "int(id % 2) part", f"id DIV {ties} n", "id"
    )
    table.replace(df)
    values_per_file = [
        pq.read_table(file)["n"].to_pylist()
        for file in Path(table.path).glob("*/*.parquet")
    ]
    assert max(map(len, values_per_file)) < 1000
    assert all(values == sorted(values) for values in values_per_file)
    assert_rows_match(table.read(), df.collect())


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, [(1, 1)], ROW_SCHEMA))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "1 AS part", "int(1 / (id - 3)) AS n"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert_rows_match(table.read(), [(1, 1)])


def test_revision_applies_exactly_once_after_interrupted_publish(
    spark, table, monkeypatch
):
    def increment():
        return table.read().withColumn("n", col("n") + 1), [1, 2]

    def replace_partially(target, rows, partitions, replace=PartitionedTable.replace):
        replace(target, rows.filter("part = 1"), partitions)

    table.replace(create_df(spark, [(1, 0), (2, 0)], ROW_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "replace", fail_after(replace_partially))
        table.revise("first", increment)
    assert_rows_match(table.read(), [(1, 1)])

    for version in ("second", "second"):
        table.revise(version, increment)
    assert_rows_match(table.read(), [(1, 2), (2, 2)])


def test_outbox_deduplicates_by_id_and_keeps_first_message(spark, store):
    schema = "message_id string, text string"
    store.outbox.post(create_df(spark, [], schema))
    assert not Path(store.outbox.path).exists()
    store.outbox.post(create_df(spark, [("a", "one\ntwo"), ("a", "one\ntwo")], schema))
    store.outbox.post(create_df(spark, [("a", "changed"), ("b", "three")], schema))
    assert_rows_match(store.outbox.read(), [("a", "one\ntwo"), ("b", "three")])


def create_embedded_database(spark, log_dir):
    """Open an in-memory Derby database. Derby ships with Spark and runs in its JVM without a port."""
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_dir / "derby.log"))
    return open_warehouse(spark, "jdbc:derby:memory:results;create=true")


@pytest.fixture(params=["catalog", "jdbc"])
def warehouse(request, spark, tmp_path):
    if request.param == "catalog":
        return open_warehouse(spark, "results").create(str(tmp_path / "it's here"))
    return create_embedded_database(spark, tmp_path)


def test_reloading_date_overwrites_its_rows(spark, warehouse):
    first_day = day("2025-03-09")
    second_day = day("2025-03-10")
    for rows in (
        [(first_day, 1), (first_day, 2), (second_day, 2**63 - 1)],
        [(first_day, 3)],
        [],
    ):
        warehouse.load_days(
            create_df(spark, rows, "day date, n bigint"), "daily", "day"
        )
    actual = warehouse.read_query("SELECT * FROM daily").select("day", "n")
    assert_rows_match(actual, [(first_day, 3), (second_day, 2**63 - 1)])


def test_jdbc_query_supports_partitioned_reads(spark, tmp_path):
    database = create_embedded_database(spark, tmp_path)
    rows = [(day("2025-01-01"), n) for n in range(9)]
    database.load_days(create_df(spark, rows, "DAY date, N bigint"), "numbers", "DAY")
    result = database.read_query(
        "SELECT * FROM numbers WHERE n > 0", JdbcPartitioning("N", 0, 9, 3)
    )
    assert_rows_match(result, rows[1:])
    assert result.select(spark_partition_id()).distinct().count() == 3


def test_load_days_rejects_unpartitioned_catalog_table(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, "legacy").create(str(tmp_path))
    df = create_df(spark, [(day("2025-01-01"), 1)], "day date, n bigint")
    df.write.saveAsTable("legacy.daily")
    with pytest.raises(ValueError, match="partitioned"):
        warehouse.load_days(df, "daily", "day")


def test_intermediate_table_scope_deletes_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialize(spark.range(1)))
    with intermediate_table_scope(spark):
        (scoped_path,) = map(
            get_file_path,
            run_concurrently(spark, [lambda: materialize(spark.range(1))]),
        )
        assert (
            scoped_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and scoped_path.exists()
        )
    assert unscoped_path.exists() and not scoped_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
