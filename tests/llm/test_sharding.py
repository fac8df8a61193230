"""Tests for the balance, locality and completeness of k-d tree shards."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from tallywell.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents
from tests.support import assert_rows_match


def group_rows_by_shard(sharded_df):
    """Group rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return list(shards.values())


def test_splits_tied_keys_to_reach_target_shard_size(spark, rng, tmp_path):
    texts = ["x" * rng.randrange(100) if n % 3 else "the same" for n in range(3000)]
    rows = [
        (n, text, "en", rng.choice("aaabcd") if n % 3 else "a")
        for n, text in enumerate(texts)
    ]
    total_bytes = sum(len(text) + 1 for text in texts)
    sharded_df = assign_shards(
        documents(spark, rows), ["lang", "source"], target_bytes=total_bytes // 5 + 1
    )
    shards = group_rows_by_shard(sharded_df)
    assert len(shards) == 5
    assert all(
        abs(sum(len(row.text) + 1 for row in rows) - total_bytes / 5) <= 100
        for rows in shards
    )
    assert sum(len({row.source for row in rows}) for rows in shards) <= 4 + 4

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_id, rows in enumerate(shards):
        (file,) = (tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == [row.doc_id for row in rows]


def test_shards_match_reference_kd_tree_leaves(spark, rng):
    def build_reference_leaves(cell, depth):
        if not depth:
            return [sorted(point[0] for point in cell)]
        axis = max(
            (1, 2), key=lambda a: max(p[a] for p in cell) - min(p[a] for p in cell)
        )
        cell = sorted(cell, key=lambda point: point[axis])
        cumulative_bytes = list(accumulate((point[3] for point in cell), initial=0))
        split_index = min(
            range(len(cumulative_bytes)),
            key=lambda n: (abs(cumulative_bytes[n] - cumulative_bytes[-1] / 2), -n),
        )
        return build_reference_leaves(
            cell[:split_index], depth - 1
        ) + build_reference_leaves(cell[split_index:], depth - 1)

    points = [(n, n, n * 37 % 401, rng.randint(1, 300)) for n in range(401)]
    docs = documents(
        spark, [(n, "x" * (size - 1)) for n, _, _, size in points]
    ).repartition(3)
    coordinates = {"x": col("doc_id"), "y": timestamp_seconds(col("doc_id") * 37 % 401)}
    shards = group_rows_by_shard(
        assign_shards(docs.withColumns(coordinates), ["x", "y"], None, min_shards=4)
    )
    assert [
        sorted(row.doc_id for row in rows) for rows in shards
    ] == build_reference_leaves(points, 2)


def test_assigns_slots_and_preserves_columns_for_edge_case_rows(odd_docs):
    extreme_values = expr(
        "array(double('nan'), double('inf'), 1e308, -1e308)[int(pmod(doc_id, 4))]"
    )
    docs = odd_docs.withColumns({"extreme": extreme_values, "shard": lit("old")})
    sharded_df = assign_shards(
        docs, ["extreme", "lang", "n_chars", "a.b"], min_shards=3
    )
    assert sharded_df.columns == [*docs.columns, "slot"]
    rows = [row for shard in group_rows_by_shard(sharded_df) for row in shard]
    assert {row.shard for row in rows} <= {0, 1, 2}
    assert_rows_match([row[:-3] for row in rows], odd_docs.collect())


def test_assign_shards_handles_empty_input(no_docs):
    assert assign_shards(no_docs, ["source"], min_shards=2).collect() == []
