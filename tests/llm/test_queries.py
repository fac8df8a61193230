"""Tests for the queries on sample data and the pipeline on generated, edge-case and empty data."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from tallywell.expected import load_expected_sql
from tallywell.llm import queries
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    apply_random_edits,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import (
    assert_rows_match,
    get_sample_data_dir,
    create_df,
    simulate_executor_loss,
)


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def write_tables(data_dir: Path, docs, labels, benchmark_items):
    spark = docs.sparkSession
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    benchmark = create_df(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))


def test_main_text_extracts_article_from_each_page(spark, sample):
    expected = []
    for page_id, url, page in run_duckdb_query(
        "SELECT page_id, url, html FROM pages", sample
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_match(queries.main_text(spark, sample), expected)


def test_jaccard_groups_match_reference_sql(spark, sample):
    expected = run_duckdb_query(load_expected_sql("jaccard_groups"), sample)
    assert_rows_match(queries.jaccard_join(spark, sample), expected)


def test_kd_shards_are_balanced_by_byte_size(spark, sample):
    rows = queries.kd_shards(spark, sample).collect()
    texts = run_duckdb_query(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents", sample
    )
    assert_rows_match(
        [row[:3] for row in rows], [(n, len(t) + 1, zlib.crc32(t)) for n, t in texts]
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(row.size for row in rows)


@pytest.mark.parametrize("query", [queries.quality_scores, queries.quality_rules])
def test_quality_predictions_match_holdout_labels(spark, sample, query):
    labels = dict(run_duckdb_query("SELECT doc_id, quality FROM labels", sample))
    rows = [row.asDict() for row in query(spark, sample).collect()]
    holdout_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    eval_rows = [
        row
        for row in holdout_rows
        if row["doc_id"] in labels and not row.get("base_failed")
    ]
    correct_count = sum(
        row.get("predicted", row.get("kept")) == labels[row["doc_id"]]
        for row in eval_rows
    )
    assert correct_count >= 0.95 * len(eval_rows) > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.kd_shards,
        queries.license_scan,
        queries.source_mix,
        queries.substring_dedup,
    ],
)
def test_query_is_deterministic_after_executor_loss_and_uses_native_functions(
    spark, capsys, query
):
    result_df = query(spark, get_sample_data_dir("sf0.001"))
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_rows_match(result_df, expected)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, sample):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    contaminated_df = (
        queries.benchmark_leaks(spark, sample).filter("contaminated").select("doc_id")
    )
    assert_rows_match(contaminated_df, run_duckdb_query(expected_sql, sample))


@pytest.mark.parametrize("resumable", [False, True])
def test_pipeline_applies_every_stage(spark, rng, tmp_path, resumable):
    benchmark_item = generate_prose(rng, 30)
    clean_texts = [generate_prose(rng, 150) for _ in range(60)]
    rejected_texts = [generate_low_quality_text(rng, 150) for _ in range(20)] + [
        f"{generate_prose(rng, 64)} {benchmark_item} {generate_prose(rng, 56)}"
    ]
    rejected_texts += clean_texts[:5] + [
        apply_random_edits(rng, text, 1) for text in clean_texts[3:9]
    ]
    rows = [
        (n, text, "en", "ab"[n % 2])
        for n, text in enumerate(clean_texts + rejected_texts)
    ]
    labels = [(n, int(n < 60)) for n in range(20, 76)]
    write_tables(tmp_path, documents(spark, rows), labels, [benchmark_item])
    work_dir_args = ["--work", str(tmp_path / "work")] * resumable
    corpus_pipeline.main(
        ["--input", str(tmp_path), "--output", str(tmp_path / "shards"), *work_dir_args]
    )

    output_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert all(
        row.doc_id < 60 and row.text == clean_texts[row.doc_id] for row in output_rows
    )
    assert Counter(row.source for row in output_rows) == {
        "a": round(60 * 5 / 7),
        "b": round(60 * 2 / 7),
    }
    assert {row.doc_id for row in output_rows} >= set(range(0, 60, 2))
    assert sorted(set(Counter(row.shard for row in output_rows).values())) == [7, 8]


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_input(spark, request, tmp_path, table):
    docs = request.getfixturevalue(table)
    write_tables(tmp_path, docs, [(None, None)], [None, ""])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*docs.columns, "shard", "slot"]
    assert set(result_df.drop("shard", "slot").collect()) <= set(docs.collect())
    assert result_df.isEmpty() == docs.isEmpty()
