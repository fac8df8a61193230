"""Queries that run each corpus operator on the tables in a folder, using production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit

from tallywell.llm import (
    classifier,
    decontamination,
    jaccard,
    licenses,
    mixing,
    passages,
    rules,
    sharding,
    style_tree,
    tokens,
)
from tallywell.llm.boosting import TreeEnsemble

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)
NEAR_DUPLICATE_CONFIG = jaccard.SimilarityConfig(words=4, threshold=0.85)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> TreeEnsemble:
    """Train the quality classifier on the labelled ``docs``, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return classifier.train_classifier(docs, labels)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = style_tree.extract_main_text(read_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove sentence spans that occurred earlier in the corpus from each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeated_spans(docs).withColumn(
        "has_repeats", col("removed_bytes") > 0
    )


def kd_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards balanced by byte size."""
    summary_columns = {
        "size": sharding.stored_size(),
        "text_crc32": crc32(col("text").cast("string")),
    }
    docs = (
        read_table(spark, folder, "documents")
        .withColumns(summary_columns)
        .fillna({"text_crc32": 0})
    )
    return sharding.assign_shards(docs, SHARD_DIMENSIONS, None, SHARDS).select(
        "doc_id",
        *summary_columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = tokens.count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against quality rules calibrated for its language."""
    doc_stats = rules.measure(read_table(spark, folder, "documents"))
    thresholds = rules.calibrate_thresholds(
        doc_stats, read_table(spark, folder, "labels")
    )
    return rules.apply_quality_rules(doc_stats, thresholds).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good and its predicted label."""
    docs = read_table(spark, folder, "documents")
    scored = classifier.score_documents(docs, train_quality_model(spark, docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    scan_results = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return scan_results.withColumn("licenses", array_join("licenses", ","))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similarity links."""
    groups = jaccard.find_similarity_groups(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups.drop("text_hash")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    docs = read_table(spark, folder, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(*SOURCE_WEIGHTS)).usage()
