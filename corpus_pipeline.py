"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``,
``labels`` and ``benchmark``. Every stage preserves all input columns, processes texts without
truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywell.llm import (
    classifier,
    decontamination,
    jaccard,
    mixing,
    queries,
    sharding,
)
from tallywell.llm.frames import write_result
from tallywell.llm.stages import resume_stages
from tallywell.session import build_session, intermediate_table_scope

SHARD_BYTES = 128 << 20


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    return classifier.filter_accepted(
        docs, queries.train_quality_model(spark, docs, sf_dir)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the smallest id.

    Near-duplicates use a Jaccard similarity threshold of 0.8 over five-word shingles. Texts with
    no words are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights. Null counts as a source."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(*queries.SOURCE_WEIGHTS)).apply(
        docs
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates.

    Existing assignments are overwritten. There are at least eight shards, each no larger than
    ``SHARD_BYTES``.
    """
    return sharding.assign_shards(
        docs, queries.SHARD_DIMENSIONS, SHARD_BYTES, queries.SHARDS
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--input", required=True, help="folder with the three Parquet tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work", help="folder that keeps finished stages, for a rerun to skip"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    with intermediate_table_scope(spark):
        if args.work:
            sharded_df = resume_stages(spark, STAGES, args.input, args.work)
        else:
            sharded_df = run(spark, args.input)
        sharding.write_shards(sharded_df, args.output)


if __name__ == "__main__":
    main()
