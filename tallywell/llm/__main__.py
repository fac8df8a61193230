"""Run one corpus operator from the command line: ``python -m tallywell.llm --help``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallywell.llm import queries
from tallywell.session import build_session, intermediate_table_scope

JOBS = {
    "main-text": queries.main_text,
    "quality-rules": queries.quality_rules,
    "quality-scores": queries.quality_scores,
    "license-scan": queries.license_scan,
    "jaccard-join": queries.jaccard_join,
    "substring-dedup": queries.substring_dedup,
    "benchmark-leaks": queries.benchmark_leaks,
    "token-counts": queries.token_counts,
    "source-mix": queries.source_mix,
    "kd-shards": queries.kd_shards,
}


def main(argv: list[str] | None = None) -> None:
    """Write one operator's result as Parquet, and remove its intermediate tables."""
    parser = argparse.ArgumentParser(
        "tallywell.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--input", required=True, help="folder with the Parquet tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.job)
    with intermediate_table_scope(spark):
        JOBS[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
