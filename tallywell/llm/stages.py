"""Run corpus stages with checkpoints, so an interrupted job resumes after its last completed stage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywell.llm.frames import write_result
from tallywell.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def resume_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    work_dir: str,
) -> DataFrame:
    """Run the stages on ``documents`` in ``input_dir``, skipping those completed in ``work_dir``.

    Each attempt writes to a unique path in ``work_dir``, so nothing is overwritten or deleted. Only
    after the write succeeds does the ``<stage>.json`` manifest record the input and output paths
    and row counts. A manifest for a different input raises ``ValueError``. Inputs are identified by
    path only, so use a new ``work_dir`` after changing a table or a setting.
    """
    table_path = f"{input_dir.rstrip('/')}/documents.parquet"
    for name, stage in stages:
        manifest_path = f"{work_dir}/{name}.json"
        manifest = files.read_json(spark, manifest_path)
        if manifest is None:
            docs = spark.read.parquet(table_path)
            output_path = f"{work_dir}/{name}-{uuid.uuid4().hex}"
            rows_out = write_result(
                spark, partial(stage, spark, docs, input_dir), output_path
            ).count()
            manifest = {
                "input": table_path,
                "output": output_path,
                "rows_in": docs.count(),
                "rows_out": rows_out,
            }
            files.write_json(spark, manifest_path, manifest)
        elif manifest["input"] != table_path:
            raise ValueError(
                f"{manifest_path} was made from {manifest['input']}, not from {table_path}"
            )
        table_path = manifest["output"]
    return spark.read.parquet(table_path)
