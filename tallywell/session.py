"""Session configuration, the shared checkpoint directory, and helpers for running Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallywell.sources import files

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default, daily or weekly sketches use sort-based aggregation after 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile larger methods, so they would be interpreted for every row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reuse generated classes across the many similar stages of an analysis.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INTERMEDIATE_DIR: ContextVar[str | None] = ContextVar(
    "folder of temporary steps", default=None
)


def build_session(
    app_name: str = "tallywell",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with tuned defaults. Results do not depend on these defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


@contextmanager
def override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A single-process session without the setting gets a temporary folder. A cluster must name
    one, because a machine-local folder would be lost with its machine.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallywell-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique table path, inside the active :func:`intermediate_table_scope` if any."""
    scope_dir = _INTERMEDIATE_DIR.get()
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "step")
    )


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics,
    so the result is broadcast if and only if it is small.
    """
    path = path or new_intermediate_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_table_scope(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized in this context in a temporary directory, deleted on exit."""
    with files.temporary_directory(spark, get_checkpoint_dir(spark)) as scope_dir:
        token = _INTERMEDIATE_DIR.set(scope_dir)
        try:
            yield
        finally:
            _INTERMEDIATE_DIR.reset(token)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
