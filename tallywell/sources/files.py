"""Path utilities and JSON metadata I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _open(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _open(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> set[PurePosixPath]:
    """Return the files and directories that match a glob pattern."""
    fs, hadoop_path = _open(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return {PurePosixPath(status.getPath().toString()) for status in statuses}


@contextmanager
def temporary_directory(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subdirectory of ``parent`` and delete only that subdirectory on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, temp_dir = _open(spark, path)
    fs.mkdirs(temp_dir)
    try:
        yield path
    finally:
        fs.delete(temp_dir, True)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, serializing dates in ISO format."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`, returning None if it is missing or truncated."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
