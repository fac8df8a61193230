"""Fixtures for the corpus tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture
def rng() -> random.Random:
    """Return a seeded random number generator."""
    return random.Random(11)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Return edge-case documents with extra columns that collide with internal column names."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    with_conflicting_columns(documents(spark, make_edge_case_rows())).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    """Return an empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture
def too_large_to_broadcast(monkeypatch) -> None:
    """Lower the size thresholds to force every join onto its large-corpus code path."""
    monkeypatch.setattr("tallywell.llm.frames.BROADCAST_ROWS", -1)
    monkeypatch.setattr("tallywell.operators.joins.SLICE_ROWS", 20)
