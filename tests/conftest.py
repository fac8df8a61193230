"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallywell.session import build_session
from tallywell.sources.store import ResultStore
from tests.odd_data import write_edge_case_datasets
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a DST time zone, so every test checks that results stay in UTC."""
    session = build_session(
        "tallywell-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> ResultStore:
    """Return an empty result store in a temporary directory."""
    return ResultStore(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample data directory."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a directory of small tables with ties, duplicates, nulls, NaN and malformed values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_datasets(data_dir)
    return str(data_dir)
