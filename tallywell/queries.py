"""Registry of all analyses that run on a folder of datasets with default settings."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "feed",
    "marketing",
    "app",
    "experiment",
    "games",
    "listings",
    "web",
    "quality",
)
_QUERY_MODULES = [
    *(f"tallywell.plans.{area}.queries" for area in AREAS),
    "tallywell.streaming.queries",
]


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every area's ``queries`` module, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if query.__module__ == module and not name.startswith("_")
    }
