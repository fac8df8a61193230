"""Extract one record per place card."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    zip_with,
)

from tallywell.functions.markup import Selector, select_all
from tallywell.functions.times import to_utc_datetime
from tallywell.plans.web.pages import PLACE_LISTS, parse_linked_pages
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

# Maps each card field to the CSS class of the elements that contain it.
CARD_CLASSES = {
    "addresses": "address",
    "days": "day",
    "hours": "hours",
    "stops": "stop-name",
    "distances": "stop-distance",
    "reviews": "review",
    "features": "feature",
    "services": "service",
}
_HAS_COMPLETE_SCHEDULE = "size(days) = size(hours)"


def parse_cards(pages: DataFrame) -> DataFrame:
    """Replace each card's ``html`` with a text array per field, and rename ``url`` to ``link``."""
    selectors = {
        field: Selector(css_class=name) for field, name in CARD_CLASSES.items()
    }
    parsed = pages.withColumn("found", select_all("html", selectors)).select(
        "*", "found.*"
    )
    return parsed.drop("html", "found").withColumnRenamed("url", "link")


def place_records(cards: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build records from cards with equal numbers of day and opening-hours entries."""
    schedule = zip_with(
        "days", "hours", lambda day, hours: concat_ws(" : ", day, hours)
    )
    return cards.filter(_HAS_COMPLETE_SCHEDULE).select(
        "link",
        coalesce(get("addresses", 0), lit("")).alias("address"),
        array_join(schedule, "\n").alias("hours"),
        concat(get("stops", 0), lit("  "), get("distances", 0)).alias("nearest_stop"),
        "reviews",
        "features",
        "services",
        lit(to_utc_datetime(loaded_at)).alias("time_added"),
    )


def skipped_cards(cards: DataFrame) -> DataFrame:
    """Return cards whose day and opening-hours entry counts differ, with both counts."""
    invalid_cards = cards.filter(f"NOT ({_HAS_COMPLETE_SCHEDULE})")
    return invalid_cards.selectExpr(
        "link", "size(days) AS days", "size(hours) AS hours"
    )


def run_place_harvest(
    inputs: Datasets, store: ResultStore, loaded_at: datetime
) -> DataFrame:
    """Write and return the records of all linked cards, and write a report of skipped cards."""
    cards = materialize(
        parse_linked_pages(inputs.read("stored_pages"), PLACE_LISTS, parse_cards)
    )
    return store.save_all(
        {
            "places": lambda: place_records(cards, loaded_at),
            "skipped_cards": lambda: skipped_cards(cards),
        }
    )["places"]
