"""Geocode addresses from stored map pages and cluster them for display on a map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat, count, get, lit, split, when

from tallywell.functions.numbers import parse_decimal
from tallywell.functions.tags import get_first_attribute
from tallywell.functions.text import replace_text, text_after, text_before
from tallywell.operators.joins import salted_lookup, with_group_totals
from tallywell.operators.proximity import with_cluster
from tallywell.plans.web.pages import FETCH_ORDER, parse_latest_pages
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

MAP_PREFIX = "https://maps.example/search/"
CLUSTER_METRES = 500


def with_map_url(addresses: DataFrame, prefix: str = MAP_PREFIX) -> DataFrame:
    """Add each address's map ``url``. Slashes become spaces, as they would split the URL path."""
    sanitized = addresses.withColumn("address", replace_text("address", [("/", " ")]))
    return sanitized.withColumn("url", concat(lit(prefix), "address"))


def map_centres(pages: DataFrame) -> DataFrame:
    """Replace each map page's ``html`` with its preview image URL and centre coordinates."""
    image_url = get_first_attribute(
        "html", "meta", "content", having=("itemprop", "image")
    )
    centre = split(
        text_before(text_after("url_with_coordinates", "?center="), "&zoom="), "%2C"
    )
    lat, lon = (parse_decimal(get(centre, index), signed=True) for index in (0, 1))
    return (
        pages.withColumn("url_with_coordinates", image_url)
        .drop("html")
        .withColumns(
            {"lat": when(lon.isNotNull(), lat), "lon": when(lat.isNotNull(), lon)}
        )
    )


def geocode(
    addresses: DataFrame, fetches: DataFrame, prefix: str = MAP_PREFIX
) -> DataFrame:
    """Add coordinates to every address row; null if its map page is missing or malformed."""
    centres = parse_latest_pages(fetches, prefix, map_centres).drop(*FETCH_ORDER)
    return salted_lookup(with_map_url(addresses, prefix), centres, ["url"], "left")


def address_clusters(
    geocoded: DataFrame, radius_metres: float = CLUSTER_METRES
) -> DataFrame:
    """Return each geocoded address with the name, size and centre of its proximity cluster."""
    points = geocoded.select("address", "lat", "lon").filter(
        "abs(lat) <= 90 AND abs(lon) <= 180"
    )
    aggregates = {
        "cluster_address": F.min("address"),
        "cluster_size": count("*"),
        "centre_lat": avg("lat"),
        "centre_lon": avg("lon"),
    }
    clustered = materialize(
        with_cluster(points.distinct(), "lat", "lon", radius_metres)
    )
    return with_group_totals(clustered, ["cluster"], aggregates, salted=True).select(
        "address", *aggregates
    )


def run_geocoding(inputs: Datasets, store: ResultStore) -> DataFrame:
    """Write and return the address table with coordinates."""
    geocoded = geocode(inputs.read("addresses"), inputs.read("stored_pages"))
    return store.save("geocoded_addresses", geocoded)
