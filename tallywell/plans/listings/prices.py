"""Descriptive statistics for listings, and price breakdowns by feature and location.

Every function expects cleaned listings with the columns added by ``cleaning.with_features``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    percentile_approx,
    when,
)

from tallywell.functions.numbers import percent, round_even
from tallywell.operators.correlation import correlate
from tallywell.operators.joins import align_on_key, lookup_join
from tallywell.operators.profiling import BinSpec, describe, group_stats, histogram
from tallywell.operators.quantiles import QUARTILES, quantiles
from tallywell.operators.ranking import top_rows

# Measures to profile and their histogram bins.
MEASURE_BINS = {
    "total_area": BinSpec(40, 0, 300),
    "living_area": BinSpec(40),
    "kitchen_area": BinSpec(40),
    "last_price": BinSpec(40, 0, 35_000_000),
    "rooms": BinSpec(30),
    "ceiling_height": BinSpec(30, 2, 5),
    "floor": BinSpec(40, 1, 40),
    "floors_total": BinSpec(15),
    "city_centers_nearest": BinSpec(15),
    "airports_nearest": BinSpec(15),
    "parks_nearest": BinSpec(15),
    "days_exposition": BinSpec(40, 1, 1700),
}
# Factors to group prices by.
AREAS = ("total_area", "living_area", "kitchen_area")
CALENDAR = ("weekday_exposition", "month_exposition", "year_exposition")
CATEGORIES = ("rooms", "floor_category", *CALENDAR)
# Room counts with at most this many listings are too rare to report.
RARE_ROOM_COUNT_THRESHOLD = 60
# Sentinel value that some exports use for a missing distance.
UNKNOWN_DISTANCE_KM = 999_999
PRICE_BANDS = (5, 25, 50, 75, 95)
# Limits the rank error of percentile_approx to 0.1% of the locality's listings.
BAND_ACCURACY = 1_000


def summary_stats(listings: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each measure."""
    return describe(listings, list(MEASURE_BINS))


def histograms(listings: DataFrame) -> DataFrame:
    """Compute an equal-width histogram of each measure."""
    return histogram(listings, MEASURE_BINS).withColumnRenamed("n", "listings")


def price_factors(listings: DataFrame) -> DataFrame:
    """Compute count, mean and median price per factor value, with the factor's price correlation."""
    factor_cols = [
        *(
            round_even(area, 1).try_cast("decimal(38, 1)").cast("string")
            for area in AREAS
        ),
        *(col(category).cast("string") for category in CATEGORIES),
    ]
    wide_df = listings.select("last_price", *factor_cols).toDF(
        "last_price", *AREAS, *CATEGORIES
    )
    long_df = wide_df.unpivot("last_price", None, "factor", "factor_value").dropna()
    stats = group_stats(long_df, ["factor", "factor_value"], "last_price")
    filtered_stats = stats.filter(
        f"factor <> 'rooms' OR n > {RARE_ROOM_COUNT_THRESHOLD}"
    )
    correlations = correlate(listings, [*AREAS, "rooms"], "last_price").selectExpr(
        "measure AS factor", "r"
    )
    return lookup_join(filtered_stats, correlations, ["factor"], "left").toDF(
        "factor", "factor_value", "listings", "mean_price", "median_price", "price_r"
    )


def top_localities(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` localities by listing count, with their mean price per square metre."""
    locality_stats = (
        _filter_priced(listings).groupBy("locality_name").agg(*_unit_price_aggregates())
    )
    ranked = top_rows(
        locality_stats, [desc("listings"), "locality_name"], k, "locality_rank"
    )
    return ranked.select(
        "locality_name", "locality_rank", "listings", "mean_price_square_meter"
    )


def price_by_distance(listings: DataFrame, city: str) -> DataFrame:
    """Compute the mean price per square metre by distance in km from the centre of ``city``."""
    location_filter = (col("locality_name") == city) & (
        col("centre_km") != UNKNOWN_DISTANCE_KM
    )
    return (
        _filter_priced(listings)
        .filter(location_filter)
        .groupBy("centre_km")
        .agg(*_unit_price_aggregates())
    )


def sale_speed(listings: DataFrame) -> DataFrame:
    """Aggregate listings by locality and sale speed: fastest or slowest quartile, usual or open."""
    market_quartiles = quantiles(listings, [], "days_exposition", QUARTILES).first()
    days = col("days_exposition")
    speed = (
        when(days.isNull(), "open")
        .when(days < market_quartiles.q1, "fast")
        .when(days >= market_quartiles.q3, "slow")
        .otherwise("usual")
    )
    classified = listings.withColumn("speed", speed)
    keys = ["locality_name", "speed"]
    counts = classified.groupBy(*keys).agg(count("*").alias("listings"))
    locality_total = F.sum("listings").over(Window.partitionBy("locality_name"))
    metric_dfs = [
        counts.withColumn("locality_pct", percent("listings", locality_total)),
        quantiles(classified, keys, days, {"median_days": 0.5}),
        quantiles(
            classified, keys, "price_square_meter", {"median_price_square_meter": 0.5}
        ),
    ]
    return align_on_key(metric_dfs, keys)


def price_bands(
    listings: DataFrame, percentiles: Sequence[int] = PRICE_BANDS
) -> DataFrame:
    """Estimate unit price percentiles per locality in a single pass, using mergeable sketches."""
    bands = percentile_approx(
        "price_square_meter", [p / 100 for p in percentiles], BAND_ACCURACY
    )
    by_locality = _filter_priced(listings).groupBy("locality_name")
    summary = by_locality.agg(
        count("*").alias("listings"), bands.alias("price_square_meter")
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "price_square_meter")
    return summary.select("locality_name", "listings", inline(pairs)).select(
        "locality_name", "pct", "listings", "price_square_meter"
    )


def _filter_priced(listings: DataFrame) -> DataFrame:
    return listings.dropna(subset="price_square_meter")


def _unit_price_aggregates() -> list[Column]:
    mean = avg("price_square_meter").alias("mean_price_square_meter")
    return [count("*").alias("listings"), mean]
