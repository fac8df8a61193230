"""Property listing queries that run on a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.listings import cleaning, prices, review, turnover, valuation
from tallywell.plans.listings.study import run_price_study
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

MAIN_CITY = "Вурзельград"
HOLDOUT_FROM = date(2024, 1, 1)


def _read_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    return Datasets(spark, folder).read("listings")


def _read_listings_with_features(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.with_features(listings_clean(spark, folder))


def flat_price_study(
    spark: SparkSession, folder: str, city: str = MAIN_CITY
) -> DataFrame:
    """Run the full property price study and return prices by factor."""
    return run_price_study(
        Datasets(spark, folder), ResultStore.scratch(spark, "flats"), city
    )


def raw_listing_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the listings before outlier removal and return the histograms."""
    return review.run_listing_review(
        Datasets(spark, folder), ResultStore.scratch(spark, "review")
    )


def listings_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings after imputation, error correction and outlier removal."""
    return cleaning.clean_listings(_read_raw_listings(spark, folder))


def listing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the derived features of each cleaned listing, along with their main source columns."""
    return _read_listings_with_features(spark, folder).select(
        "locality_name",
        "first_day_exposition",
        "last_price",
        "total_area",
        "floor",
        "floors_total",
        "price_square_meter",
        "weekday_exposition",
        "month_exposition",
        "year_exposition",
        "floor_category",
        "centre_km",
    )


def listing_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings rejected by each validation rule."""
    return cleaning.cleaning_audit(_read_raw_listings(spark, folder))


def tallest_ceilings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten raw ceiling height outliers."""
    return cleaning.tallest_ceilings(_read_raw_listings(spark, folder))


def listing_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for twelve listing measures."""
    return prices.summary_stats(_read_listings_with_features(spark, folder))


def listing_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms for twelve listing measures."""
    return prices.histograms(_read_listings_with_features(spark, folder))


def top_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten localities with the most listings."""
    return prices.top_localities(_read_listings_with_features(spark, folder))


def price_by_distance(
    spark: SparkSession, folder: str, city: str = MAIN_CITY
) -> DataFrame:
    """Compute the mean unit price by distance in km from the centre of ``city``."""
    return prices.price_by_distance(_read_listings_with_features(spark, folder), city)


def sale_speed_by_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Return listing counts and median unit prices by locality and sale speed."""
    return prices.sale_speed(_read_listings_with_features(spark, folder))


def time_on_market_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return survival curves by room count: the share of flats still listed after each day."""
    return turnover.time_on_market(listings_clean(spark, folder))


def price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate unit price percentiles for each locality."""
    return prices.price_bands(_read_listings_with_features(spark, folder))


def flat_price_model(
    spark: SparkSession, folder: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Fit the price model and return each listing's predicted market value."""
    store = ResultStore.scratch(spark, "valuation")
    return valuation.run_price_model(Datasets(spark, folder), store, holdout_from)


def suspicious_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings flagged as possibly erroneous or fraudulent, with the reasons."""
    return valuation.suspicious_listings(_read_raw_listings(spark, folder))
