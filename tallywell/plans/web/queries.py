"""Extraction queries over stored pages, run on a folder of datasets."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.web import geocoding, pages, places, vacancies
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore


def result_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return every vacancy and place link, flagged with whether the crawler has fetched it."""
    return pages.crawl_frontier(Datasets(spark, folder).read("stored_pages"))


def vacancy_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the vacancy extraction job and return its records."""
    return vacancies.run_vacancy_extraction(
        Datasets(spark, folder), ResultStore.scratch(spark, "vacancies")
    )


def vacancy_pay_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return salary coverage and quartiles of the extracted vacancies for each city."""
    return vacancies.summarize_salary_by_city(vacancy_harvest(spark, folder))


def place_card_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the place extraction job and return its records, stamped with the current time."""
    store = ResultStore.scratch(spark, "places")
    return places.run_place_harvest(
        Datasets(spark, folder), store, datetime.now(timezone.utc)
    )


def address_geocoding(spark: SparkSession, folder: str) -> DataFrame:
    """Run the geocoding job and return the addresses with their coordinates."""
    return geocoding.run_geocoding(
        Datasets(spark, folder), ResultStore.scratch(spark, "geocoding")
    )


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster geocoded addresses by single linkage with a 500-metre threshold."""
    return geocoding.address_clusters(address_geocoding(spark, folder))
