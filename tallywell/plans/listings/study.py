"""End-to-end property price study pipeline, from raw listings to price factor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywell.operators.profiling import null_profile
from tallywell.plans.listings import cleaning, prices
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore


def run_price_study(inputs: Datasets, store: ResultStore, city: str) -> DataFrame:
    """Write the study's tables, including prices by distance in ``city``; return the price factors."""
    raw = inputs.read("listings")
    imputation = cleaning.ImputationValues.fit(raw)
    listings = store.save(
        "listings", cleaning.with_features(cleaning.clean_listings(raw, imputation))
    )
    return store.save_all(
        {
            "price_factors": lambda: prices.price_factors(listings),
            "summary_stats": lambda: prices.summary_stats(listings),
            "histograms": lambda: prices.histograms(listings),
            "null_profile": lambda: null_profile({"raw": raw, "clean": listings}),
            "cleaning_audit": lambda: cleaning.cleaning_audit(raw, imputation),
            "top_localities": lambda: prices.top_localities(listings),
            "price_by_distance": lambda: prices.price_by_distance(listings, city),
        }
    )["price_factors"]
