"""Profile listings before outlier removal to help choose the outlier thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallywell.operators.profiling import BinSpec, describe, histogram, null_profile
from tallywell.operators.reshape import union_all
from tallywell.plans.listings.cleaning import (
    VALIDATION_RULES,
    ImputationValues,
    repair_listings,
)
from tallywell.sources.datasets import Datasets
from tallywell.sources.schemas import SCHEMAS
from tallywell.sources.store import ResultStore

MEASURES = [
    name for name, dtype in SCHEMAS["listings"].items() if dtype in ("int", "double")
]
RAW_BINS = BinSpec(10)
# Finer bins for measures whose outliers are removed by a validation rule.
TRIM_BINS = {
    "last_price": BinSpec(40, 0, 50_000_000),
    "rooms": BinSpec(30, 0, 8),
    "total_area": BinSpec(30),
}


def untrimmed_histograms(raw: DataFrame) -> DataFrame:
    """Compute complete histograms for all measures (``raw``) and trimmed ones (``before_trim``).

    The ``before_trim`` stage covers repaired listings that pass all rules before the measure's own.
    """
    repaired = repair_listings(raw, ImputationValues.fit(raw))
    stages = [("raw", raw, dict.fromkeys(MEASURES, RAW_BINS))]
    for measure, bins in TRIM_BINS.items():
        preceding_rules = list(VALIDATION_RULES.values())[
            : list(VALIDATION_RULES).index(measure)
        ]
        filtered = repaired.filter(" AND ".join(preceding_rules))
        stages.append(("before_trim", filtered, {measure: bins}))
    counts = union_all(
        histogram(df, bin_specs, complete=True).select(lit(stage).alias("stage"), "*")
        for stage, df, bin_specs in stages
    )
    return counts.withColumnRenamed("n", "listings")


def raw_summary(raw: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max, exact quartiles and ``missing`` count per measure."""
    null_counts = null_profile({"listings": raw.select(*MEASURES)})
    null_counts = null_counts.selectExpr(
        "column_name AS measure", "null_rows AS missing"
    )
    return describe(raw, MEASURES).join(null_counts, "measure")


def run_listing_review(inputs: Datasets, store: ResultStore) -> DataFrame:
    """Write summary statistics and histograms of the untrimmed listings; return the histograms."""
    raw = inputs.read("listings")
    return store.save_all(
        {
            "raw_histograms": lambda: untrimmed_histograms(raw),
            "raw_summary": lambda: raw_summary(raw),
        }
    )["raw_histograms"]
