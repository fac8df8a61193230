"""Market value prediction and anomaly detection for property listings.

The model is a linear regression on log price per square metre, so each feature has a
multiplicative effect on the predicted value, and each locality has its own intercept.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, ln, unix_seconds, when

from tallywell.functions.numbers import ratio
from tallywell.functions.times import to_utc_datetime
from tallywell.operators.cleaning import compute_median, nan_to_null
from tallywell.operators.profiling import group_stats
from tallywell.operators.quantiles import QUARTILES, quantiles
from tallywell.operators.regression import LinearModel, fit_linear
from tallywell.operators.reshape import to_long
from tallywell.plans.listings import cleaning
from tallywell.sources import files
from tallywell.sources.datasets import Datasets
from tallywell.sources.models import load_model, save_model
from tallywell.sources.store import ResultStore

MODEL = "price_model"
_IMPUTATION_PATH = f"{MODEL}/fills.json"

# Out-of-range ceiling heights are treated as this typical height.
TYPICAL_CEILING_HEIGHT = 2.7
FEATURES = [
    "ln(total_area)",
    "rooms",
    f"IF({cleaning.VALIDATION_RULES['ceiling_height']}, ceiling_height - {TYPICAL_CEILING_HEIGHT}, 0)",
    "try_divide(least(living_area, total_area), total_area)",
    "try_divide(least(kitchen_area, total_area), total_area)",
    "balcony > 0",
    "is_apartment",
    "studio",
    "floor = 1",
    "floor = floors_total",
    "ln(floors_total)",
    "city_centers_nearest IS NULL",
    "log1p(city_centers_nearest / 1000)",
    "pow(log1p(city_centers_nearest / 1000), 2)",
    "parks_around3000 > 0",
    "ponds_around3000 > 0",
]
# Publication time in years; nulls fall back to a reference time saved with the model.
_TREND = "coalesce(unix_seconds(first_day_exposition), {reference}) / (365.25D * 86400)"
# The predicted price per square metre is clamped to [e^-30, e^30].
_LOG_PRICE_LIMIT = 30

# Prices more than this many robust standard deviations from the predicted value are flagged.
OUTLIER_SIGMAS = 4.0
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def fit_price_model(listings: DataFrame) -> LinearModel:
    """Fit the model on cleaned listings with a publication date and a positive price and area.

    At prediction time, a missing publication time is imputed with the training set median.
    """
    train_df = _filter_usable_listings(listings)
    trend = _TREND.format(
        reference=compute_median(train_df, unix_seconds("first_day_exposition")) or 0
    )
    return fit_linear(
        train_df, [*FEATURES, trend], ["locality_name"], ln(cleaning.unit_price())
    )


def with_market_value(model: LinearModel, listings: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to repaired listings; it is null unless the area is positive."""
    limit = _LOG_PRICE_LIMIT
    market_value = expr(
        f"total_area * exp(greatest(least(predicted_price, {limit}), -{limit}))"
    )
    predictions = model.apply(listings, "predicted_price")
    return predictions.withColumn(
        "predicted_price", when(col("total_area") > 0, market_value)
    )


def valuation_errors(
    predictions: DataFrame, baseline_unit_price: float | None
) -> DataFrame:
    """Compare the absolute relative errors of the model and a constant unit price baseline."""
    estimates = {
        "model": col("predicted_price"),
        "baseline": col("total_area") * lit(baseline_unit_price),
    }
    errors = {
        name: F.abs(ratio(estimate, "last_price") - 1)
        for name, estimate in estimates.items()
    }
    long_df = to_long(predictions.withColumns(errors), [], list(errors), "method")
    stats = group_stats(long_df, ["method"], "value")
    return stats.toDF("method", "listings", "mean_error", "median_error")


def run_price_model(
    inputs: Datasets, store: ResultStore, holdout_from: date
) -> DataFrame:
    """Train on listings published before ``holdout_from``; save the model, predictions and errors."""
    is_holdout = col("first_day_exposition") >= lit(to_utc_datetime(holdout_from))
    raw = inputs.read("listings")
    imputation = cleaning.ImputationValues.fit(raw)
    listings = _filter_usable_listings(cleaning.clean_listings(raw, imputation))
    model = fit_price_model(listings.filter(~is_holdout))
    save_model(store, MODEL, model)
    files.write_json(store.spark, store.path(_IMPUTATION_PATH), asdict(imputation))

    output_cols = [
        "locality_name",
        "first_day_exposition",
        "rooms",
        "total_area",
        "last_price",
    ]
    predictions = with_market_value(model, listings)
    predictions = predictions.select(
        *output_cols, is_holdout.alias("holdout"), "predicted_price"
    )
    predictions = store.save("market_values", predictions)
    baseline = compute_median(predictions.filter("NOT holdout"), cleaning.unit_price())
    store.save(
        "holdout_errors", valuation_errors(predictions.filter("holdout"), baseline)
    )
    return predictions


def run_valuation(inputs: Datasets, store: ResultStore, model_folder: str) -> DataFrame:
    """Predict prices for new listings using a saved model and its training imputation values."""
    model_store = ResultStore(store.spark, model_folder)
    model = load_model(model_store, MODEL)
    imputation = cleaning.ImputationValues(
        **files.read_json(store.spark, model_store.path(_IMPUTATION_PATH))
    )
    listings = cleaning.repair_listings(inputs.read("listings"), imputation)
    return store.save("priced_listings", with_market_value(model, listings))


def suspicious_listings(
    raw: DataFrame, z_threshold: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return listings with outlier prices or invalid attribute values.

    The model is trained on cleaned listings but scores all of them, because cleaning drops rows
    that moderators need to review. ``price_z`` is the robust z-score of log(price / prediction).
    """
    imputation = cleaning.ImputationValues.fit(raw)
    model = fit_price_model(cleaning.clean_listings(raw, imputation))
    with_reported_area = nan_to_null(raw).withColumn(
        "stated_parts", expr("living_area + kitchen_area")
    )
    predictions = with_market_value(
        model, cleaning.repair_listings(with_reported_area, imputation)
    )
    predictions = predictions.withColumn(
        "price_ratio", ratio("last_price", "predicted_price")
    )

    quartiles = quantiles(predictions, [], ln("price_ratio"), QUARTILES).first()
    robust_std = (lit(quartiles.q3) - lit(quartiles.q1)) / _IQR_PER_SIGMA
    scored = predictions.withColumn(
        "price_z", ratio(ln("price_ratio") - lit(quartiles.median), robust_std)
    )
    anomaly_rules = {
        "underpriced": f"price_z < -{z_threshold} OR last_price <= 0",
        "overpriced": f"price_z > {z_threshold}",
        "no_area": "total_area <= 0",
        "parts_exceed_total_area": "stated_parts > total_area",
        "floor_above_roof": "floor > floors_total",
        "implausible_ceiling": f"NOT ({cleaning.VALIDATION_RULES['ceiling_height']})",
    }
    reasons = concat_ws(
        ",", *(when(expr(rule), name) for name, rule in anomaly_rules.items())
    )
    return scored.select(
        "locality_name",
        "first_day_exposition",
        "rooms",
        "total_area",
        "floor",
        "floors_total",
        "ceiling_height",
        "last_price",
        "predicted_price",
        "price_ratio",
        "price_z",
        reasons.alias("reasons"),
    ).filter("reasons <> ''")


def _filter_usable_listings(listings: DataFrame) -> DataFrame:
    return listings.filter(
        "first_day_exposition IS NOT NULL AND last_price > 0 AND total_area > 0"
    )
