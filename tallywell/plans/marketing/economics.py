"""Advertising unit economics: cohort curves, their trends, and the payback table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, nullifzero, when

from tallywell.functions.numbers import TOLERANCE
from tallywell.functions.text import recode
from tallywell.operators import cohorts
from tallywell.operators.cohorts import HORIZON_DAYS
from tallywell.operators.joins import align_on_key, salted_lookup, with_group_totals
from tallywell.operators.reshape import DIMENSION, OVERALL, union_all
from tallywell.operators.windows import rolling_mean
from tallywell.plans.marketing.profiles import TRAITS, paid_users
from tallywell.session import materialize

# Maps each profile region to its market.
MARKETS = {
    "United States": "usa",
    "France": "europe",
    "Germany": "europe",
    "UK": "europe",
}

SMOOTHING_DAYS = 7
# Per-user monetary metrics are noisier in a single device, region or channel than overall.
SEGMENT_MONEY_SMOOTHING_DAYS = 14


def paid_cohort(
    profiles: DataFrame,
    observation_date: date | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return non-organic users who have been observed for the full horizon."""
    return paid_users(cohorts.filter_mature_users(profiles, observation_date, horizon))


def purchase_lifetimes(cohort: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the LTV detail rows: each purchase with its lifetime day, plus one row per non-payer."""
    users = cohort.select(
        "user_id", "first_ts", "dt", *TRAITS, "acquisition_cost", "payer"
    )
    # An outer join from the cohort side could not split a skewed user_id with many purchases.
    payer_purchases = salted_lookup(purchases, users.filter("payer"), ["user_id"])
    rows = union_all([users.filter("NOT payer"), payer_purchases]).drop("payer")
    return rows.withColumn("lifetime", cohorts.lifetime("event_dt"))


def retention_curves(
    cohort: DataFrame, visits: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute daily retention of payers and non-payers, overall and by each trait."""
    return cohorts.retention(
        cohort, visits, "session_start", ["payer"], TRAITS, horizon
    )


def conversion_curves(
    cohort: DataFrame, purchases: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute cumulative conversion, overall and by each trait."""
    return cohorts.conversion(cohort, purchases, "event_dt", [], TRAITS, horizon)


def ltv_roi_curves(
    cohort: DataFrame, purchases: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute LTV (cumulative revenue per user) and ROI, overall and by each trait."""
    return cohorts.payback(cohort, purchases, "event_dt", [], TRAITS, horizon)


def market_channel_roi(
    cohort: DataFrame,
    purchases: DataFrame,
    horizon: int = HORIZON_DAYS,
    markets: Mapping[str, str] = MARKETS,
) -> DataFrame:
    """Compute payback curves per market and channel, excluding regions not in ``markets``."""
    users = cohort.filter(col("region").isin(*markets)).dropna(subset="channel")
    users = users.withColumn("market", recode("region", markets))
    return cohorts.payback(
        users, purchases, "event_dt", ["market", "channel"], horizon=horizon
    )


def mix_effects(
    cohort: DataFrame, purchases: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compare each trait value's ROI with that of peer users who differ only in that trait.

    Low ROI with high peer ROI points to the segment itself. If peer ROI is equally low, the cause
    is the segment's mix of the other traits. Users without peers are excluded from both ROIs.
    """
    curves = cohorts.payback(cohort, purchases, "event_dt", TRAITS, horizon=horizon)
    stack_args = ", ".join(
        f"'{trait}', {trait}, array({', '.join(other for other in TRAITS if other != trait)})"
        for trait in TRAITS
    )
    segments = materialize(_filter_horizon_day(curves, horizon)).selectExpr(
        f"stack({len(TRAITS)}, {stack_args}) AS (dimension, dimension_value, others)",
        "cohort_size AS users",
        "ltv * cohort_size AS revenue",
        "cac * cohort_size AS cost",
    )
    totals = {f"all_{name}": F.sum(name) for name in ("users", "revenue", "cost")}
    segments = with_group_totals(
        segments.dropna(subset="dimension_value"), ["dimension", "others"], totals
    )

    def build_roi_sql(template: str) -> str:
        revenue, cost = (
            f"sum(IF(peers > 0, {template.format(name)}, 0))"
            for name in ("revenue", "cost")
        )
        return f"try_divide({revenue}, {cost})"

    return (
        segments.withColumn("peers", expr("all_users - users"))
        .groupBy(*DIMENSION)
        .agg(
            expr("sum(users) AS cohort_size"),
            expr("sum(IF(peers > 0, users, 0)) AS matched_users"),
            expr(build_roi_sql("{0}")).alias("roi"),
            expr(build_roi_sql("users * try_divide(all_{0} - {0}, peers)")).alias(
                "peer_roi"
            ),
        )
    )


def retention_matrix(
    profiles: DataFrame, visits: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Pivot retention to one row per acquisition date and payer flag, one column per lifetime day."""
    curves = cohorts.retention(
        profiles, visits, "session_start", ["dt", "payer"], horizon=horizon
    )
    keys = ["dt", "payer", "cohort_size"]
    days = list(range(horizon))
    pivoted = curves.groupBy(*keys).pivot("lifetime", days).max("retention")
    return pivoted.toDF(*keys, *(f"day_{day}" for day in days))


def retention_trend(
    cohort: DataFrame, visits: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute raw and smoothed retention on the horizon's last day by acquisition date."""
    history = cohorts.retention(
        cohort, visits, "session_start", ["payer", "dt"], TRAITS, horizon
    )
    history = materialize(_filter_horizon_day(history, horizon).drop("active_users"))
    series_keys = [*DIMENSION, "payer"]
    smoothed = rolling_mean("retention", series_keys, "dt", SMOOTHING_DAYS)
    return cohorts.fill_missing_dates(
        history, ["dimension", "payer"], ["dimension_value"]
    ).select(
        *series_keys,
        "dt",
        "cohort_size",
        "retention",
        smoothed.alias("retention_smooth"),
    )


def economics_trend(
    cohort: DataFrame, purchases: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute raw and smoothed LTV, CAC, ROI and conversion at the horizon by acquisition date."""
    ltv_roi = cohorts.payback(cohort, purchases, "event_dt", ["dt"], TRAITS, horizon)
    conversion = cohorts.conversion(
        cohort, purchases, "event_dt", ["dt"], TRAITS, horizon
    )
    keys = [*DIMENSION, "dt"]
    dfs = [
        _filter_horizon_day(ltv_roi, horizon),
        _filter_horizon_day(conversion, horizon).select(*keys, "conversion"),
    ]
    history = materialize(align_on_key(dfs, keys).withColumn("cac", nullifzero("cac")))

    is_overall = col("dimension") == OVERALL[0]
    smoothed = {}
    for name in ("ltv", "cac", "roi"):
        overall_mean = rolling_mean(name, DIMENSION, "dt", SMOOTHING_DAYS)
        segment_mean = rolling_mean(name, DIMENSION, "dt", SEGMENT_MONEY_SMOOTHING_DAYS)
        smoothed[f"{name}_smooth"] = when(is_overall, overall_mean).otherwise(
            segment_mean
        )
    smoothed["conversion_smooth"] = rolling_mean(
        "conversion", DIMENSION, "dt", SMOOTHING_DAYS
    )
    return cohorts.fill_missing_dates(
        history, ["dimension"], ["dimension_value"]
    ).withColumns(smoothed)


def payback_table(
    ltv_roi: DataFrame,
    conversion: DataFrame,
    retention: DataFrame,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Summarize the three curves into each segment's metrics at the horizon and its break-even day."""
    has_paid_back = expr(f"cac <> 0 AND ltv >= cac - {TOLERANCE}")
    payback = ltv_roi.groupBy(*DIMENSION).agg(
        *(
            max_by(name, "lifetime").alias(name)
            for name in ("cohort_size", "cac", "ltv", "roi")
        ),
        F.min(when(has_paid_back, col("lifetime"))).alias("payback_day"),
    )
    final_conversion = _filter_horizon_day(conversion, horizon).select(
        *DIMENSION, "conversion"
    )
    payer_retention = _filter_horizon_day(retention.filter("payer"), horizon)
    payer_retention = payer_retention.select(
        *DIMENSION, col("retention").alias("payer_retention")
    )
    return align_on_key([payback, final_conversion, payer_retention], DIMENSION)


def _filter_horizon_day(curves: DataFrame, horizon: int) -> DataFrame:
    return curves.filter(col("lifetime") == horizon - 1).drop("lifetime")
