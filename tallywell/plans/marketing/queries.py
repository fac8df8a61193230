"""Marketing analyses, run on a folder of datasets with a 14-day horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.marketing import attribution, economics, profiles, spend
from tallywell.plans.marketing.logs import COSTS, LOGS, PURCHASES, VISITS
from tallywell.plans.marketing.study import run_payback_study
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore


def _read_visitor_data(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return profiles without acquisition cost, and their source visits and purchases."""
    inputs = Datasets(spark, folder)
    visits = VISITS.read(inputs)
    purchases = PURCHASES.read(inputs)
    return profiles.user_profiles(visits, purchases), visits, purchases


def _read_cohort_and_purchases(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the paid cohort with its acquisition costs, and all purchases."""
    users, _, purchases = _read_visitor_data(spark, folder)
    costs = COSTS.read(Datasets(spark, folder))
    # The cohort filter keeps or drops whole days and channels, so costs can be allocated after it.
    return (
        profiles.with_acquisition_cost(economics.paid_cohort(users), costs),
        purchases,
    )


def ad_payback_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full marketing study and return its payback table."""
    return run_payback_study(
        Datasets(spark, folder), ResultStore.scratch(spark, "payback")
    )


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first touch, cohort dates, payer flag and acquisition cost of every site user."""
    users, _, _ = _read_visitor_data(spark, folder)
    return profiles.with_acquisition_cost(users, COSTS.read(Datasets(spark, folder)))


def payer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payer percentage by region, device and channel."""
    users, _, _ = _read_visitor_data(spark, folder)
    return profiles.payer_share(users)


def retention_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily retention of payers and non-payers."""
    users, visits, _ = _read_visitor_data(spark, folder)
    return economics.retention_curves(economics.paid_cohort(users), visits)


def retention_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention on the 14th day by acquisition date."""
    users, visits, _ = _read_visitor_data(spark, folder)
    return economics.retention_trend(economics.paid_cohort(users), visits)


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pivoted retention table for all users, including organic and recent ones."""
    users, visits, _ = _read_visitor_data(spark, folder)
    return economics.retention_matrix(users, visits)


def conversion_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of users who have made a first purchase by each lifetime day."""
    users, _, purchases = _read_visitor_data(spark, folder)
    return economics.conversion_curves(economics.paid_cohort(users), purchases)


def cohort_purchase_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cohort user's purchases with the lifetime day of each purchase."""
    return economics.purchase_lifetimes(*_read_cohort_and_purchases(spark, folder))


def ltv_roi_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return LTV and ROI by lifetime day."""
    return economics.ltv_roi_curves(*_read_cohort_and_purchases(spark, folder))


def cohort_economics_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return 14-day LTV, CAC, ROI and conversion by acquisition date."""
    return economics.economics_trend(*_read_cohort_and_purchases(spark, folder))


def market_channel_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Payback curves of each channel in the United States and in Europe."""
    return economics.market_channel_roi(*_read_cohort_and_purchases(spark, folder))


def payback_mix_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ROI of each device, region and channel with peer ROI to isolate mix effects."""
    return economics.mix_effects(*_read_cohort_and_purchases(spark, folder))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return channel purchases, revenue and ROI by first-touch, last-touch and linear attribution."""
    return attribution.channel_attribution(
        *(log.read(Datasets(spark, folder)) for log in LOGS)
    )


def spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return total advertising spend and each channel's share of it."""
    return spend.spend_share(COSTS.typed(Datasets(spark, folder).read(COSTS.name)))


def spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly and monthly advertising spend per channel."""
    return spend.spend_trend(COSTS.read(Datasets(spark, folder)))


def cac_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean acquisition cost per user for each paid channel."""
    inputs = Datasets(spark, folder)
    return spend.cac_by_channel(
        profiles.first_touches(VISITS.read(inputs)), COSTS.read(inputs)
    )


def spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile billed spend with acquired users, per month and channel."""
    inputs = Datasets(spark, folder)
    users = profiles.first_touches(VISITS.read(inputs))
    return spend.spend_reconciliation(users, COSTS.read(inputs))
