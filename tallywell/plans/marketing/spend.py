"""Advertising spend breakdowns and customer acquisition cost (CAC)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import percent, ratio
from tallywell.operators.joins import with_group_totals
from tallywell.operators.reshape import OVERALL, union_all
from tallywell.plans.marketing.profiles import (
    daily_acquisitions,
    daily_spend,
    paid_users,
)
from tallywell.session import materialize


def spend_share(costs: DataFrame) -> DataFrame:
    """Compute each channel's share of all dated spend. The total includes null-channel spend."""
    by_channel = (
        costs.dropna(subset="dt").groupBy("channel").agg(*sum_columns(["costs"]))
    )
    by_channel = materialize(by_channel.toDF("channel", "spend"))
    shares = with_group_totals(by_channel, [], {"total_spend": F.sum("spend")}).dropna(
        subset="channel"
    )
    return shares.withColumn("spend_pct", percent("spend", "total_spend"))


def spend_trend(costs: DataFrame) -> DataFrame:
    """Sum spend per channel by ISO week and by month, keyed by start date to distinguish years."""
    week_sql = "trunc(dt, 'week'), weekofyear(dt)"
    month_sql = "trunc(dt, 'month'), month(dt)"
    periods = costs.selectExpr(
        f"stack(2, 'week', {week_sql}, 'month', {month_sql}) AS (grain, period_start, period_number)",
        "channel",
        "costs AS spend",
    )
    grouped = periods.groupBy("grain", "period_start", "channel", "period_number")
    return grouped.agg(*sum_columns(["spend"]))


def cac_by_channel(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute the mean acquisition cost per paid channel and across all paid users.

    Spend on days when its channel acquired no users cannot be allocated and is excluded.
    """
    daily = daily_acquisitions(paid_users(profiles))
    daily = materialize(daily.join(daily_spend(costs), ["dt", "channel"], "left"))
    cac = ratio(zeroifnull(F.sum("costs")), F.sum("users"))
    measures = [*sum_columns(["users"]), cac.alias("cac")]
    overall_scope, overall_label = map(lit, OVERALL)
    by_channel = daily.dropna(subset="channel").groupBy(
        lit("channel").alias("scope"), "channel"
    )
    overall = daily.agg(
        overall_scope.alias("scope"), overall_label.alias("channel"), *measures
    )
    return union_all([by_channel.agg(*measures), overall])


def spend_reconciliation(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """Report spend excluded from CAC and users with no billed spend, per month and channel."""
    acquisitions = daily_acquisitions(profiles.dropna(subset="channel"))
    daily = daily_spend(costs).join(acquisitions, ["dt", "channel"], "full")
    reconciled = daily.selectExpr(
        "trunc(dt, 'month') AS month_start",
        "channel",
        "costs AS spend",
        "IF(users IS NULL, 0, costs) AS allocated_spend",
        "IF(users IS NULL, costs, 0) AS unallocated_spend",
        "users",
        "IF(costs IS NULL, users, 0) AS unbilled_users",
    )
    keys = reconciled.columns[:2]
    measures = reconciled.columns[2:]
    return reconciled.groupBy(*keys).agg(*sum_columns(measures))
