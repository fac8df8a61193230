"""Retention, conversion, LTV and ROI by lifetime day, and their trends by acquisition date.

A cohort has one row per ``user_id``, with acquisition timestamp ``first_ts`` and date ``dt``.
Lifetime is the number of complete 24-hour periods since ``first_ts``. Every curve takes:

* ``by``: columns to group all users by, with null treated as its own group;
* ``dimensions``: columns to segment by one at a time, alongside an overall group, keyed by
  ``dimension`` and ``dimension_value``. Users with a null value are excluded from that breakdown.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    greatest,
    lit,
)

from tallywell.functions import ColumnOrName
from tallywell.functions.numbers import ratio
from tallywell.functions.times import DAY, elapsed_units, period_number
from tallywell.operators.joins import lookup_join, salted_lookup, with_scalar_columns
from tallywell.operators.reshape import DIMENSION, explode_dimensions
from tallywell.operators.windows import running_sum

HORIZON_DAYS = 14


def lifetime(time: ColumnOrName) -> Column:
    """Return the lifetime day of a cohort member's event; negative before acquisition."""
    return elapsed_units("first_ts", time, DAY).cast("int")


def filter_mature_users(
    profiles: DataFrame,
    observation_date: date | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Keep users who had reached the last day of the horizon by ``observation_date``.

    That date defaults to the latest acquisition date. A horizon of 1 also keeps recent cohorts.
    """
    as_of_date = observation_date or profiles.agg(F.max("dt")).first()[0]
    return profiles.filter(col("dt") <= date_sub(lit(as_of_date), horizon - 1))


def retention(
    cohort: DataFrame,
    activity: DataFrame,
    time: str,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute day-N retention: the fraction of each group active on each lifetime day."""
    # A calendar day overlaps at most two lifetime days, identified by its first and last events.
    # Keeping only those limits the join input to two rows per user per day, at any event volume.
    daily_bounds = (
        activity.groupBy("user_id", period_number(time, DAY))
        .agg(array_distinct(array(F.min(time), F.max(time))).alias("ends"))
        .select("user_id", explode("ends").alias("_seen"))
    )
    active_days = (
        cohort.join(daily_bounds, "user_id")
        .select(
            "user_id",
            *dict.fromkeys([*by, *dimensions]),
            lifetime("_seen").alias("lifetime"),
        )
        .filter(col("lifetime").between(0, horizon - 1))
        .distinct()
    )
    curve = _aggregate_by_lifetime(
        cohort, active_days.withColumn("amount", lit(1)), by, dimensions, horizon
    )
    return curve.withColumnRenamed("amount", "active_users").withColumn(
        "retention", ratio("active_users", "cohort_size")
    )


def conversion(
    cohort: DataFrame,
    purchases: DataFrame,
    time: str,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute the fraction of each group that has made a first purchase by each lifetime day."""
    first_purchases = purchases.groupBy("user_id").agg(
        F.min(time).alias("_paid"), lit(1).alias("amount")
    )
    curve = _accumulate_amounts(
        cohort,
        lookup_join(first_purchases, cohort, ["user_id"]),
        by,
        dimensions,
        horizon,
    )
    return curve.withColumnRenamed("amount", "converted_users").withColumn(
        "conversion", ratio("converted_users", "cohort_size")
    )


def payback(
    cohort: DataFrame,
    purchases: DataFrame,
    time: str,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute each group's ``ltv`` by lifetime day, its ``cac``, and their ratio ``roi``.

    ``ltv`` is cumulative ``revenue`` per user, including non-payers, and ``cac`` is the mean
    ``acquisition_cost``. ``roi`` breaks even at 1 and is null for a group with zero cost.
    """
    revenue = purchases.groupBy("user_id", col(time).alias("_paid")).agg(
        F.sum("revenue").alias("amount")
    )
    revenue = salted_lookup(revenue, cohort, ["user_id"], census=purchases)
    cac = avg("acquisition_cost").alias("cac")
    ltv = ratio("amount", "cohort_size")
    return _accumulate_amounts(cohort, revenue, by, dimensions, horizon, cac).select(
        *_group_keys(by, dimensions),
        "lifetime",
        "cohort_size",
        ltv.alias("ltv"),
        "cac",
        ratio(ltv, "cac").alias("roi"),
    )


def fill_missing_dates(
    history: DataFrame, panel_keys: Sequence[str], series_keys: Sequence[str]
) -> DataFrame:
    """Add missing rows so that every series in a panel covers each ``dt`` present in that panel.

    Added rows have a ``cohort_size`` of 0 and null measures, so smoothing accounts for the gap.
    """
    keys = [*panel_keys, *series_keys]
    series = history.select(*keys).distinct()
    calendar = history.groupBy(*panel_keys).agg(collect_set("dt").alias("dates"))
    series = (
        lookup_join(series, calendar, panel_keys)
        if panel_keys
        else with_scalar_columns(series, calendar)
    )
    grid = series.select(*keys, explode("dates").alias("dt"))
    return lookup_join(grid, history, [*keys, "dt"], "left").fillna({"cohort_size": 0})


def _group_keys(by: Sequence[str], dimensions: Sequence[str]) -> list[str]:
    return [*(DIMENSION if dimensions else ()), *by]


def _accumulate_amounts(
    cohort: DataFrame,
    amounts: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str],
    horizon: int,
    *group_measures: Column,
) -> DataFrame:
    """Compute each group's cumulative ``amount``; payments before acquisition count as day 0."""
    facts = (
        amounts.dropna(subset="_paid")
        .withColumn("lifetime", greatest(lifetime("_paid"), lit(0)))
        .filter(col("lifetime") < horizon)
    )
    curve = _aggregate_by_lifetime(
        cohort, facts, by, dimensions, horizon, *group_measures
    )
    return curve.withColumn(
        "amount", running_sum("amount", _group_keys(by, dimensions), "lifetime")
    )


def _aggregate_by_lifetime(
    cohort: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str],
    horizon: int,
    *group_measures: Column,
) -> DataFrame:
    """Return one row per group and lifetime day, with the group size and that day's ``amount``."""
    keys = _group_keys(by, dimensions)
    if dimensions:
        cohort, facts = (
            explode_dimensions(df, dimensions, overall=True) for df in (cohort, facts)
        )
    groups = cohort.groupBy(*keys).agg(count("*").alias("cohort_size"), *group_measures)
    grid = groups.selectExpr(
        *keys,
        f"explode(sequence(0, {horizon - 1})) AS lifetime",
        *groups.columns[len(keys) :],
    )
    amounts = facts.groupBy(*keys, "lifetime").agg(F.sum("amount").alias("amount"))
    return lookup_join(grid, amounts, [*keys, "lifetime"], "left").fillna({"amount": 0})
