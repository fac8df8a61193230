"""One profile per site user: first touch, payer flag and share of advertising spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, trunc

from tallywell.functions.aggregates import earliest_non_null, sum_columns
from tallywell.functions.numbers import percent
from tallywell.functions.times import utc_date
from tallywell.operators.joins import mark_exists, stored_lookup_join
from tallywell.operators.ranking import with_rank
from tallywell.operators.reshape import DIMENSION, explode_dimensions
from tallywell.session import materialize

TRAITS = ("channel", "device", "region")
ORGANIC = "organic"
PROFILE_COLUMNS = ("user_id", "first_ts", "dt", "cohort_month", *TRAITS, "payer")


def first_touches(visits: DataFrame) -> DataFrame:
    """Return each user's first visit time, cohort dates, and earliest non-null trait values.

    ``<trait>_ts`` records when each value was seen, so that later deliveries can be merged in.
    """
    users = visits.groupBy("user_id").agg(
        F.min("session_start").alias("first_ts"),
        *(earliest_non_null(trait, "session_start").alias(trait) for trait in TRAITS),
    )
    return unpack_touches(users)


def unpack_touches(users: DataFrame) -> DataFrame:
    """Flatten each trait's ``(time, value)`` struct and add the cohort date and month."""
    return users.withColumns(
        {
            "dt": utc_date("first_ts"),
            "cohort_month": trunc(utc_date("first_ts"), "month"),
            **{trait: col(f"{trait}.value") for trait in TRAITS},
            **{f"{trait}_ts": col(f"{trait}.time") for trait in TRAITS},
        }
    )


def user_profiles(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build and materialize profiles of all visitors. A payer has a purchase at any time."""
    profiles = mark_exists(first_touches(visits), purchases, ["user_id"], "payer")
    return materialize(profiles.select(*PROFILE_COLUMNS))


def daily_spend(costs: DataFrame) -> DataFrame:
    """Sum billed costs per day and channel."""
    return costs.groupBy("dt", "channel").agg(*sum_columns(["costs"]))


def daily_acquisitions(profiles: DataFrame) -> DataFrame:
    """Count new ``users`` per day and channel."""
    return profiles.groupBy("dt", "channel").agg(count("*").alias("users"))


def with_acquisition_cost(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """Allocate each channel's daily spend evenly to the users it acquired; 0 without spend."""
    join_keys = ["dt", "channel"]
    daily_cac = daily_acquisitions(profiles).join(daily_spend(costs), join_keys)
    # Materialize the lookup so that its size is known before the profiles are shuffled for the join.
    daily_cac = materialize(
        daily_cac.selectExpr(*join_keys, "costs / users AS acquisition_cost")
    )
    return stored_lookup_join(profiles, daily_cac, join_keys, "left").fillna(
        {"acquisition_cost": 0.0}
    )


def paid_users(profiles: DataFrame) -> DataFrame:
    """Filter out organic users, keeping those with a null channel."""
    return profiles.filter(~col("channel").eqNullSafe(ORGANIC))


def payer_share(profiles: DataFrame, dimensions: Sequence[str] = TRAITS) -> DataFrame:
    """Count users and payers per value of each dimension, ranked by payer percentage."""
    grouped = explode_dimensions(profiles, dimensions).groupBy(*DIMENSION)
    shares = grouped.agg(count("*").alias("users"), count_if("payer").alias("payers"))
    shares = shares.withColumn("payer_pct", percent("payers", "users"))
    return with_rank(
        shares, ["dimension"], [desc("payer_pct"), "dimension_value"], "share_rank"
    )
