"""Survival analysis of time on market, treating open listings as right-censored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    datediff,
    desc,
    expr,
    lit,
    product,
)

from tallywell.functions.times import utc_date
from tallywell.operators.windows import running_sum


def time_on_market(listings: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days on market by room count from cleaned listings.

    Open listings are right-censored at the latest publication date of any listing.
    Excluding them would underestimate time on market.
    """
    publication_date = utc_date("first_day_exposition")
    dated_listings = listings.dropna(subset="first_day_exposition")
    age_days = datediff(
        lit(dated_listings.agg(F.max(publication_date)).first()[0]), publication_date
    )
    duration = coalesce(ceil("days_exposition"), age_days).alias("days")
    duration_counts = dated_listings.groupBy("rooms", duration).agg(
        count("*").alias("ended"), count("days_exposition").alias("closed")
    )
    at_risk = running_sum("ended", ["rooms"], desc("days")).alias("at_risk")
    risk_table = duration_counts.filter("days >= 0").select(
        "rooms", "days", at_risk, "closed"
    )
    cumulative_window = Window.partitionBy("rooms").orderBy("days")
    survival_probability = product(expr("(at_risk - closed) / at_risk")).over(
        cumulative_window
    )
    return risk_table.filter("closed > 0").withColumn(
        "share_remaining", survival_probability
    )
