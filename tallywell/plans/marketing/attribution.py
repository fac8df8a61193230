"""Attribute each purchase to the channels of the user's preceding visits.

A touch is a distinct (user, session start, channel) tuple. Visits start on whole minutes, so
touches and purchases are pre-aggregated by user and minute. Window functions run only on those
aggregates, avoiding a purchase-to-touch join that would fan out for high-volume shared accounts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, first, last, lit

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import ratio
from tallywell.functions.times import period_number
from tallywell.operators.cleaning import filter_not_null
from tallywell.operators.joins import salted_lookup
from tallywell.operators.reshape import union_all
from tallywell.session import materialize

MODELS = ("first_touch", "last_touch", "linear")
NO_TOUCH = "(none)"

_MINUTE = timedelta(minutes=1)
_USER_MINUTE_KEY = ["user_id", "minute"]
_AMOUNTS = ("purchases", "revenue")


def channel_attribution(
    visits: DataFrame, purchases: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute attributed purchases and revenue, spend and ROI per channel for each of ``MODELS``.

    Touches at the time of a purchase are included, and ties are broken by channel name. Every
    model accounts for all purchases; those without a touch are attributed to ``NO_TOUCH``.
    """
    minute = period_number("session_start", _MINUTE).alias("minute")
    touches = (
        filter_not_null(visits, ["channel"])
        .select("user_id", minute, "channel")
        .distinct()
    )
    buyers = purchases.select("user_id").distinct()
    touches = materialize(salted_lookup(touches, buyers, ["user_id"], census=visits))
    timeline = materialize(_build_attribution_timeline(touches, purchases))

    single_touch = timeline.filter("purchases > 0").selectExpr(
        "stack(2, 'first_touch', first_touch, 'last_touch', last_touch) AS (model, channel)",
        *_AMOUNTS,
    )
    linear_shares = touches.join(
        timeline.filter("purchases_each > 0"), _USER_MINUTE_KEY
    ).selectExpr("channel", *(f"{amount}_each AS {amount}" for amount in _AMOUNTS))
    unattributed = timeline.filter("first_touch IS NULL").select(*_AMOUNTS)
    linear = union_all([linear_shares, unattributed]).withColumn("model", lit("linear"))
    spend = costs.groupBy("channel").agg(F.sum("costs").alias("spend"))
    spend = spend.withColumn("model", explode(lit(list(MODELS))))
    attributions = union_all([single_touch, linear, spend]).fillna(
        {"channel": NO_TOUCH}
    )
    totals = attributions.groupBy("model", "channel").agg(
        *sum_columns([*_AMOUNTS, "spend"])
    )
    return totals.withColumn("roi", ratio("revenue", "spend"))


def _build_attribution_timeline(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute purchase totals, first/last touch and linear credit per touch by user and minute."""
    minute = period_number("event_dt", _MINUTE).alias("minute")
    purchase_events = purchases.select(
        "user_id", minute, lit(1.0).alias("purchases"), "revenue"
    )
    user_minutes = union_all([touches, purchase_events]).groupBy(*_USER_MINUTE_KEY)
    user_minutes = user_minutes.agg(
        count("channel").alias("touches"),
        F.min("channel").alias("leading"),
        *sum_columns(_AMOUNTS),
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("minute")
    reverse_window = Window.partitionBy("user_id").orderBy(desc("minute"))
    touch_history_cols = {
        "first_touch": first("leading", ignorenulls=True).over(cumulative_window),
        "last_touch": last("leading", ignorenulls=True).over(cumulative_window),
        "touches": F.sum("touches").over(cumulative_window),
    }
    credit_cols = {
        f"{a}_each": F.sum(ratio(a, "touches")).over(reverse_window) for a in _AMOUNTS
    }
    return (
        user_minutes.withColumns(touch_history_cols)
        .withColumns(credit_cols)
        .drop("leading", "touches")
    )
