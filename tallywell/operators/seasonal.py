"""Anomaly detection for drops in metrics with daily seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, expr, stddev_samp, when

from tallywell.functions.numbers import TOLERANCE, percent
from tallywell.functions.times import DAY, period_number, second_of_day
from tallywell.operators.reshape import to_long

BASELINE_DAYS = 13
SIGMAS = 3.0


def score_drops(
    history: DataFrame,
    time_col: str,
    metrics: Sequence[str],
    keys: Sequence[str] = (),
    sigmas: float = SIGMAS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Score each value against the same time of day on preceding days, with one row per metric.

    A value triggers an alert when it is more than ``sigmas`` sample standard deviations below the
    baseline mean. This requires at least two baseline values. Increases never trigger an alert.
    """
    baseline_window = (
        Window.partitionBy(*keys, "metric", second_of_day(time_col))
        .orderBy(period_number(time_col, DAY))
        .rangeBetween(-baseline_days, -1)
    )
    mean = avg("value").over(baseline_window)
    scored = to_long(history, [*keys, time_col], metrics, "metric").withColumns(
        {
            "baseline_points": count("value").over(baseline_window),
            "baseline_mean": mean,
            "lower_bound": mean - sigmas * stddev_samp("value").over(baseline_window),
        }
    )
    is_alert = expr(f"(value < lower_bound - {TOLERANCE}) IS TRUE")
    deviation = percent(expr("value - baseline_mean"), "baseline_mean")
    return scored.withColumns(
        {"deviation_pct": when(is_alert, deviation), "is_alert": is_alert}
    )
