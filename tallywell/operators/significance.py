"""Two-sample hypothesis tests computed from aggregated counts and moments, one row per test."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    regr_sxx,
    sqrt,
    when,
)

from tallywell.functions import ColumnOrName, to_column
from tallywell.functions.aggregates import has_multiple_values
from tallywell.functions.distributions import normal_p_value, student_p_value
from tallywell.functions.numbers import ratio

ALPHA = 0.05
POWER = 0.8


def proportion_z(
    successes_a: str, size_a: str, successes_b: str, size_b: str
) -> Column:
    """Return the z-statistic for proportion a minus proportion b.

    Uses pooled variance and no continuity correction. The result is null if either group is empty
    or the pooled proportion is 0 or 1.
    """
    pooled_rate = ratio(col(successes_a) + col(successes_b), col(size_a) + col(size_b))
    difference = ratio(successes_a, size_a) - ratio(successes_b, size_b)
    return ratio(difference, _standard_error(pooled_rate, size_a, size_b))


def proportion_ztest(
    counts: DataFrame,
    successes_a: str,
    size_a: str,
    successes_b: str,
    size_b: str,
    alpha: float = ALPHA,
) -> DataFrame:
    """Add ``z``, the two-sided ``p_value`` and ``significant`` to each row of counts."""
    scored = counts.withColumn(
        "z", proportion_z(successes_a, size_a, successes_b, size_b)
    )
    return _with_significance(scored, normal_p_value("z"), alpha)


def group_ztest(
    users: DataFrame,
    in_a: Column,
    in_b: Column,
    converted: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the sizes, converter counts and conversion rates of two groups, and run a z-test.

    Expects one row per user. The job fails if a user is in both groups, since the test assumes
    independent samples.
    """
    aggs = [count_if(in_a & in_b).alias("overlap")]
    for group, is_member in (("a", in_a), ("b", in_b)):
        size = count_if(is_member)
        converters = count_if(is_member & converted)
        metrics = {
            "users": size,
            "converters": converters,
            "rate": ratio(converters, size),
        }
        aggs += [metric.alias(f"{name}_{group}") for name, metric in metrics.items()]
    are_disjoint = assert_true(
        col("overlap") == 0, "the two groups share users"
    ).isNull()
    summary = users.groupBy(*keys).agg(*aggs).filter(are_disjoint).drop("overlap")
    return proportion_ztest(
        summary, "converters_a", "users_a", "converters_b", "users_b"
    )


def detectable_difference(
    rate: Column, size_a: str, size_b: str, alpha: float = ALPHA
) -> Column:
    """Return the absolute minimum detectable effect of a z-test at baseline ``rate`` and 80% power."""
    normal = NormalDist()
    z_multiplier = normal.inv_cdf(1 - alpha / 2) + normal.inv_cdf(POWER)
    return z_multiplier * _standard_error(rate, size_a, size_b)


def mean_ttest(
    df: DataFrame,
    value_col: str,
    in_a: ColumnOrName,
    in_b: ColumnOrName,
    keys: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided, pooled-variance Student's t-test on the mean of a minus the mean of b.

    The statistic is null if either group is empty or both have zero variance.
    """
    a, b = (when(to_column(is_member), col(value_col)) for is_member in (in_a, in_b))
    moments = df.groupBy(*keys).agg(
        count(a).alias("n_a"),
        count(b).alias("n_b"),
        avg(a).alias("mean_a"),
        avg(b).alias("mean_b"),
        when(
            has_multiple_values(a) | has_multiple_values(b),
            regr_sxx(a, a) + regr_sxx(b, b),
        ).alias("squares"),
    )
    variance = (
        "try_divide(squares, n_a + n_b - 2) * (try_divide(1, n_a) + try_divide(1, n_b))"
    )
    scored = moments.withColumn(
        "t", expr(f"try_divide(mean_a - mean_b, sqrt({variance}))")
    )
    p_value = student_p_value("t", expr("n_a + n_b - 2"))
    return _with_significance(scored.drop("squares"), p_value, alpha)


def _standard_error(rate: Column, size_a: str, size_b: str) -> Column:
    return sqrt(rate * (1 - rate) * (ratio(lit(1), size_a) + ratio(lit(1), size_b)))


def _with_significance(scored: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    results = scored.withColumn("p_value", p_value)
    return results.withColumn(
        "significant", coalesce(col("p_value") < alpha, lit(False))
    )
