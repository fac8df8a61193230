"""Tail probabilities, computed in the JVM by the Commons Math library that Spark ships with."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reflect, when

from tallywell.functions import ColumnOrName, to_column

# Smaller p-values are reported as 0: they add no information and are numerically unstable.
SMALLEST_P_VALUE = 1e-12


def _tail_probability(
    statistic: Column, class_name: str, method: str, *args: Column
) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    p_value = reflect(java_class, lit(method), *args).cast("double")
    return (
        when(statistic.isNull(), None)
        .when(p_value < SMALLEST_P_VALUE, 0.0)
        .otherwise(p_value)
    )


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    z = to_column(z)
    return _tail_probability(z, "Erf", "erfc", F.abs(z) / math.sqrt(2))


def student_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value under Student's t with ``dof`` degrees of freedom."""
    t = to_column(t)
    dof = to_column(dof).cast("double")
    return _tail_probability(
        t, "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, lit(0.5)
    )
