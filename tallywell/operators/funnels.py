"""Ordered funnels based on each user's first occurrence of every step."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    first,
    inline,
    lag,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tallywell.functions import quote_identifier
from tallywell.functions.numbers import percent
from tallywell.functions.times import elapsed_units
from tallywell.operators.joins import lookup_join
from tallywell.operators.quantiles import QUARTILES, quantiles
from tallywell.operators.windows import running_sum


def first_time_column(step: str) -> str:
    """Return the name of the column holding a user's first timestamp for ``step``."""
    return f"first_{step}"


def first_time_aggregates(
    event_col: str, time_col: str, steps: Iterable[str]
) -> list[Column]:
    """Return aggregates for the first timestamp of each step, as required by :func:`funnel`."""
    return [
        F.min(when(col(event_col) == step, col(time_col))).alias(
            first_time_column(step)
        )
        for step in dict.fromkeys(steps)
    ]


def funnel(
    users: DataFrame, funnels: Sequence[Sequence[str]], groups: DataFrame | None = None
) -> DataFrame:
    """Count users reaching each funnel step, also as a percentage of the first and previous steps.

    ``users`` has one row per user with the columns from :func:`first_time_aggregates`. A step must
    first occur strictly after the previous step, so B, A, B is not a conversion from A to B.
    If ``groups`` is given, funnels are computed for each of its rows, matched to ``users`` by
    column name. Every step has a row, even if no users reach it.
    """
    if groups is None:
        groups = users.sparkSession.range(1, numPartitions=1).drop("id")
    keys = [*groups.columns, "funnel"]
    steps_by_funnel = {">".join(steps): list(steps) for steps in funnels}
    funnel_names = lit(list(steps_by_funnel))

    depth_map = map_from_arrays(
        funnel_names, array(*map(_funnel_depth, steps_by_funnel.values()))
    )
    user_depths = users.select(
        *groups.columns, explode(depth_map).alias("funnel", "step")
    )
    depth_counts = user_depths.groupBy(*keys, "step").count()

    steps_map = map_from_arrays(funnel_names, lit(list(steps_by_funnel.values())))
    grid = (
        groups.select("*", explode(steps_map).alias("funnel", "steps"))
        .select(*keys, posexplode("steps").alias("step", "event_name"))
        .withColumn("step", col("step") + 1)
    )
    # A step's count includes every user whose last completed step is that step or a later one.
    users_reached = running_sum(zeroifnull("count"), keys, desc("step")).alias("users")
    counts = lookup_join(grid, depth_counts, [*keys, "step"], "left").select(
        *grid.columns, users_reached
    )
    step_window = Window.partitionBy(*keys).orderBy("step")
    return counts.withColumns(
        {
            "pct_of_first": percent("users", first("users").over(step_window)),
            "pct_of_previous": percent("users", lag("users").over(step_window)),
        }
    )


def step_times(
    users: DataFrame, steps: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute quartiles of seconds since the previous step, for each step that any user reaches."""
    transitions = [
        struct(
            lit(step_number).alias("step"),
            lit(step).alias("event_name"),
            elapsed_units(
                *(quote_identifier(first_time_column(s)) for s in (previous, step))
            ).alias("seconds"),
        )
        for step_number, (previous, step) in enumerate(
            itertools.pairwise(steps), start=2
        )
    ]
    durations = users.select(
        *by, _funnel_depth(steps).alias("depth"), inline(array(*transitions))
    )
    probabilities = {
        f"{name}_seconds": probability for name, probability in QUARTILES.items()
    }
    return quantiles(
        durations.filter("step <= depth"),
        [*by, "step", "event_name"],
        "seconds",
        probabilities,
    )


def _funnel_depth(steps: Sequence[str]) -> Column:
    """Return the number of steps a user completed in order."""
    time_cols = [quote_identifier(first_time_column(step)) for step in steps]
    conditions = [
        f"{time_cols[0]} IS NOT NULL",
        *(f"{b} > {a}" for a, b in itertools.pairwise(time_cols)),
    ]
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {n}"
        for n, condition in enumerate(conditions)
    )
    return expr(f"CASE {when_clauses} ELSE {len(steps)} END")
