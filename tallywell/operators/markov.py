"""Absorption probabilities of a Markov chain estimated from observed transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tallywell.operators.joins import lookup_join, with_group_totals
from tallywell.session import materialize

TRANSITIONS_PER_PASS = 8
CONVERGENCE_TOLERANCE = 1e-12


def absorption_probabilities(transition_counts: DataFrame, goal: str) -> DataFrame:
    """Return the probability of reaching ``goal`` from each state as ``(source, probability)``.

    ``transition_counts`` has one ``moves`` count per ``source`` and ``target``, and is read twice.
    A null target terminates a path. The goal must have no outgoing transitions, and every state
    must be able to reach an absorbing state, as is true of observed paths. Iteration stops once
    the unabsorbed probability mass, which bounds the error, is below ``CONVERGENCE_TOLERANCE``.
    """
    # Self-loops only delay absorption, so drop them before normalizing the counts.
    outgoing = with_group_totals(
        transition_counts.filter("NOT source <=> target"),
        ["source"],
        {"n": F.sum("moves")},
    )
    transitions = materialize(
        outgoing.selectExpr("source", "target", "moves / n AS share")
    )
    states = transitions.selectExpr(
        "source", "0D AS probability", "1D AS under_way"
    ).distinct()
    while not states.filter(col("under_way") > CONVERGENCE_TOLERANCE).isEmpty():
        for _ in range(TRANSITIONS_PER_PASS):
            states = _apply_transition(transitions, states, goal)
        states = materialize(states)
    return states.drop("under_way")


def _apply_transition(
    transitions: DataFrame, states: DataFrame, goal: str
) -> DataFrame:
    joined = lookup_join(
        transitions, states.withColumnRenamed("source", "target"), ["target"], "left"
    )
    target_probability = when(col("target") == goal, 1.0).otherwise(
        zeroifnull("probability")
    )
    return joined.groupBy("source").agg(
        F.sum(col("share") * target_probability).alias("probability"),
        F.sum(col("share") * zeroifnull("under_way")).alias("under_way"),
    )
