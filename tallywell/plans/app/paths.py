"""Session path analysis: the flow diagram and conversion paths to a seller's contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    element_at,
    expr,
    sort_array,
    struct,
    when,
)

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import percent, ratio, rounded_percent
from tallywell.operators.joins import lookup_join, with_group_totals
from tallywell.operators.markov import absorption_probabilities
from tallywell.operators.ranking import top_rows, with_rank
from tallywell.operators.sessions import session_steps
from tallywell.plans.app.events import CONTACTS, AppLog
from tallywell.session import materialize

SESSION = ("user_id", "session_seq")
TRANSITION = ("step", "source_event", "target_event")

# The flow diagram's depth, and the count at or below which a transition is omitted as too rare.
DIAGRAM_STEPS = 5
RARE_TRANSITIONS = 10
# Maximum number of actions in a conversion path, including the goal event.
PATH_LENGTH = 3


def path_steps(log: AppLog) -> DataFrame:
    """Return transitions between consecutive actions, excluding self-transitions.

    Steps are numbered before filtering, so A, A, B gives (2, A, B) and (3, B, null).
    """
    return (
        _steps(log)
        .filter("NOT event_name <=> next_name")
        .selectExpr(
            *SESSION,
            "int(step) AS step",
            "event_time",
            "event_name AS source_event",
            "next_name AS target_event",
        )
    )


def sessions_per_step(steps: DataFrame) -> DataFrame:
    """Count the sessions that change action or end at each step."""
    return steps.groupBy("step").agg(
        count("*").alias("sessions"),
        expr("count_if(target_event IS NULL) AS ending_sessions"),
    )


def count_initial_transitions(
    steps: DataFrame, max_step: int = DIAGRAM_STEPS
) -> DataFrame:
    """Return materialized transition counts up to ``max_step``, the input to the flow diagram."""
    by_transition = steps.filter(col("step") <= max_step).groupBy(*TRANSITION)
    return materialize(by_transition.agg(count("*").alias("transitions")))


def flow_nodes(transitions: DataFrame) -> DataFrame:
    """Build one node per step and action, with zero-based IDs ordered by step and event name."""
    nodes = transitions.groupBy("step", col("source_event").alias("event_name")).agg(
        F.sum("transitions").alias("sessions"),
        expr("sum(IF(target_event IS NULL, transitions, 0)) AS exits"),
    )
    nodes_with_ids = with_rank(nodes, [], ["step", "event_name"], "node_id", start=0)
    return nodes_with_ids.select("node_id", *nodes.columns)


def flow_edges(
    transitions: DataFrame,
    threshold: int = RARE_TRANSITIONS,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Build edges with counts above ``threshold``, with their share of a node's retained outflow.

    Pass ``nodes`` to reuse an existing result of :func:`flow_nodes`.
    """
    if nodes is None:
        nodes = flow_nodes(transitions)
    edges = transitions.filter(col("transitions") > threshold)
    for endpoint, step_expr in (("source", "step"), ("target", "step - 1")):
        join_keys = ["step", f"{endpoint}_event"]
        node_ids = nodes.selectExpr(step_expr, "event_name", "node_id").toDF(
            *join_keys, f"{endpoint}_id"
        )
        edges = lookup_join(edges, node_ids, join_keys)
    outflow = F.sum("transitions").over(Window.partitionBy("source_id"))
    outflow_pct = rounded_percent("transitions", outflow, 1).alias("outflow_pct")
    return edges.select(
        *TRANSITION, "source_id", "target_id", "transitions", outflow_pct
    )


def converting_paths(
    log: AppLog, goal: str = CONTACTS, max_length: int = PATH_LENGTH
) -> DataFrame:
    """Rank the action sequences ending at a session's first ``goal``, collapsing adjacent repeats."""
    steps = _steps(log, goal)
    collapsed_steps = steps.filter(
        (col("event_name") == goal) | expr("NOT event_name <=> next_name")
    )
    last_steps = top_rows(
        collapsed_steps, [desc("step")], max_length, "from_end", SESSION
    )
    event_names = sort_array(collect_list(struct("step", "event_name")))["event_name"]
    session_paths = last_steps.groupBy(*SESSION).agg(event_names.alias("names"))
    path_counts = (
        session_paths.filter(element_at("names", -1) == goal)
        .groupBy(array_join("names", " > ").alias("path"))
        .agg(count("*").alias("sessions"), count_distinct("user_id").alias("users"))
    )
    shares = with_group_totals(
        materialize(path_counts), [], {"arrivals": F.sum("sessions")}
    )
    shares = shares.select(
        *path_counts.columns, percent("sessions", "arrivals").alias("sessions_pct")
    )
    return with_rank(shares, [], [desc("sessions"), "path"], "path_rank")


def conversion_probability(log: AppLog, goal: str = CONTACTS) -> DataFrame:
    """Estimate the probability of reaching ``goal`` from each action before the session ends."""
    steps = _steps(log, goal)
    transitions = materialize(
        steps.filter(col("event_name") != goal)
        .groupBy(col("event_name").alias("source"), col("next_name").alias("target"))
        .agg(count("*").alias("moves"))
    )
    direct_conversions = F.sum(when(col("target") == goal, col("moves")).otherwise(0))
    action_stats = transitions.groupBy("source").agg(
        *sum_columns(["moves"]),
        ratio(direct_conversions, F.sum("moves")).alias("direct_share"),
    )
    probabilities = absorption_probabilities(transitions, goal)
    # Clamp to [direct_share, 1] to guard against rounding error in the solver.
    clamped_probability = expr("least(greatest(probability, direct_share), 1D)")
    return (
        action_stats.join(probabilities, "source")
        .withColumn("probability", clamped_probability)
        .withColumnRenamed("source", "event_name")
    )


def _steps(log: AppLog, goal: str | None = None) -> DataFrame:
    return session_steps(
        log.events, ["user_id"], "event_time", "event_name", goal, log.installs
    )
