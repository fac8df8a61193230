"""Tests for connected components, spatial clustering and Markov chains against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tallywell.operators.components import connected_components
from tallywell.operators.markov import absorption_probabilities
from tallywell.operators.proximity import MAX_COMPARISONS, with_cluster
from tallywell.session import override_conf
from tests.brute_force import find_connected_components, find_pairs_within_distance
from tests.support import assert_rows_match, create_df


def collect_components(node_labels):
    components = defaultdict(set)
    for node, label in node_labels:
        components[label].add(node)
    return sorted(map(sorted, components.values()))


@pytest.mark.parametrize("batch_rows", ["1", "10000"], ids=["in pieces", "at once"])
def test_connected_components_of_path_star_and_random_graphs(spark, batch_rows):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(3000)] + [(-1, -n) for n in range(2, 200)]
    edges += [tuple(rng.sample(range(4000, 4300), 2)) for _ in range(130)]
    ignored_edges = [
        (5000, 5000),
        (None, 1),
        *edges[:9],
        *(edge[::-1] for edge in edges[:9]),
    ]
    edges_df = create_df(
        spark, rng.sample(edges, len(edges)) + ignored_edges, "u bigint, v bigint"
    )
    with override_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        components_df = connected_components(edges_df)
    assert collect_components(components_df.collect()) == find_connected_components(
        [], edges
    )


@pytest.mark.parametrize("limit", [MAX_COMPARISONS, 40], ids=["compared", "halved"])
def test_clusters_match_all_pairs_comparison(spark, limit):
    rng = np.random.default_rng(5)
    points = [
        (0.0, 179.999),
        (0.0, -179.999),
        (89.9985, 0.0),
        (89.9985, 180.0),
        (0.0, 179.999),
    ]
    points += rng.uniform([50, 10], [50.04, 10.06], (60, 2)).tolist()
    # Dense groups about 500 metres apart, so whether they merge depends on their boundary points.
    for group_index in range(8):
        points += (
            rng.uniform(0, 0.0006, (25, 2)) + [-30 + 0.00503 * group_index, 20]
        ).tolist()
    rows = [(n, *point) for n, point in enumerate(points)]
    points_df = create_df(spark, rows, "id int, lat double, lon double")
    assignments = (
        with_cluster(points_df, "lat", "lon", 500, limit)
        .select("id", "cluster")
        .collect()
    )
    assert collect_components(assignments) == find_connected_components(
        range(len(points)), find_pairs_within_distance(points, 500)
    )


def test_absorption_with_self_loops_and_cycles(spark):
    transitions = [
        ("a", "a", 10**9),
        ("a", "b", 1),
        ("a", "goal", 99),
        ("b", "a", 1),
        ("b", None, 99),
    ]
    transitions += [("c", None, 3), ("d", "a", 2)]
    transitions_df = create_df(
        spark, transitions, "source string, target string, moves bigint"
    )
    prob_from_a = 0.99 / (1 - 0.01 * 0.01)
    expected = [
        ("a", prob_from_a),
        ("b", 0.01 * prob_from_a),
        ("c", 0.0),
        ("d", prob_from_a),
    ]
    assert_rows_match(absorption_probabilities(transitions_df, "goal"), expected)


def test_absorption_in_large_chain_matches_linear_system_solution(spark):
    rng, num_states = np.random.default_rng(5), 700
    targets = rng.integers(num_states, size=num_states).tolist()
    transitions = [(str(state), str(target), 1) for state, target in enumerate(targets)]
    transitions += [
        (str(state), "goal" if state % 3 else None, 9) for state in range(num_states)
    ]
    coefficients = np.identity(num_states)
    coefficients[range(num_states), targets] -= 0.1
    solution = np.linalg.solve(
        coefficients, 0.9 * (np.arange(num_states) % 3 > 0)
    ).tolist()
    transitions_df = create_df(
        spark, transitions, "source string, target string, moves bigint"
    )
    assert_rows_match(
        absorption_probabilities(transitions_df, "goal"),
        zip(map(str, range(num_states)), solution),
    )
