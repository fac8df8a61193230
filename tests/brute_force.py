"""Brute-force reference implementations of computations that can't be expressed in SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> list[list]:
    """Return the sorted nodes of each connected component, using breadth-first search."""
    neighbours = defaultdict(set, {node: set() for node in nodes})
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            component += neighbours[member] & unvisited
            unvisited -= neighbours[member]
        components.append(sorted(component))
    return sorted(components)


def find_pairs_within_distance(
    points: Sequence[Sequence[float]], radius_metres: float
) -> list[list[int]]:
    """Return index pairs of all ``(lat, lon)`` points within the given haversine distance."""
    lat, lon = np.radians(points).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    haversine = np.minimum(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term, 1)
    return np.argwhere(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= radius_metres
    ).tolist()


def append_z_test_result(row: Sequence) -> tuple:
    """Append the two-sided p-value and a 5% significance flag to a row ending in a z-score."""
    if row[-1] is None:
        return (*row, None, False)
    p_value = math.erfc(abs(row[-1]) / math.sqrt(2))
    return (*row, p_value, p_value < 0.05)


def student_t_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value by numerically integrating Student's t density."""
    x = np.linspace(0, abs(t), 1_000_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    density = scale / math.sqrt(dof * math.pi) * (1 + x * x / dof) ** (-(dof + 1) / 2)
    return float(1 - (density[1:] + density[:-1]).sum() * x[1])
