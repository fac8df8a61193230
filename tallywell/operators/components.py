"""Connected components by randomized contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each pass assigns every node to a nearby leader with a low hash, then contracts each group into one
node. The graph shrinks by a constant factor per pass, so even a long chain needs only O(log n)
passes, and the total work is a small multiple of one pass.

"Nearby" means connected by edges within the same task. In a huge graph that covers little more
than a node's neighbors, but the range grows as the graph shrinks, which saves the final passes.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallywell.operators.joins import salted_lookup
from tallywell.session import materialize

# Pickle the task function by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rounds of pointer jumping. It only merges connected nodes, and saves full passes over the edges.
_DOUBLINGS = 2
# Arrow batches of edges buffered per task: a million edges at Spark's default batch size.
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge to a different node.

    ``edges`` has two numeric or string columns. A component's id is one of its nodes; callers
    that need a specific id, such as the smallest member, can aggregate by ``component``.
    """
    graph = _simplify_graph(edges.toDF("a", "b"))
    leaders_by_pass: list[DataFrame] = []
    while not leaders_by_pass or not graph.isEmpty():
        leaders = _choose_leaders(graph, seed=len(leaders_by_pass))
        leaders_by_pass.append(leaders)
        graph = _contract_graph(graph, leaders)

    # Iterate in reverse so each pass's table is joined only once, and to a smaller table.
    components = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        components = _propagate_leaders(leaders, components)
    return components.toDF("node", "component")


def _simplify_graph(graph: DataFrame) -> DataFrame:
    undirected = graph.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct())


def _choose_leaders(graph: DataFrame, seed: int) -> DataFrame:
    dtype = dict(graph.dtypes)["a"]
    hashed = graph.selectExpr(
        "array(a, b)", f"array(xxhash64({seed}, a), xxhash64({seed}, b))"
    )
    candidates = hashed.toDF("ends", "hashes").mapInArrow(
        _propose_local_leaders, f"node {dtype}, offer {dtype}"
    )
    min_hash_leader = expr(f"min_by(offer, xxhash64({seed}, offer)) AS leader")
    leaders = materialize(candidates.groupBy("node").agg(min_hash_leader))
    for _ in range(_DOUBLINGS):
        leaders = _propagate_leaders(leaders, leaders)
    return leaders


def _propose_local_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate leader: the lowest-hash node reachable via the buffered edges."""
    while buffered := list(itertools.islice(batches, _BATCHES_IN_MEMORY)):
        endpoints, hashes = (
            c.combine_chunks().flatten()
            for c in pa.Table.from_batches(buffered).columns
        )
        hash_order = np.argsort(hashes.to_numpy())
        nodes = endpoints.take(hash_order).dictionary_encode()
        node_indices = np.empty_like(hash_order)
        node_indices[hash_order] = nodes.indices.to_numpy()

        edges = node_indices.reshape(-1, 2)
        roots = np.arange(len(nodes.dictionary))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(roots, compressed := roots[roots]):
                roots = compressed
            edges = roots[edges]
        yield pa.record_batch(
            [nodes.dictionary, nodes.dictionary.take(roots)], ["node", "offer"]
        )


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace edge endpoints with their leaders, salting high-degree nodes to avoid skew."""
    edges = graph
    for endpoint in ("a", "b"):
        edges = salted_lookup(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            census=graph,
        )
    return _simplify_graph(edges.selectExpr("a_leader AS a", "b_leader AS b"))


def _propagate_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each leader with its own leader from ``next_leaders``, if it has one."""
    joined = salted_lookup(
        leaders, next_leaders.toDF("leader", "next"), ["leader"], "left"
    )
    return materialize(
        joined.select("node", coalesce("next", "leader").alias("leader"))
    )
