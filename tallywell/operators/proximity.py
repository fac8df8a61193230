"""Single-linkage clustering of geographic points with a distance threshold.

Points are indexed in a 3D grid, which avoids discontinuities at the antimeridian and the poles.
Cells are small enough that all points in a cell are within the threshold, so only links between
nearby cells need checking. One sample pair confirms most links, and bounding boxes prune most
other candidates. Unresolved cells are subdivided until they are resolved or contain few enough
points for pairwise comparison.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, cos, count, expr, radians, rint, sin, struct

from tallywell.operators.components import connected_components
from tallywell.operators.joins import lookup_join, salted_lookup
from tallywell.operators.reshape import union_all
from tallywell.session import materialize

EARTH_RADIUS = 6_371_000.0

# Maximum number of distance calculations allowed when comparing two cells point by point.
MAX_COMPARISONS = 1024

# Coordinates are rounded to units of 0.1 micrometres, so subdivision always ends at single points.
_SCALED_EARTH_RADIUS = EARTH_RADIUS * 1e7
_AXES = ("x", "y", "z")
# Use only half of the offsets within two cells, so each pair of cells is visited once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def with_cluster(
    df: DataFrame,
    lat: str,
    lon: str,
    max_metres: float,
    comparison_limit: int = MAX_COMPARISONS,
) -> DataFrame:
    """Add a ``cluster`` key shared by rows connected through links of at most ``max_metres``.

    Every row must have coordinates.
    """
    max_chord = 2 * _SCALED_EARTH_RADIUS * math.sin(max_metres / (2 * EARTH_RADIUS))
    cell_size = max_chord / math.sqrt(3)

    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    point = struct(
        *(
            rint(coord * _SCALED_EARTH_RADIUS).alias(axis)
            for coord, axis in zip(unit_vector, _AXES)
        )
    )
    node = expr(_grid_cell_sql(cell_size)).cast("string")
    indexed = materialize(df.withColumn("point", point).withColumn("node", node))

    points = materialize(indexed.select("node", "point").distinct())
    components = connected_components(
        _find_cell_links(points, max_chord, cell_size, comparison_limit)
    )
    clustered = salted_lookup(indexed, components, ["node"], "left")
    return clustered.select(*df.columns, coalesce("component", "node").alias("cluster"))


def _find_cell_links(
    points: DataFrame, max_chord: float, cell_size: float, comparison_limit: int
) -> DataFrame:
    """Return pairs of top-level cells whose closest points are at most ``max_chord`` apart."""
    node_exprs = ["a.node AS node_a", "b.node AS node_b"]
    samples_in_range = _within_distance_sql(max_chord, "a.sample.{0} - b.sample.{0}")
    boxes_in_range = _within_distance_sql(
        max_chord, "greatest(a.low.{0} - b.high.{0}, b.low.{0} - a.high.{0}, 0)"
    )
    is_sparse = f"double(a.points) * b.points <= {comparison_limit}"

    links = []
    pairs = _find_neighbouring_boxes(
        _compute_bounding_boxes(points, cell_size), cell_size
    )
    while True:
        pairs = materialize(pairs.filter(boxes_in_range))
        confirmed = pairs.filter(samples_in_range).selectExpr(*node_exprs).distinct()
        unresolved = lookup_join(
            pairs.selectExpr("*", *node_exprs),
            confirmed,
            confirmed.columns,
            "left_anti",
        )
        links += [
            confirmed,
            _link_close_points(
                unresolved.filter(is_sparse), points, max_chord, cell_size
            ),
        ]
        dense_pairs = unresolved.filter(f"NOT ({is_sparse})")
        if dense_pairs.isEmpty():
            return union_all(links)
        unresolved_nodes = dense_pairs.selectExpr(
            "explode(array(node_a, node_b)) AS node"
        ).distinct()
        points = materialize(
            salted_lookup(points, unresolved_nodes, ["node"], "left_semi")
        )
        cell_size /= 2
        pairs = _subdivide_box_pairs(
            dense_pairs, _compute_bounding_boxes(points, cell_size)
        )


def _compute_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return the top-level cell, point count, sample point and bounds of each non-empty cell."""
    cells = points.groupBy("node", expr(_grid_cell_sql(cell_size)).alias("cell")).agg(
        count("*").alias("points"),
        F.min("point").alias("sample"),
        expr(_axis_struct_sql("min(point.{0})")).alias("low"),
        expr(_axis_struct_sql("max(point.{0})")).alias("high"),
    )
    return materialize(cells.select("cell", struct(*cells.columns).alias("box")))


def _find_neighbouring_boxes(boxes: DataFrame, cell_size: float) -> DataFrame:
    """Return pairs of boxes ``a`` and ``b`` that are at most two cells apart on every axis."""
    offsets_sql = ", ".join(
        f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in _NEIGHBOUR_OFFSETS
    )
    candidates = boxes.selectExpr(
        "cell AS own", f"explode(array({offsets_sql})) AS step"
    ).selectExpr("own", f"{_axis_struct_sql('own.{0} + step.{0}')} AS other")
    # Two thirds of the candidates do not intersect the Earth's surface; prune them before the join.
    on_surface = f"abs(sqrt({_sum_of_squares_sql('other.{0} + 0.5D')}) - {_SCALED_EARTH_RADIUS / cell_size!r}D) < 0.87"
    neighbours = _join_cell_contents(candidates.filter(on_surface), "other", boxes, "b")
    return _join_cell_contents(neighbours, "own", boxes, "a")


def _subdivide_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace each pair of boxes with all pairs of their non-empty octants."""
    by_parent = child_boxes.selectExpr(
        _axis_struct_sql("shiftright(cell.{0}, 1)"), "box"
    )
    parents = pairs.selectExpr("a.cell AS own", "b.cell AS other")
    return _join_cell_contents(
        _join_cell_contents(parents, "own", by_parent, "a"), "other", by_parent, "b"
    )


def _link_close_points(
    pairs: DataFrame, points: DataFrame, max_chord: float, cell_size: float
) -> DataFrame:
    """Find links between sparse boxes by comparing their points pairwise."""
    cell_points = points.selectExpr(_grid_cell_sql(cell_size), "point")
    cells = pairs.selectExpr("node_a", "node_b", "a.cell AS own", "b.cell AS other")
    point_pairs = _join_cell_contents(
        _join_cell_contents(cells, "own", cell_points, "p"), "other", cell_points, "q"
    )
    return point_pairs.filter(_within_distance_sql(max_chord, "p.{0} - q.{0}")).select(
        "node_a", "node_b"
    )


def _join_cell_contents(
    df: DataFrame, cell_col: str, contents: DataFrame, output_col: str
) -> DataFrame:
    """Join to a ``(cell, value)`` table, replacing ``cell_col`` with the matching values."""
    # Three numeric join keys sort several times faster than one struct key.
    flattened = contents.toDF(cell_col, output_col).select(f"{cell_col}.*", output_col)
    return (
        df.select("*", f"{cell_col}.*")
        .join(flattened, list(_AXES))
        .drop(cell_col, *_AXES)
    )


def _axis_struct_sql(template: str) -> str:
    return (
        "struct("
        + ", ".join(f"{template.format(axis)} AS {axis}" for axis in _AXES)
        + ")"
    )


def _grid_cell_sql(cell_size: float) -> str:
    return _axis_struct_sql(f"floor(point.{{0}} / {cell_size!r}D)")


def _sum_of_squares_sql(template: str) -> str:
    return " + ".join(f"pow({template.format(axis)}, 2)" for axis in _AXES)


def _within_distance_sql(max_chord: float, difference_template: str) -> str:
    return f"{_sum_of_squares_sql(difference_template)} <= {max_chord * max_chord!r}D"
