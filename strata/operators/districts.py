"""Cluster nearby listings into districts using exact grid-based DBSCAN.

Following Gan and Tao ("DBSCAN revisited", 2015), cells are small enough that all points in a cell
are neighbours. Districts are then connected components of a graph of cells rather than points:

* Listings with the same coordinates are aggregated into a single weighted *position*.
* Positions in sparse cells are compared with each of their neighbours. Only a bounded number of
  such positions fit around any point, so this work is linear.
* Positions in dense cells are all core points and need no neighbour search. Connectivity between
  two dense cells is tested with bounding boxes, which are subdivided only when inconclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import AXES, to_cartesian, chord_metres
from strata.operators.components import connected_components
from strata.operators.grid import home_cell, explode_nearby_cells, squared_distance
from strata.operators.keyed import lookup_join
from strata.session import materialize

# Cells with more distinct positions than this are treated as dense.
MAX_SPARSE_CELL_POSITIONS = 48


def cluster_districts(
    points: DataFrame,
    max_metres: float = 250.0,
    min_neighbours: int = 3,
    sparse_spots: int = MAX_SPARSE_CELL_POSITIONS,
) -> DataFrame:
    """Return ``point_role``, ``district_id`` and ``district_size`` for each point.

    Points must have valid coordinates and a unique ``id``. A point with at least ``min_neighbours``
    others within ``max_metres`` is a core point. Connected core points form a district, identified
    by its lowest core id. A non-core point within range of a core point is a border point, assigned
    to the lowest such district id. All remaining points are noise, labelled ``alone``.
    """
    chord = chord_metres(max_metres)
    side = 0.999 * chord / math.sqrt(3)
    points = materialize(points.select("id", "lat", "lon"), "points")
    positions = _aggregate_by_position(points, side, max(sparse_spots, min_neighbours))
    members = _assign_districts(
        _flag_core_positions(positions, chord, min_neighbours), chord, side
    )
    sizes = members.groupBy("district_id").agg(F.sum("weight").alias("district_size"))
    role = (
        F.when(F.col("core"), "core").when(~F.col("core"), "border").otherwise("alone")
    )
    return lookup_join(
        points, lookup_join(members, sizes, ["district_id"]), ["lat", "lon"], "left"
    ).select("id", role.alias("point_role"), "district_id", "district_size")


def _aggregate_by_position(
    points: DataFrame, side: float, sparse_spots: int
) -> DataFrame:
    """Return each position with its lowest id (``spot``), point count (``weight``) and cell."""
    positions = (
        points.groupBy("lat", "lon")
        .agg(F.min("id").alias("spot"), F.count("*").alias("weight"))
        .withColumns(to_cartesian(F.col("lat"), F.col("lon")))
        .withColumn("cell", home_cell(side))
    )
    dense_cells = (
        positions.groupBy("cell").count().filter(F.col("count") > sparse_spots)
    )
    flagged = lookup_join(positions, dense_cells, ["cell"], "left").withColumn(
        "crowded", F.isnotnull("count")
    )
    return materialize(flagged.drop("count"), "spots")


def _flag_core_positions(
    positions: DataFrame, chord: float, min_neighbours: int
) -> DataFrame:
    """Add the ``core`` flag and drop non-core positions whose listings have no neighbours."""
    neighbours = _join_neighbours(
        positions.filter(~F.col("crowded")), positions, chord
    ).groupBy("a.spot")
    positions = positions.join(
        neighbours.agg((F.sum("b.weight") - 1).alias("others")), "spot", "left"
    )
    positions = positions.withColumn(
        "core", F.col("crowded") | (F.col("others") >= min_neighbours)
    )
    return materialize(positions.filter(F.col("core") | (F.col("others") > 0)), "roles")


def _assign_districts(positions: DataFrame, chord: float, side: float) -> DataFrame:
    """Assign a ``district_id`` to each core or border position."""
    core_positions = positions.filter("core")
    dense_positions = positions.filter("crowded")
    core_links = _join_neighbours(
        positions.filter(~F.col("crowded")), core_positions, chord
    ).select(
        "a.lat", "a.lon", "a.weight", "a.core", F.col("a.cell").alias("home"), "b.cell"
    )
    core_links = materialize(core_links.distinct(), "contacts")
    edges = core_links.filter("core").select("home", "cell").toDF("a", "b")
    for dense_edges in _find_dense_cell_edges(dense_positions, chord, side):
        edges = edges.union(dense_edges)

    position_columns = ["lat", "lon", "weight", "core"]
    reachable_cells = core_links.select(*position_columns, "cell").union(
        dense_positions.select(*position_columns, "cell")
    )
    members = lookup_join(
        reachable_cells, _assign_cell_districts(core_positions, edges), ["cell"]
    ).groupBy(*position_columns)
    return materialize(
        members.agg(F.min("district_id").alias("district_id")), "members"
    )


def _join_neighbours(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Join each left row ``a`` to every right row ``b`` within Euclidean distance ``radius``."""
    side = 3 * radius
    exploded = explode_nearby_cells(left, radius, side, "area")
    a = exploded.select("area", F.struct(*left.columns).alias("a"))
    b = right.select(home_cell(side).alias("area"), F.struct(*right.columns).alias("b"))
    return a.join(b, "area").filter(
        squared_distance(F.col("a"), F.col("b")) <= radius * radius
    )


def _assign_cell_districts(core_positions: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a ``district_id`` to each ``cell`` with a core point, using edges between cells."""
    components = connected_components(edges).withColumnRenamed("node", "cell")
    cells = (
        core_positions.groupBy("cell")
        .agg(F.min("spot").alias("first_id"))
        .join(components, "cell", "left")
        .withColumn("component", F.coalesce("component", "cell"))
    )
    district_ids = cells.groupBy("component").agg(
        F.min("first_id").alias("district_id")
    )
    return lookup_join(cells, district_ids, ["component"]).select("cell", "district_id")


def _grid_cell(side: float) -> Column:
    return F.array(*[F.floor(F.col(axis) / side) for axis in AXES])


def _compute_bounding_boxes(positions: DataFrame, side: float) -> DataFrame:
    """Group positions into cubes of the given side and return a bounding box and sample of each."""
    bounds = [F.min(axis).alias(f"low_{axis}") for axis in AXES]
    bounds += [F.max(axis).alias(f"high_{axis}") for axis in AXES]
    return (
        positions.groupBy(
            "cell", _grid_cell(2 * side).alias("parent"), _grid_cell(side).alias("cube")
        )
        .agg(F.min(F.struct(*AXES)).alias("sample"), *bounds)
        .select("*", "sample.*")
        .drop("sample")
    )


def _squared_box_distance(a: Column, b: Column) -> Column:
    """Return the squared minimum distance between two bounding boxes."""

    def axis_gap(axis: str) -> Column:
        low, high = f"low_{axis}", f"high_{axis}"
        return F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0.0))

    return sum(axis_gap(axis) * axis_gap(axis) for axis in AXES)


def _find_dense_cell_edges(
    positions: DataFrame, chord: float, side: float
) -> list[DataFrame]:
    """Return DataFrames of edges between dense cells that contain neighbouring positions.

    If the samples of two boxes are neighbours, their cells are connected. Box pairs that are too
    far apart are pruned, and the rest are halved along each axis. The loop terminates because the
    test is always conclusive for single-position boxes.
    """
    if positions.isEmpty():
        return []
    a, b = F.col("a"), F.col("b")
    pair_key = ["cell_a", "cell_b"]
    boxes = _compute_bounding_boxes(positions, side)
    # Each sample is within one chord of every point in its cell, so three chords cover all pairs.
    pairs = _join_neighbours(boxes, boxes, 3 * chord).filter(a["cell"] < b["cell"])
    edge_dfs = []
    while True:
        candidates = pairs.filter(_squared_box_distance(a, b) <= chord * chord)
        candidates = candidates.select(
            a, b, a["cell"].alias("cell_a"), b["cell"].alias("cell_b")
        )
        candidates = materialize(candidates, "box-pairs")
        edges = (
            candidates.filter(squared_distance(a, b) <= chord * chord)
            .select(*pair_key)
            .distinct()
        )
        edge_dfs.append(edges)
        pairs = lookup_join(candidates, edges, pair_key, "left_anti")
        if pairs.isEmpty():
            return edge_dfs
        side /= 2
        unresolved_cells = pairs.select(
            F.explode(F.array(*pair_key)).alias("cell")
        ).distinct()
        child_boxes = _compute_bounding_boxes(
            lookup_join(positions, unresolved_cells, ["cell"], "left_semi"), side
        )
        pairs = pairs.select(a["cube"].alias("parent_a"), b["cube"].alias("parent_b"))
        for endpoint in ("a", "b"):
            children = child_boxes.select("parent", F.struct("*")).toDF(
                f"parent_{endpoint}", endpoint
            )
            pairs = pairs.join(children, f"parent_{endpoint}")
