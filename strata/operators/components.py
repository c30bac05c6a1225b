"""Connected components of a graph of any size, shape or diameter.

Applies randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020) until no edges remain: each node merges into the node with the lowest
hash among itself and its neighbours. Each iteration removes a constant fraction of the nodes on
average, so even a long chain takes O(log n) iterations, and a high-degree node costs only an
aggregation and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keyed import lookup_join
from strata.session import materialize, materialize_with_count, limit_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an ``a`` - ``b`` edge.

    Each component is identified by one of its nodes. The first iteration merges towards ``a``, so
    star graphs centred on ``a`` converge immediately. Each iteration is materialized in shared
    scratch space, so losing an executor recomputes at most part of one iteration.
    """
    edges, edge_count = materialize_with_count(
        edges.select("a", "b").filter("a != b"), "edges"
    )
    if not edge_count:
        return edges.toDF("node", "component")
    initial_edge_count = edge_count
    leader_mappings = []
    while edge_count:
        leaders = materialize(
            limit_partitions(_assign_leaders(edges, len(leader_mappings)), edge_count),
            "leaders",
        )
        leader_mappings.append(leaders)
        edges, edge_count = materialize_with_count(
            limit_partitions(_contract_edges(edges, leaders), edge_count), "edges"
        )

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        joined = lookup_join(leaders, leader_components, ["leader"], "left")
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return (
        materialize(limit_partitions(components, initial_edge_count), "components")
        if leader_mappings
        else components
    )


def _assign_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` it merges into in this iteration."""

    def rank_endpoint(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("leader"))

    candidate = (
        F.least(rank_endpoint("a"), rank_endpoint("b"))
        if iteration
        else rank_endpoint("a")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), candidate.alias("choice")
    )
    return candidates.groupBy("node").agg(F.min("choice")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()
