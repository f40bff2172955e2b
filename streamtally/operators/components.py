"""Connected components by alternating large-star and small-star steps.

Each step replaces a node's edges by edges to its smallest neighbour, so a chain
of any length contracts in a number of rounds that grows with the logarithm of
its length, and the number of edges never grows. Rounds end when the edges no
longer change; each round's edges are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import saved


def star_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component_id)`` for every node of ``edges``; component_id is the smallest
    id of the node's connected component. Edges from a node to itself say nothing."""
    current = saved(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "edges")
    state = _fingerprint(current)
    while True:
        current = saved(_small_star(_large_star(current)), "edges")
        before, state = state, _fingerprint(current)
        if state == before:
            break
    roots = current.select(F.col("lo").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return current.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    smallest = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("lo"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("hi"), "lo").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(smallest, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(smallest.select("hi", F.col("least").alias("lo"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    h = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(h)).first())


def group_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                     group: str = "group") -> DataFrame:
    """``(node, component_id, size)``: nodes that share a group are connected.

    Each group adds an edge from every member to its smallest member, not one for
    every pair. Isolated nodes are their own component.
    """
    members = memberships.select(node, group).distinct()
    centre = members.groupBy(group).agg(F.min(node).alias("_centre"))
    edges = members.join(centre, group).select(F.col(node).alias("a"), F.col("_centre").alias("b"))
    labels = star_components(edges)
    placed = (nodes.select(node).distinct().join(labels, F.col(node) == F.col("id"), "left")
              .select(node, F.coalesce("component_id", node).alias("component_id")))
    sizes = placed.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, "component_id").select(node, "component_id", "size")
