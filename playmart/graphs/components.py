"""Connected components and k-cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import KeyDistribution, balanced_join
from playmart.operators.relational import count_by
from playmart.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two columns. Large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) shorten every path geometrically, and never
    increase the edge count.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _large_star(edges))
        edges = replace_materialized(edges, _small_star(edges))
    return edges


def _get_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbour(edges).withColumnRenamed("node", "root")
    joined = balanced_join(edges, min_neighbours, ["root"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = balanced_join(edges, _get_min_neighbour(edges), ["node"])
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()


def bipartite_core(edges: DataFrame, left: str, right: str, k: int) -> DataFrame:
    """Return the k-core of distinct `edges`: the largest subgraph with every degree at least `k`.

    The edges are materialized once, and only the remaining nodes' degrees are updated. Each
    iteration prunes one side's nodes with degree below `k` and decrements their neighbours' degrees.
    """
    edges = materialize(edges)
    edges_by_side = {side: KeyDistribution(edges, [side]) for side in (left, right)}
    degrees = {
        side: materialize(count_by(edges, [side], "degree")) for side in edges_by_side
    }
    below_k = F.col("degree") < k
    side, other = (
        (right, left) if degrees[left].filter(below_k).isEmpty() else (left, right)
    )
    while not degrees[side].filter(below_k).isEmpty():
        decrements = count_by(
            edges_by_side[side].join(degrees[side].filter(below_k), "left_semi"),
            [other],
            "lost",
        )
        degree = (F.col("degree") - F.zeroifnull("lost")).alias("degree")
        updated_degrees = (
            degrees[other].join(decrements, other, "left").select(other, degree)
        )
        degrees[other] = replace_materialized(degrees[other], updated_degrees)
        degrees[side] = replace_materialized(
            degrees[side], degrees[side].filter(~below_k)
        )
        side, other = other, side
    left_filtered = edges_by_side[left].join(degrees[left], "left_semi")
    return edges_by_side[right].join(degrees[right], "left_semi", derived=left_filtered)
