"""Weighted PageRank."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.operators.joins import KeyDistribution, balanced_join
from playmart.scratch import materialize, release, replace_materialized
from playmart.session import fits_broadcast

# Iterations per convergence check. They run as one query, so the edges are shuffled only once.
_STEPS_PER_CHECK = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given edges (source, target, weight).

    The random walk follows an edge with probability `damping` and otherwise teleports to a random
    node. It always teleports from a dangling node. Scores sum to 1, and each one, however small,
    is within the relative `tolerance` of its converged value.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_prob = damping * F.col("weight") / F.col("outgoing")
    normalized_edges = balanced_join(edges, out_weights, ["source"]).select(
        "source", "target", edge_prob
    )
    # Zero-weight self-loops keep nodes with no incoming edges in each iteration's result.
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("share")
    )
    transitions = KeyDistribution(
        materialize(self_loops.union(normalized_edges)), ["node"]
    )
    teleport_prob = F.when(F.isnull("outgoing"), 1.0).otherwise(1 - damping)
    state = materialize(
        nodes.join(
            out_weights.withColumnRenamed("source", "node"), "node", "left"
        ).select(
            "node",
            teleport_prob.alias("jump_chance"),
            F.lit(1.0).alias("score"),
            F.lit(1.0).alias("change"),
        )
    )

    while True:
        num_nodes, total_mass, teleport_mass, max_change = state.agg(
            F.count("*"),
            F.sum("score"),
            total(F.col("score") * F.col("jump_chance")),
            F.max("change"),
        ).first()
        if num_nodes == 0 or max_change <= _convergence_threshold(
            num_nodes, damping, tolerance
        ):
            release(transitions.rows)
            return state.select(
                "node", (F.col("score") / (total_mass or 1)).alias("score")
            )
        state = replace_materialized(
            state, _run_power_iterations(state, transitions, teleport_mass / num_nodes)
        )


def _run_power_iterations(
    state: DataFrame, transitions: KeyDistribution, teleport_score: float
) -> DataFrame:
    """Run a batch of power iterations and record each score's relative `change`.

    The per-node `teleport_score` only scales the converged scores, so it is fixed within a batch.
    """
    new_score = (teleport_score + F.sum(F.col("score") * F.col("share"))).alias("score")
    scores = state.select("node", "score")
    # Spark knows the size of the initial scores but cannot infer that later ones are the same size.
    can_broadcast = fits_broadcast(scores)
    for _ in range(_STEPS_PER_CHECK):
        contribs = (
            transitions.rows.join(F.broadcast(scores), "node")
            if can_broadcast
            else transitions.join(scores)
        )
        scores = contribs.groupBy(F.col("target").alias("node")).agg(new_score)
    change = F.abs(F.col("score") / F.col("previous") - 1)
    return (
        state.withColumnRenamed("score", "previous")
        .join(scores, "node")
        .select("node", "jump_chance", "score", change.alias("change"))
    )


def _convergence_threshold(num_nodes: int, damping: float, tolerance: float) -> float:
    """Return the relative change per check below which every score is within `tolerance`.

    A change can recur once per check over the effective random walk length,
    and normalizing the scores to sum to 1 can double the error.
    """
    walk_length = math.log(num_nodes / (1 - damping), 1 / damping) + 1 / (1 - damping)
    return tolerance / 2 / (walk_length / _STEPS_PER_CHECK + 1)
