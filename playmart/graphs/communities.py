"""Communities of high modularity, by a parallel Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playmart.functions.aggregates import argmax
from playmart.operators.joins import KeyDistribution, balanced_join, star_join
from playmart.operators.ordered import surrogate_key
from playmart.operators.relational import distinct_rows, sum_by
from playmart.scratch import (
    materialize,
    release,
    replace_materialized,
    temporary_results,
)
from playmart.session import fits_broadcast, shuffle_partitions

# If all nodes moved at once, neighbours would swap places forever.
_MOVE_FRACTION = 0.7

# Merging the groups pays more than further sweeps once these add little to what a level gained.
_MIN_GAIN_RATIO = 0.1

_MAX_SWEEPS = 500

_LINKS_PER_ROW = 2000
_EDGES_PER_TASK = 1_000_000


def louvain(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """The `community` of each `node`, given edges (node, other, weight) in both directions.

    Nodes move to the neighbouring group that raises modularity most. The groups then become the
    nodes of a smaller graph, and so on by the same rule at every size. This ends when all moves
    that are left would together raise modularity by less than `tolerance`.
    """
    names, edges = _index_nodes(edges)
    graph = edges
    all_weight = edges.agg(F.sum("weight")).first()[0] or 1
    members = _init_singleton_communities(edges, names)
    while True:
        alone = _init_singleton_communities(graph, names)
        labels, gain = _move_nodes(graph, alone, all_weight, tolerance, _MIN_GAIN_RATIO)
        if not gain:
            break
        members = replace_materialized(members, _relabel(members, "community", labels))
        halfway = materialize(
            sum_by(_relabel(graph, "other", labels), ["node", "other"], "weight")
        )
        if graph is not edges:
            release(graph)
        graph = materialize(
            sum_by(_relabel(halfway, "node", labels), ["node", "other"], "weight")
        )
        release(halfway, labels)
    # Nodes that joined a group early may fit better elsewhere now that the groups have grown.
    members, _ = _move_nodes(edges, members, all_weight, tolerance, 0)
    named = balanced_join(members, names.toDF("community", "label"), ["community"])
    result = replace_materialized(
        members, named.select("name", "label").toDF("node", "community")
    )
    release(names, edges, graph, labels)
    return result


def _index_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A `node` number for each `name`, in the names' order, and the edges between the numbers."""
    edges = materialize(
        edges.withColumnsRenamed({"node": "name", "other": "other_name"})
    )
    with temporary_results(edges.sparkSession) as keep:
        names = keep(
            materialize(surrogate_key(distinct_rows(edges, ["name"]), "node", ["name"]))
        )
    ends = [
        (names, ["name"], "left"),
        (names.toDF("other", "other_name"), ["other_name"], "left"),
    ]
    return names, replace_materialized(
        edges, star_join(edges, ends).select("node", "other", "weight")
    )


def _init_singleton_communities(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Every node as its own community. A hub's links are handled in several `parts`."""
    nodes = edges.groupBy("node").agg(
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / _LINKS_PER_ROW).alias("parts"),
    )
    return materialize(nodes.join(names, "node").withColumn("community", F.col("node")))


def _build_adjacency_lists(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The `links` that lead to each `other`, in lists, which cost less to move than single rows."""
    ends = [
        (labels.select("node", "strength", "parts"), ["node"], "left"),
        (labels.select("node", "parts").toDF("other", "lists"), ["other"], "left"),
    ]
    links = F.sort_array(
        F.collect_list(F.struct("parts", "weight", "strength", "node"))
    )
    lists = star_join(edges.filter("node != other"), ends).groupBy(
        "other", F.pmod(F.xxhash64("node"), "lists").alias("list")
    )
    return materialize(lists.agg(links.alias("links")).drop("list"))


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node in `column` by its community."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("community").alias("_label")
    )
    return (
        balanced_join(rows, lookup, [column])
        .withColumn(column, F.col("_label"))
        .drop("_label")
    )


def _move_nodes(
    edges: DataFrame,
    labels: DataFrame,
    all_weight: float,
    tolerance: float,
    worthwhile: float,
) -> tuple[DataFrame, float]:
    """Improve each `community` in `labels` in sweeps; also returns the modularity gained.

    A sweep in which too many nodes moved at once to gain anything is taken back and tried with
    fewer. The node with the best move always takes part, and alone it is sure to gain.
    """
    links = KeyDistribution(_build_adjacency_lists(edges, labels), ["other"])
    tasks = max(
        shuffle_partitions(edges.sparkSession), edges.count() // _EDGES_PER_TASK
    )
    state, standing = _evaluate_moves(links, labels, all_weight, tasks)
    at_start, share = standing.quality, _MOVE_FRACTION
    for sweep in range(_MAX_SWEEPS):
        if standing.potential < tolerance:
            break
        its_turn = F.xxhash64(F.lit(sweep), "name") / 2.0**64 + 0.5 < share
        moves = its_turn | (F.col("node") == standing.keenest)
        community = (
            F.when(moves, F.col("best"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        moved = materialize(
            state.select("node", "name", "strength", "parts", community)
        )
        tried, outcome = _evaluate_moves(links, moved, all_weight, tasks)
        gain = outcome.quality - standing.quality
        if gain <= 0:
            release(tried)
            share /= 2
            continue
        release(state)
        state = tried
        standing = outcome
        share = min(_MOVE_FRACTION, share * 1.5)
        if gain < worthwhile * (standing.quality - at_start):
            break
    else:
        raise RuntimeError(f"communities did not settle in {_MAX_SWEEPS} sweeps")
    release(links.rows)
    return state, standing.quality - at_start


def _evaluate_moves(
    links: KeyDistribution, labels: DataFrame, all_weight: float, tasks: int
) -> tuple[DataFrame, Row]:
    """Replace `labels` by a copy with each node's `best` community, and sum them up.

    The best community is the one that a node is tied to most beyond chance. `quality` is the
    present modularity up to a constant, `potential` what all best moves would add one at a time,
    and `keenest` the node that would add most.
    """
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    sized = replace_materialized(labels, balanced_join(labels, volumes, ["community"]))
    homes = sized.select(F.col("node").alias("other"), "community", "volume")
    # Lists are far larger in memory than in their files, and must not be broadcast instead.
    neighbours = links.join(homes if fits_broadcast(homes) else homes.hint("merge"))
    offers = neighbours.select(
        "community", "volume", F.inline("links"), F.lit(True).alias("away")
    )
    staying = sized.withColumns({"weight": F.lit(0), "away": F.lit(False)}).drop("name")
    # One shuffle serves both to add up a node's ties and to choose among them.
    ties = (
        offers.unionByName(staying)
        .withColumn("part", F.pmod(F.xxhash64("community"), "parts"))
        .repartition(tasks, "node", "part")
        .groupBy("node", "part", "strength", "community", "volume")
        .agg(F.sum("weight").alias("weight"), F.every("away").alias("is_move"))
    )

    others_volume = F.col("volume") - F.when(F.col("is_move"), 0).otherwise(
        F.col("strength")
    )
    pull = (
        F.col("weight") - F.col("strength") / all_weight * others_volume
    ) / all_weight
    choices = (
        ties.withColumn("pull", pull)
        .groupBy("node", "part")
        .agg(
            argmax("pull", "is_move", "community").alias("choice"),
            F.max("pull").alias("best_pull"),
            F.max(F.when(~F.col("is_move"), F.col("pull"))).alias("own_pull"),
        )
        .groupBy("node")
        .agg(
            F.min("choice").community.alias("best"),
            F.max("best_pull").alias("best_pull"),
            F.max("own_pull").alias("own_pull"),
        )
    )
    state = replace_materialized(sized, sized.drop("volume").join(choices, "node"))
    standing = state.withColumn(
        "gain", 2 * (F.col("best_pull") - F.col("own_pull"))
    ).agg(
        F.zeroifnull(F.sum("own_pull")).alias("quality"),
        F.zeroifnull(F.sum("gain")).alias("potential"),
        argmax("gain", "node").node.alias("keenest"),
    )
    return state, standing.first()
