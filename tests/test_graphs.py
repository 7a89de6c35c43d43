import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from playmart.graphs import communities
from playmart.graphs.communities import louvain
from playmart.graphs.components import bipartite_core, connected_components
from playmart.graphs.pagerank import pagerank
from tests.support import (
    assert_rows_equal,
    count_materialized_results,
    measure_shuffle_bytes,
)


def exact_pagerank(nodes, edges):
    node_index = {node: position for position, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[node_index[target], node_index[source]] += weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


@pytest.mark.usefixtures("as_at_scale")
def test_connected_components_handles_long_random_paths_and_large_stars(spark):
    path_nodes = random.Random(1).sample(range(300), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1500)]
    edges_df = spark.createDataFrame(
        [*pairwise(path_nodes), *star_edges, *star_edges, (9000, 9000)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 1500), 2000]]
    initial_count = count_materialized_results(spark)
    assert_rows_equal(connected_components(edges_df), expected)
    assert count_materialized_results(spark) == initial_count + 1


def test_bipartite_core_prunes_until_convergence(spark):
    core_edges = [(left, right) for left in (0, 1) for right in (0, 1)]
    tail_edges = [edge for i in range(1, 5) for edge in ((i + 1, i), (i + 1, i + 1))]
    edges_df = spark.createDataFrame(core_edges + tail_edges, "left int, right int")
    initial_count = count_materialized_results(spark)
    assert_rows_equal(bipartite_core(edges_df, "left", "right", 2), core_edges)
    assert count_materialized_results(spark) == initial_count + 3
    assert_rows_equal(bipartite_core(edges_df, "left", "right", 3), [])


@pytest.mark.usefixtures("as_at_scale")
def test_pagerank_converges_with_hub_rank_sink_and_dangling_nodes(spark):
    edges = [(leaf, 0, 1) for leaf in range(10, 200)] + [
        (0, 1, 3),
        (0, 3, 1),
        (1, 2, 1),
        (2, 1, 1),
    ]
    initial_count = count_materialized_results(spark)
    scores_df = pagerank(
        spark.range(200).toDF("node"),
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint"),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        exact_pagerank(range(200), edges), rel=0.01
    )
    assert count_materialized_results(spark) == initial_count + 1


def test_louvain_recovers_planted_communities_despite_hub(spark):
    rng = random.Random(2)
    hub, num_communities = 600, 6
    edges = [(node, hub) for node in range(hub)]
    for a, b in combinations(range(hub), 2):
        if rng.random() < (
            0.2 if a % num_communities == b % num_communities else 0.004
        ):
            edges.append((a, b))
    symmetric_edges = [(a, b, 1) for edge in edges for a, b in (edge, edge[::-1])]
    nodes_by_community = defaultdict(set)
    initial_count = count_materialized_results(spark)
    for node, community in louvain(
        spark.createDataFrame(symmetric_edges, "node int, other int, weight bigint")
    ).collect():
        nodes_by_community[community].add(node)
    expected = [set(range(i, hub, num_communities)) for i in range(num_communities)]
    assert (
        sorted((members - {hub} for members in nodes_by_community.values()), key=min)
        == expected
    )
    assert count_materialized_results(spark) == initial_count + 1


def test_louvain_does_not_shuffle_node_names_with_edges_each_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(communities, "_LINKS_PER_ROW", 16)
    pairs_df = spark.range(200 * 200).selectExpr("id DIV 200 AS a", "id % 200 AS b")
    name_expr = "concat({0} % 2, array_join(transform(sequence(1, 40), n -> md5({0} || '/' || n)), ''))"
    edges_df = pairs_df.filter("a != b AND a % 2 = b % 2").selectExpr(
        f"{name_expr.format('a')} AS node",
        f"{name_expr.format('b')} AS other",
        "1 AS weight",
    )
    assignments = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assignments.extend(louvain(edges_df).collect())
    )
    assert len(assignments) == 200 and len({row.community for row in assignments}) == 2
    assert all(row.node[0] == row.community[0] for row in assignments)
    assert shuffle_bytes < edges_df.count() * len(assignments[0].node) / 2
