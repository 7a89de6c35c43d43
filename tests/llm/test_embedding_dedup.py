import math

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.embedding_dedup import PStableLsh, link_embeddings
from tests.llm.support import find_component_roots, with_clashing_columns
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


def random_unit_vectors(rng, count, dimension=32):
    vectors = rng.standard_normal((count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_with_cosine(rng, vectors, cosine):
    """Return a unit vector with exactly the given cosine similarity to each input vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [(n, int(adjacency[n].sum()), root, root == n) for n, root in roots.items()]


def test_neighbor_counts_and_components_match_brute_force(spark, as_at_scale):
    rng = np.random.default_rng(0)
    base = random_unit_vectors(rng, 300)
    chain = [base[-1:]]
    for _ in range(12):
        chain.append(vectors_with_cosine(rng, chain[-1], 0.96))
    vectors = np.concatenate(
        [
            base,
            *chain,
            vectors_with_cosine(rng, base[:60], 0.9501) * 7,
            vectors_with_cosine(rng, base[60:120], 0.9499),
            vectors_with_cosine(rng, base[[200] * 250], 0.98),
            base[[200] * 200],
        ]
    )
    rng.shuffle(vectors)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    assert_rows_equal(
        link_embeddings(df, recall=0.999999, tile_rows=32), brute_force(vectors)
    )


def test_stored_embedding_duplicates_match_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force(np.array([row.embedding for row in rows]))
    assert_rows_equal(queries.embedding_duplicates(spark, small_dir), expected)


@pytest.mark.parametrize("corpus_size", [1_000, 1_000_000, 1_000_000_000])
def test_recall_at_threshold_holds_across_corpus_sizes(corpus_size):
    rng = np.random.default_rng(1)
    lsh = PStableLsh.tuned(corpus_size, 0.95, recall=0.99, unrelated_cosine=0.0)
    vectors = random_unit_vectors(rng, 1000, 64)
    buckets = lsh.buckets(vectors)
    assert (buckets == lsh.buckets(vectors_with_cosine(rng, vectors, 0.95))).any(
        axis=1
    ).mean() > 0.975
    assert (buckets == lsh.buckets(random_unit_vectors(rng, 1000, 64))).mean() < 0.002


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 1.0])] * 2,
        (21, [1e300, 1e300]),
        (22, [1e-320, 1e-320]),
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    assert_rows_equal(
        link_embeddings(with_clashing_columns(spark.createDataFrame(rows, SCHEMA))),
        [(n, 0, n, True) for n in (*range(12), 23, 24, None)]
        + [(n, 3, 20, n == 20) for n in (20, 20, 21, 22)],
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
