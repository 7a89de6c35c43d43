from itertools import combinations
from random import Random

from playmart.llm import chosen_path, queries
from playmart.llm.chosen_path import (
    ChosenPaths,
    drop_near_duplicates,
    link_near_duplicates,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    lowercase_words,
    generate_text,
    find_component_roots,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def shingles(text, shingle_size):
    words = lowercase_words(text)
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {" ".join(words[start : start + shingle_size]) for start in starts}


def brute_force(rows, shingle_size):
    def meets_jaccard_threshold(a, b):
        min_size, max_size = sorted([len(a), len(b)])
        return (
            a
            and 5 * min_size >= 4 * max_size
            and 9 * len(a & b) >= 4 * (min_size + max_size)
        )

    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(a, b)
    ]
    roots = find_component_roots((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def test_components_match_brute_force(spark, corpus):
    rows = (
        queries.read_table(spark, corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(queries.text_duplicates(spark, corpus), brute_force(rows, 4))


def test_handles_oversized_nodes_and_pairs_at_threshold(spark, as_at_scale):
    rng = Random(0)
    texts = [
        apply_random_edits(rng, generate_text(0, 150), rng.randint(1, 4))
        for _ in range(250)
    ]
    for seed in range(1, 40):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 83 + seed % 2]).upper()]
    chain_words = generate_text(50, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    rng.shuffle(texts)
    rows = list(enumerate(texts + texts[:1] * 100))
    result_df = link_near_duplicates(documents(spark, rows), ChosenPaths(leaf_size=16))
    assert_rows_equal(result_df, brute_force(rows, 5))


def test_finds_match_when_higher_ranked_candidates_fail(spark, monkeypatch):
    """Sketches of texts this long are too imprecise to rank the true match first."""
    monkeypatch.setattr(chosen_path, "_TRIES_PER_TWO_GROUPS", 1)
    words = generate_text(1, 40_000).split()
    starts = [*range(0, 60, 10), *range(3380, 3440, 10)]
    rows = [(start, " ".join(words[start : start + 30_004])) for start in starts]
    expected = brute_force(rows, 5)
    assert {component for _, _, component, _ in expected} == {0}
    assert_rows_equal(link_near_duplicates(documents(spark, rows)), expected)


def test_large_component_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_confirm = chosen_path._SimilaritySearch._confirm

    def confirm_spy(search, pairs):
        checked_df = original_confirm(search, pairs)
        pair_counts.append(checked_df.count())
        return checked_df

    monkeypatch.setattr(chosen_path._SimilaritySearch, "_confirm", confirm_spy)
    rng, base_text = Random(1), generate_text(0, 200)
    rows = [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(1500)]
    result_df = link_near_duplicates(documents(spark, rows))
    assert_rows_equal(result_df.groupBy("component_id").count(), [(0, 1500)])
    assert sum(pair_counts) < 3 * len(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 300)
    rows = [
        *[(5, text)] * 3,
        (6, apply_random_edits(Random(0), text, 1)),
        (7, generate_text(2, 300)),
        (7, "another text under the same id"),
        *((8, None), (9, None), (10, ""), (None, text), (None, text)),
    ]
    df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[0], min(rows[4:6]), *rows[6:]]
    )
    assert_clashing_columns_preserved(deduplicated_df)
