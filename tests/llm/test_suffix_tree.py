import math
import zlib
from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import arrays, queries, suffix_tree
from playmart.llm.arrays import factorize_hashes, pack, unpack
from playmart.llm.suffix_tree import SuffixTreeOptions, score_texts
from tests.llm.support import (
    run_sql_definition,
    documents,
    lowercase_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

END_TOKEN = " end"


def get_token_contexts(text, depth):
    """Yield each token with its preceding contexts, shortest first."""
    tokens = [END_TOKEN, *lowercase_words(text), END_TOKEN]
    for position in range(1, len(tokens)):
        lengths = range(min(depth, position) + 1)
        yield tokens[position], [
            tuple(tokens[position - n : position]) for n in lengths
        ]


def brute_force(training_texts, texts, options):
    next_token_counts = defaultdict(Counter)
    for text in training_texts:
        for token, contexts in get_token_contexts(text, options.max_depth):
            for context in contexts:
                next_token_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in next_token_counts.items()}

    def exceeds_min_gain(context):
        parent = context[1:]
        gain = sum(
            n
            * math.log(
                n
                / totals[context]
                / (next_token_counts[parent][token] / totals[parent])
            )
            for token, n in next_token_counts[context].items()
        )
        return gain > options.min_gain * len(next_token_counts[context])

    min_count = options.min_count
    selected = [
        context
        for context in next_token_counts
        if totals[context] >= min_count and exceeds_min_gain(context)
    ]
    retained = {
        context[start:] for context in selected for start in range(len(context))
    }

    def smoothed_probability(token, contexts):
        alpha = options.pseudo_count
        discount = options.discount
        prob = (next_token_counts[()][token] + alpha) / (
            totals[()] + alpha * (len(next_token_counts[()]) + 1)
        )
        for context in filter(retained.__contains__, contexts):
            counts = next_token_counts[context]
            backoff_mass = discount * len(counts) * prob
            prob = (max(counts[token] - discount, 0) + backoff_mass) / totals[context]
        return prob

    scores = [
        sum(
            math.log10(smoothed_probability(*pair))
            for pair in get_token_contexts(t, options.max_depth)
        )
        for t in texts
    ]
    return (
        scores,
        retained,
        {context for context in next_token_counts if totals[context] >= min_count},
    )


def generate_sentences(seed):
    """Generate random words mixed with phrases whose endings depend on up to three preceding words."""
    rng = Random(seed)
    phrases = ["the old red fox", "an old red barn", "the cat", "a b", "a c", "Big day"]
    return " ".join(
        rng.choice([*phrases, generate_text(rng.getrandbits(30), 1)])
        for _ in range(rng.randint(0, 60))
    )


def test_base_scores_match_sql(spark, corpus):
    scores = queries.suffix_tree_scores(spark, corpus).collect()
    held_out = [
        row.doc_id for row in scores if zlib.crc32(str(row.doc_id).encode()) % 10 == 0
    ]
    ids = pa.table({"doc_id": pa.array(held_out, pa.int64())})
    expected = run_sql_definition(corpus, "unigram_scores", held_out_ids=ids)
    assert_rows_equal([row[:6] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_BLOCK_BYTES", 3000)
    texts = [generate_sentences(seed) for seed in range(300)]
    options = SuffixTreeOptions()
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    scored = sorted(score_texts(docs_df, F.col("doc_id") >= 30, options).collect())
    expected, retained, candidates = brute_force(texts[30:], texts, options)
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-9)
    assert ("the", "old", "red") in retained and len(retained) < len(candidates) / 4


def test_rare_context_is_retained_regardless_of_corpus_size(spark):
    texts = ["quick brown fox"] * 8 + ["slow grey owl"] * 7 + ["a b c d " * 500] * 100
    scored = sorted(
        score_texts(documents(spark, enumerate(texts)), F.lit(True)).collect()
    )
    expected, retained, _ = brute_force(texts, texts[:16], SuffixTreeOptions())
    assert scored[0].n_in_context >= 3
    assert ("quick",) in retained and ("slow",) not in retained
    assert [row.score for row in scored[:16]] == pytest.approx(expected, rel=1e-9)


def test_contexts_improve_held_out_scores(spark, large_dir):
    held_out_df = queries.suffix_tree_scores(spark, large_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score


def test_empty_training_set_yields_zero_scores(spark):
    docs_df = documents(spark, [(None, "some words"), (None, None)])
    assert_rows_equal(
        score_texts(docs_df, F.col("doc_id") > 0),
        [(None, False, n_tokens, 0, 0, 0, 0.0, 0.0) for n_tokens in (3, 1)],
    )


@pytest.mark.parametrize("max_depth", [0, 6])
def test_scores_match_brute_force_at_non_default_depths(spark, monkeypatch, max_depth):
    monkeypatch.setattr(suffix_tree, "_BLOCK_BYTES", 3000)
    texts = [generate_sentences(seed % 40) for seed in range(100)]
    options = SuffixTreeOptions(max_depth=max_depth, min_count=2, min_gain=0.5)
    docs_df = documents(spark, enumerate(texts))
    scored = sorted(score_texts(docs_df, F.col("doc_id") >= 10, options).collect())
    expected, _, _ = brute_force(texts[10:], texts, options)
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-9)


def test_block_omits_gains_for_cells_owned_by_another_block():
    block = suffix_tree._Block.of_texts(pa.array(["a b c d"] * 9), np.ones(9, bool))
    steps = suffix_tree._learn_and_score(block, 45, SuffixTreeOptions(max_depth=2))
    non_owner_reply = 2 * next(steps)().counts
    request = steps.send(non_owner_reply)()
    assert len(request.keys) == 4 and len(request.gains) == 0


def test_factorize_hashes_distinguishes_low_order_bits():
    hashes = np.array([3, 2**64 - 1, 1, 3, 2**63, 0, 2**64 - 2, 1], np.uint64)
    distinct, codes = factorize_hashes(hashes)
    assert distinct.tolist() == sorted(set(hashes.tolist()))
    assert distinct[codes].tolist() == hashes.tolist()


def test_rare_context_cells_are_not_sorted_again_after_counting(monkeypatch):
    rare_text = " ".join(f"word{n}" for n in range(5000))
    texts = [rare_text] + ["a b c d e"] * 9
    options = SuffixTreeOptions()
    block = suffix_tree._Block.of_texts(pa.array(texts), np.ones(len(texts), bool))
    reply = 2 * suffix_tree._build_first_request(block, options).counts + 1
    packed_block = pa.Table.from_pylist(
        [suffix_tree._with_answers(block, reply, options).packed()]
    )

    sort_spy = Mock(wraps=arrays.sorted_hashes)
    monkeypatch.setattr(arrays, "sorted_hashes", sort_spy)
    monkeypatch.setattr(suffix_tree, "sorted_hashes", sort_spy)
    steps = suffix_tree._learn_and_score(
        suffix_tree._Block.read(packed_block), len(block.codes), options
    )
    step = steps.send(2 * next(steps)().counts + 1)
    for _ in range(2):
        # With a single block, the partial sums equal the corpus totals.
        _, reply, gains = step()
        reply[reply % 2 == 1] -= gains < 0
        step = steps.send(reply)

    assert step()["score"] == pytest.approx(
        brute_force(texts, texts, options)[0], rel=1e-9
    )
    assert sum(len(call.args[0]) for call in sort_spy.call_args_list) < 500


def test_scores_match_brute_force_with_multiple_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_BLOCK_BYTES", 1000)
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_SHARD", 100)
    texts = [generate_sentences(seed) for seed in range(100)]
    scored = sorted(
        score_texts(documents(spark, enumerate(texts)), F.col("doc_id") > 9).collect()
    )
    expected, _, _ = brute_force(texts[10:], texts, SuffixTreeOptions())
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("bits", [1, 8, 9, 17, 33, 44, 64])
def test_pack_round_trips_with_low_size_overhead(bits):
    values = np.random.default_rng(bits).integers(2**bits, size=10_000, dtype=np.uint64)
    assert unpack(pack(values)).view(np.uint64).tolist() == values.tolist()
    assert 8 * len(pack(values)) < (bits + 1.5) * len(values)
