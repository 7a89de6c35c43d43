from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.mixing import mix_sources, named_weights, plan_mix
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    lowercase_words,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def make_skewed_documents(spark, n=3000):
    rng = Random(5)
    sources = ["hot", "hot", "warm", None]
    return documents(
        spark, [(i, "w " * rng.choice([5, 50]), sources[i % 4]) for i in range(n)]
    )


def test_source_totals_are_within_half_a_document_of_targets(spark, corpus):
    plan_rows = queries.source_mix(spark, corpus).collect()
    input_rows = queries.read_table(spark, corpus, "documents").collect()
    assert_rows_equal(
        [(row.doc_id, row["size"]) for row in plan_rows],
        [(row.doc_id, len(lowercase_words(row.text))) for row in input_rows],
    )
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        rows = by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        copies = {row.copies for row in rows if row["size"]}
        assert max(copies) <= min(3, min(copies) + 1)


def test_sampling_rates_are_proportional_to_preference(spark):
    weights = named_weights({"hot": 1})
    plan_df = plan_mix(
        make_skewed_documents(spark), weights, budget_share=0.2, preference=F.sqrt
    )
    avg_copies = plan_df.groupBy("source", "size").avg("copies").collect()
    sampling_rates = {(source, size): rate for source, size, rate in avg_copies}
    assert sampling_rates["hot", 50] / sampling_rates["hot", 5] == pytest.approx(
        10**0.5, rel=0.25
    )
    assert sampling_rates["warm", 50] == sampling_rates[None, 50] == 0


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark, as_at_scale):
    df = with_clashing_columns(make_skewed_documents(spark, 200))
    weights = named_weights({None: 6, "warm": 3}, default=1)
    plan_rows = (
        plan_mix(df, weights).filter("copies > 0").select("doc_id", "copies").collect()
    )
    mixed_df = mix_sources(df.repartition(5), weights)
    assert mixed_df.dtypes == df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == dict(plan_rows)
    assert_clashing_columns_preserved(mixed_df)


def test_corpus_without_words_has_zero_targets(spark):
    df = documents(spark, [(None, None, None), (1, " ", "a")])
    plan_df = plan_mix(df, named_weights({}, default=1))
    assert_rows_equal(
        plan_df.select("doc_id", "target", "taken"), [(None, 0.0, 0), (1, 0.0, 0)]
    )
