"""Test generic operators against brute-force results, using skewed data and large-scale plans."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators import constraints, profiling, relational, set_joins
from playmart.operators.edit_distance import find_nearest_text
from playmart.operators.joins import balanced_join, join_on
from playmart.operators.ordered import (
    RunningAggregate,
    asof_join,
    with_running_aggregates,
    surrogate_key,
)
from playmart.tables import Field, TableSpec
from tests.samples import NAN
from playmart.session import settings
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 400 END AS key"
    return spark.range(4000, numPartitions=16).selectExpr("id", key_expr)


def max_partition_row_count(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_unsalted_join(spark, skewed, how, null_safe):
    labels = [
        (0, "hot"),
        (0, "hot again"),
        (3, "cold"),
        (None, "none"),
        (999, "unused"),
    ]
    lookup = spark.createDataFrame(labels, "key int, label string")
    assert_rows_equal(
        balanced_join(skewed, lookup, ["key"], how, null_safe),
        join_on(skewed, lookup, ["key"], how, null_safe),
    )


def test_balanced_join_distributes_hot_key_with_identical_rows(spark, skewed):
    lookup = spark.range(400).toDF("key")
    assert max_partition_row_count(skewed.select("key").join(lookup, "key")) >= 2000
    assert (
        max_partition_row_count(balanced_join(skewed.select("key"), lookup, ["key"]))
        < 1300
    )


def test_balanced_join_broadcasts_small_lookup_without_shuffle(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        plan = get_executed_plan(
            balanced_join(skewed, spark.range(400).toDF("key"), ["key"], "left")
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_balanced_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="join type"):
        balanced_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    df = skewed.withColumn(
        "value", F.expr("CASE WHEN id % 7 = 0 THEN hash(id) % 100 END")
    )
    window = Window.partitionBy(*keys).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected = df.select(
        "*",
        F.count("*").over(preceding_window),
        F.max("value").over(preceding_window),
        F.zeroifnull(F.sum("value").over(following_window)),
        F.lead("id").over(window),
    )
    actual = with_running_aggregates(
        df,
        keys,
        ["id"],
        before={
            "earlier": RunningAggregate.count(),
            "highest": RunningAggregate.max("value"),
        },
        after={
            "to_come": RunningAggregate.sum("value"),
            "next_id": RunningAggregate.min("id"),
        },
    )
    assert_rows_equal(actual, expected)


def test_running_aggregates_split_hot_key_across_partitions(skewed):
    result = with_running_aggregates(
        skewed, ["key"], ["id"], before={"earlier": RunningAggregate.count()}
    )
    assert max_partition_row_count(result.filter("key = 0 AND earlier >= 0")) < 1300


@pytest.mark.parametrize("equal_is_above", [True, False])
def test_asof_join_matches_brute_force(spark, equal_is_above):
    rng = random.Random(3)
    left_rows = [
        (rng.choice("aaab"), rng.randrange(100), row_id) for row_id in range(300)
    ]
    right_rows = {("a", rng.randrange(100)) for _ in range(6)}
    actual = asof_join(
        spark.createDataFrame(left_rows, "key string, at int, number int"),
        spark.createDataFrame(list(right_rows), "key string, at int"),
        ["key"],
        "at",
        below="below",
        above="above",
        equal_is_above=equal_is_above,
    )

    def find_neighbors(key, position):
        cutoff = position - 0.5 if equal_is_above else position + 0.5
        candidates = [value for right_key, value in right_rows if right_key == key]
        below = max((value for value in candidates if value < cutoff), default=None)
        return below, min(
            (value for value in candidates if value > cutoff), default=None
        )

    expected = [
        (row_id, *find_neighbors(key, position)) for key, position, row_id in left_rows
    ]
    assert_rows_equal(actual.select("number", "below.at", "above.at"), expected)


def test_surrogate_key_has_no_gaps_across_uneven_partitions(skewed):
    df = skewed.filter("id < 300 OR id > 3900").select("key")
    numbered = surrogate_key(df, "number", start=10, step=5)
    assert sorted(row.number for row in numbered.collect()) == list(
        range(10, 10 + 5 * 399, 5)
    )
    assert_rows_equal(numbered.select("key"), df)


def test_ordered_surrogate_key_does_not_depend_on_partitioning(skewed):
    numbered = surrogate_key(skewed.repartition(5), "number", order_by=[F.desc("id")])
    assert all(row.number == 4000 - row.id for row in numbered.collect())


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    top_rows = relational.top_k_per_group(skewed, ["key"], "id", 2)
    assert_rows_equal(top_rows.filter("key = 0"), [(3998, 0, 1), (3996, 0, 2)])
    assert "2, Partial" in get_executed_plan(top_rows)


def test_sort_top_k_and_preview_ordering(spark):
    df = spark.createDataFrame(
        [("b", 1), (None, 2), ("a", 1), ("c", 3)], "name string, n int"
    )
    ranking = [("c", 3), (None, 2), ("a", 1), ("b", 1)]
    assert collect_rows(relational.sort_by_count(df, "n", ["name"])) == ranking
    assert collect_rows(relational.top_k(df, "n", 3, ["name"])) == ranking[:3]
    assert collect_rows(relational.preview(df, 3, ["name"])) == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
    ]
    assert relational.preview(df, 2).count() == 2


def test_nan_counts_as_missing_but_empty_string_and_zero_do_not(spark):
    df = spark.createDataFrame(
        [("", NAN), (None, 0.0), ("a😀", None)], "text string, x double"
    )
    assert_rows_equal(profiling.null_counts(df), [("text", 1), ("x", 2)])
    assert_rows_equal(profiling.max_string_lengths(df), [("text", 2)])
    assert_rows_equal(
        relational.fill_missing(df, "?"), [("", "?"), ("?", "0.0"), ("a😀", "?")]
    )
    assert_rows_equal(profiling.approx_cardinality(df), [("text", 2, 2), ("x", 2, 2)])


def test_profiling_empty_table_returns_zero_counts(spark):
    empty_df = spark.createDataFrame([], "text string")
    assert_rows_equal(
        profiling.schema_profile(empty_df), [("text", 1, "string", 0, 0, 0, None)]
    )
    assert_rows_equal(profiling.approx_cardinality(empty_df), [("text", 0, 0)])
    assert_rows_equal(
        profiling.key_skew(empty_df, ["text"]), [("text", 0, 0, 0, 0, None)]
    )


def test_key_checks_detect_orphans_and_duplicates_but_allow_nulls(spark):
    parents = TableSpec("parents", (Field("id", "string", True, 1),), primary_key="id")
    children = TableSpec(
        "children", (Field("parent", "string", foreign_table="parents"),)
    )
    values_by_table = {
        parents: ["a", "a", "bb", None, None],
        children: ["a", "A", "A", "z", None],
    }
    tables = {
        spec: spark.createDataFrame([(value,) for value in values], spec.schema)
        for spec, values in values_by_table.items()
    }
    assert_rows_equal(
        constraints.check_keys(tables),
        [
            ("parents", "id", "primary_key", 1, 2, 2),
            ("children", "parent", "foreign_key", 2, 3, 1),
        ],
    )
    violations = dict(
        constraints.check_constraints(tables).select("rule", "violations").collect()
    )
    assert violations == {"not_null": 2, "width": 1, "primary_key": 2, "foreign_key": 3}


def random_sets(seed, num_sets, num_items, sample_sizes):
    rng = random.Random(seed)
    zipf_weights = [1 / rank for rank in range(1, num_items + 1)]
    return {
        set_id: set(
            rng.choices(range(num_items), zipf_weights, k=rng.choice(sample_sizes))
        )
        for set_id in range(num_sets)
    }


def links_frame(spark, sets, id_col):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return spark.createDataFrame(rows, f"{id_col} bigint, item bigint")


@pytest.mark.parametrize("min_baskets", [1, 2, 5])
def test_frequent_pairs_match_brute_force(spark, monkeypatch, min_baskets):
    monkeypatch.setattr(set_joins, "_TILE_ROWS", 7)
    baskets = random_sets(5, 60, 50, [1, 3, 8, 20, 150])
    baskets |= {
        100 * copy + n: baskets[n] for n in range(12) for copy in range(1, n % 7 + 1)
    }
    support = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    assert_rows_equal(
        set_joins.frequent_pairs(
            links_frame(spark, baskets, "basket"), min_baskets, long_basket=6
        ),
        [
            (a, b, n, support[a], support[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_baskets(spark):
    # Enumerating every pair in the four large baskets would produce five billion pairs.
    items = spark.range(50_000).toDF("item")
    large_baskets = items.select(
        F.explode(F.lit([-1, -2, -3, -4])).alias("basket"), "item"
    )
    two_item_baskets = items.selectExpr("item DIV 2 AS basket", "item")
    pairs = set_joins.frequent_pairs(large_baskets.union(two_item_baskets), 5)
    assert_rows_equal(
        pairs, [(item, item + 1, 5, 5, 5) for item in range(0, 50_000, 2)]
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(0.5, 10), (0.3, 1), (0.8, 3), (1.0, 2)]
)
def test_similar_sets_match_brute_force_jaccard(
    spark, monkeypatch, threshold, min_size
):
    monkeypatch.setattr(set_joins, "_TILE_ROWS", 16)
    sets = random_sets(8, 150, 25, [1, 2, 6, 20, 30, 60])
    sets |= {-1 - set_id: sets[set_id] for set_id in range(10)}
    eligible = {
        set_id: items for set_id, items in sets.items() if len(items) >= min_size
    }
    scored_pairs = [
        (
            a,
            b,
            len(eligible[a] & eligible[b]),
            len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]),
        )
        for a, b in combinations(sorted(eligible), 2)
    ]
    expected = [pair for pair in scored_pairs if pair[3] >= threshold]
    assert expected
    memberships = links_frame(spark, sets, "owner")
    assert_rows_equal(
        set_joins.similar_sets(memberships, threshold, min_size), expected
    )


def test_lsh_yields_few_candidates_when_all_items_are_frequent(spark):
    rng, num_sets = random.Random(9), 4000
    sets = {set_id: rng.sample(range(200), 15) for set_id in range(num_sets)}
    memberships = links_frame(spark, sets, "owner").withColumn("size", F.lit(15))
    candidates = set_joins._lsh_candidate_pairs(memberships, num_sets, 0.5, 0.9999)
    assert candidates.count() < 0.005 * num_sets * (num_sets - 1) / 2


@pytest.mark.parametrize("max_distance", [1, 2])
def test_find_nearest_text_matches_brute_force_levenshtein(spark, max_distance):
    rng = random.Random(max_distance)

    def generate_text_rows(num_short, num_numbered):
        short_texts = [
            "".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(num_short)
        ]
        numbered_texts = [f"Take {rng.randrange(99_999)}" for _ in range(num_numbered)]
        return list(
            {(rng.choice("xxxy"), text) for text in short_texts + numbered_texts}
        )

    probes = spark.createDataFrame(
        generate_text_rows(300, 60), "key string, text string"
    )
    candidates = spark.createDataFrame(
        generate_text_rows(150, 900), "key string, text string"
    )
    expected = (
        probes.join(candidates.toDF("key", "nearest"), "key")
        .groupBy("key", "text")
        .agg(
            F.min(
                F.struct(F.levenshtein("text", "nearest").alias("d"), "nearest")
            ).alias("best")
        )
        .filter(F.col("best.d") <= max_distance)
        .select("key", "text", "best.nearest", "best.d")
    )
    assert_rows_equal(
        find_nearest_text(probes, candidates, ["key"], "text", max_distance), expected
    )
