"""Frequent pair mining and set similarity joins that avoid all-pairs comparison."""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import balanced_join, star_join
from playmart.operators.relational import count_by, top_k_per_group, union_batches
from playmart.scratch import materialize, release
from playmart.session import shuffle_partitions

# Rows per side of one tile of a candidate join.
_TILE_ROWS = 512

# Tolerance so that floating-point error does not exclude a pair exactly on a filter's bound.
_EPSILON = 1e-9

# MinHashes are aggregated in groups, each small enough for Spark's code generation.
_HASH_GROUPS, _HASHES_PER_GROUP = 16, 16
_NUM_MINHASHES = _HASH_GROUPS * _HASHES_PER_GROUP

# Assumed similarity of sets that share only popular items, as a fraction of the threshold.
_CHANCE_SHARE = 0.2

_BAND_ENTRIES_PER_TASK = 2_000_000


def _tiled_join(
    a: DataFrame, b: DataFrame, block: str, member: str, size: str
) -> DataFrame:
    """Join candidates on the blocking key `block`, suffixing other columns with `_a` and `_b`.

    A block of `size` members is split into square tiles that are distributed across tasks.
    """
    tiles_per_side = F.ceil(F.col(size) / _TILE_ROWS)
    join_keys = [block, "tile_a", "tile_b"]

    def assign_tiles(df: DataFrame, suffix: str, other_suffix: str) -> DataFrame:
        # Tiles are small but compute-intensive, so partitions must not be coalesced.
        return df.select(
            block,
            *(
                F.col(name).alias(f"{name}_{suffix}")
                for name in df.columns
                if name != block
            ),
            F.pmod(F.xxhash64(member), tiles_per_side).alias(f"tile_{suffix}"),
            F.explode(F.sequence(F.lit(0), tiles_per_side - 1)).alias(
                f"tile_{other_suffix}"
            ),
        ).repartition(shuffle_partitions(df.sparkSession), *join_keys)

    return assign_tiles(a, "a", "b").join(
        assign_tiles(b, "b", "a").hint("merge"), join_keys
    )


def frequent_pairs(
    links: DataFrame, min_support: int, long_basket: int = 64
) -> DataFrame:
    """Find item pairs that share at least `min_support` baskets, from distinct (basket, item) rows.

    Returns `item_a` < `item_b`, the pair's support `baskets`, and each item's support `baskets_a`
    and `baskets_b`.

    Infrequent items are pruned first, and duplicate baskets are merged. Each item is then withheld
    from its `min_support` - 1 largest baskets with more than `long_basket` items, so that very
    large baskets generate no candidates. A frequent pair still co-occurs in some other basket, and
    the withheld baskets are added to its support afterwards.
    """
    support = count_by(links, ["item"], "baskets").filter(
        F.col("baskets") >= min_support
    )
    frequent = materialize(balanced_join(links, support, ["item"]))
    basket_items = materialize(
        balanced_join(frequent, _deduplicate_baskets(frequent, min_support), ["basket"])
    )
    long_basket_items = basket_items.filter(
        (F.col("size") > long_basket) & (F.col("copies") == 1)
    )
    withheld = materialize(
        top_k_per_group(
            long_basket_items, ["item"], "size", min_support - 1, ["basket"]
        )
        .groupBy("item")
        .agg(F.collect_list("basket").alias("withheld"))
    )
    candidate_items = (
        balanced_join(basket_items, withheld, ["item"], "left")
        .filter(F.isnull("withheld") | ~F.array_contains("withheld", F.col("basket")))
        .withColumn("withheld", F.zeroifnull(F.array_size("withheld")))
    )

    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b"]
    cooccurrences = _tiled_join(
        candidate_items, candidate_items, "basket", "item", "size"
    ).filter("item_a < item_b")
    max_uncounted = F.least("withheld_a", "withheld_b").alias("most_unseen")
    candidates = materialize(
        cooccurrences.groupBy(*pair_columns, max_uncounted)
        .agg(F.sum("copies_a").alias("baskets"))
        .filter(F.col("baskets") + F.col("most_unseen") >= min_support)
    )
    withheld_matches = _match_withheld_baskets(
        candidates.filter("most_unseen > 0"), withheld, long_basket_items
    )
    return (
        union_batches([candidates, withheld_matches.withColumn("baskets", F.lit(1))])
        .groupBy(*pair_columns)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def _deduplicate_baskets(links: DataFrame, min_copies: int) -> DataFrame:
    """Return (`basket`, `size`, `copies`), merging `min_copies` or more identical baskets into one."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
    baskets = materialize(
        links.groupBy("basket").agg(
            F.count("*").alias("size"), F.array(*hashes).alias("content")
        )
    )
    merged = materialize(
        baskets.groupBy("size", "content")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
        .filter(F.col("copies") >= min_copies)
    )
    merged_keys = merged.select("size", "content")
    unmerged = balanced_join(baskets, merged_keys, merged_keys.columns, "left_anti")
    return merged.unionByName(unmerged.withColumn("copies", F.lit(1))).drop("content")


def _match_withheld_baskets(
    pairs: DataFrame, withheld: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both items but had at least one withheld."""
    columns = pairs.columns
    for side in "ab":
        lookup = withheld.toDF(f"item_{side}", f"withheld_{side}")
        pairs = balanced_join(pairs, lookup, [f"item_{side}"], costly=side == "b")
    pairs = pairs.select(
        *columns, F.explode(F.array_union("withheld_a", "withheld_b")).alias("basket")
    )
    for side in "ab":
        lookup = links.select("basket", F.col("item").alias(f"item_{side}"))
        pairs = balanced_join(pairs, lookup, lookup.columns, "left_semi", costly=True)
    return pairs.drop("basket")


def similar_sets(
    links: DataFrame, threshold: float, min_size: int = 1, recall: float = 0.9999
) -> DataFrame:
    """Find pairs of sets with Jaccard similarity >= `threshold`, from distinct (owner, item) rows.

    Returns `owner_a` < `owner_b`, their `shared` item count and their `similarity`, both exact.

    Identical sets are always paired, and are deduplicated before the search. Other candidates come
    from MinHash locality-sensitive hashing (LSH) and are verified against the full sets. Band width
    grows with the number of sets to keep false positives proportional to it. There are enough bands
    that a pair exactly at the threshold is found with a probability of about `recall`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    content_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
    )
    sets = links.groupBy("owner").agg(
        F.count("*").alias("size"), content_hash.alias("content")
    )
    sets = materialize(sets.filter(F.col("size") >= min_size))
    distinct_sets = sets.groupBy("size", "content").agg(
        F.min("owner").alias("first"), F.count("*").alias("copies")
    )
    members = materialize(
        balanced_join(sets, distinct_sets, ["size", "content"]).drop("content")
    )
    canonical_sets = members.filter("owner = first").select("owner", "size")
    canonical_items = materialize(balanced_join(links, canonical_sets, ["owner"]))

    candidates = materialize(
        _lsh_candidate_pairs(canonical_items, canonical_sets.count(), threshold, recall)
    )
    items_a, items_b = (
        canonical_items.select(F.col("owner").alias(f"owner_{s}"), "item") for s in "ab"
    )
    smaller_set_items = balanced_join(candidates, items_a, ["owner_a"])
    shared_items = balanced_join(
        smaller_set_items, items_b, ["owner_b", "item"], "left_semi"
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    similar_pairs = materialize(
        count_by(shared_items, candidates.columns, "shared")
        .select("owner_a", "owner_b", "shared", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .withColumnsRenamed({"owner_a": "first_a", "owner_b": "first_b"})
    )
    release(sets, canonical_items, candidates)

    owners = members.select("first", "owner")
    owner_lookups = [
        (owners.toDF(f"first_{s}", f"owner_{s}"), [f"first_{s}"], "inner") for s in "ab"
    ]
    duplicates = members.filter("copies > 1")
    identical_pairs = _tiled_join(
        duplicates, duplicates, "first", "owner", "copies"
    ).filter("owner_a < owner_b")
    identical_pairs = identical_pairs.withColumns(
        {"shared": F.col("size_a"), "similarity": F.lit(1.0)}
    )
    return union_batches(
        [star_join(similar_pairs, owner_lookups), identical_pairs]
    ).select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        "similarity",
    )


def _minhash_signatures(links: DataFrame) -> DataFrame:
    """Return each `owner` with its set `size` and its MinHash signature in `minhashes`."""
    exploded = links.withColumn(
        "group", F.explode(F.sequence(F.lit(1), F.lit(_HASH_GROUPS)))
    )
    hashed = exploded.withColumn("hash", F.xxhash64("group", "item"))
    minhashes = (
        F.min(F.xxhash64(F.lit(seed), "hash")) for seed in range(_HASHES_PER_GROUP)
    )
    partials = hashed.groupBy("owner", "size", "group").agg(
        F.array(*minhashes).alias("part")
    )
    sorted_partials = F.sort_array(F.collect_list(F.struct("group", "part")))
    return partials.groupBy("owner", "size").agg(
        F.flatten(sorted_partials["part"]).alias("minhashes")
    )


def _lsh_candidate_pairs(
    links: DataFrame, num_sets: int, threshold: float, recall: float
) -> DataFrame:
    """Return pairs (`owner_a`, `owner_b`, `size_a`, `size_b`) sharing a bucket, smaller set first."""
    band_width = math.ceil(
        math.log(max(num_sets, 2)) / -math.log(_CHANCE_SHARE * threshold)
    )
    miss_probability = 1 - threshold**band_width
    num_bands = (
        math.ceil(math.log(1 - recall, miss_probability)) if miss_probability else 1
    )
    rng = Random(0)
    band_indices = [
        rng.sample(range(_NUM_MINHASHES), band_width) for _ in range(num_bands)
    ]
    banded = _minhash_signatures(links).withColumn(
        "band", F.explode(F.from_json(F.lit(str(band_indices)), "array<array<int>>"))
    )
    bucket = F.xxhash64(
        *(F.col("minhashes")[F.col("band")[i]] for i in range(band_width))
    )
    entries = banded.select("owner", "size", bucket.alias("bucket"))

    # Most entries are in singleton buckets, so they are shuffled once and never materialized. Skew
    # is bounded: even a bucket containing every set holds only one band out of hundreds.
    num_tasks = max(
        shuffle_partitions(links.sparkSession),
        num_sets * num_bands // _BAND_ENTRIES_PER_TASK,
    )
    bucket_size = F.count("*").over(Window.partitionBy("bucket"))
    with_bucket_size = entries.repartition(num_tasks, "bucket").withColumn(
        "owners", bucket_size
    )
    collisions = materialize(with_bucket_size.filter("owners > 1"))
    pairs = _tiled_join(collisions, collisions, "bucket", "owner", "owners").filter(
        (F.struct("size_a", "owner_a") < F.struct("size_b", "owner_b"))
        & (F.col("size_a") + _EPSILON >= threshold * F.col("size_b"))
    )
    return pairs.select("owner_a", "owner_b", "size_a", "size_b").distinct()
