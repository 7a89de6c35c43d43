"""Near-duplicate detection by chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash positions and partitions its documents into child nodes by
their tokens at those positions. Similar documents tend to follow the same path while others
diverge, until a node is small enough for all-pairs comparison. Multiple independent trees raise
recall to the target.

Only connected components are needed, so documents already known to be connected are not compared
again. This keeps the cost of a large near-duplicate group linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.arrays import flatten_bytes, batch_slices, concat_ranges, splitmix64
from playmart.llm.columns import restore, stash_columns
from playmart.llm.groups import find_duplicate_groups
from playmart.llm.shingles import (
    NUM_MINHASHES,
    are_similar,
    filter_candidate_pairs,
    minwise_token,
    shingle_summary,
)
from playmart.llm.tiles import compare_tiles, tile_count, assign_tile
from playmart.operators.joins import balanced_join
from playmart.scratch import materialize, release, replace_materialized

# Number of MinHash tokens appended to each document's path per shuffle.
_TOKENS_PER_LEVEL = 3

_TRIES_PER_DOCUMENT = 2
_TRIES_PER_TWO_GROUPS = 16
_MEMBERS_PER_SALT = 1024
_PAIR_BATCH_SIZE = 1 << 16
_PAIR_SCHEMA = "left long, right long, left_group long, right_group long, distance double, lot long"
_GROUP_PAIR_KEYS = ["left_group", "right_group"]


@dataclass(frozen=True)
class ChosenPaths:
    """Configuration for the chosen-path similarity join.

    Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. `recall` is the probability of finding a link in the worst case: a pair right
    at the threshold, in nodes that remain oversized for all `max_levels`.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 256
    max_levels: int = 4
    seed: int = 0

    @property
    def _same_child(self) -> float:
        return (self.percent / 100) ** _TOKENS_PER_LEVEL

    @property
    def branches(self) -> int:
        """Number of branches needed for a pair at the threshold to collide once in expectation."""
        return math.ceil(1 / self._same_child)

    @property
    def trees(self) -> int:
        survival = 1.0
        for _ in range(self.max_levels):
            survival = 1 - (1 - self._same_child * survival) ** self.branches
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-survival))
            if survival < 1
            else 1
        )


def link_near_duplicates(
    documents: DataFrame, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Group (`doc_id`, `text`) rows into connected components by shingle set similarity.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component) and `kept` (whether `doc_id` equals `component_id`). Every link is verified against
    the full shingle sets.

    Null texts, texts with no words and rows with a null id are never linked and are kept. A text
    shorter than one shingle is treated as a single shingle. Rows with the same id belong to the
    same component, which can be linked through any of their texts. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    summary = shingle_summary("text", paths.shingle_words, paths.seed)
    summaries = materialize(
        texts.select("doc_id", summary.alias("of")).select("doc_id", "of.*")
    )

    eligible = summaries.where("doc_id IS NOT NULL AND n_shingles > 0")
    deduped = materialize(
        eligible.groupBy("fingerprint", "n_shingles", "tokens", "sketch").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    canonical = deduped.where("copies > 1").select(
        "fingerprint", F.col("doc_id").alias("original")
    )
    exact_links = balanced_join(
        eligible.select("fingerprint", "doc_id"), canonical, ["fingerprint"]
    )
    exact_links = materialize(
        exact_links.where("doc_id != original").select("doc_id", "original")
    )
    shingle_counts = replace_materialized(
        summaries, summaries.select("doc_id", "n_shingles")
    )
    groups = _SimilaritySearch(texts, deduped, paths).groups(exact_links)

    component_id = F.coalesce("root", "doc_id")
    return shingle_counts.join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each `link_near_duplicates` component.

    Input columns are preserved. If several rows share that id, the one whose text sorts first is
    kept. All rows with a null id are kept.
    """
    by_id = (
        link_near_duplicates(documents, paths)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(F.every("kept").alias("kept"), F.count("*").alias("rows"))
    duplicate_ids = materialize(
        id_stats.where("NOT kept OR rows > 1").select("doc_id", "kept")
    )

    df = stash_columns(documents, doc_id=F.col("doc_id").cast("long"), text="text")
    deduped = _filter_by_ids(df, duplicate_ids, "left_anti")
    shared_ids = duplicate_ids.where("kept")
    if not shared_ids.isEmpty():
        rows = _filter_by_ids(df, shared_ids, "left_semi")
        tiebreaker = F.to_json(F.struct(*df.columns))
        deduped = deduped.unionByName(
            _top_n_per_key(rows, ["doc_id"], [F.asc_nulls_last("text"), tiebreaker], 1)
        )
    return restore(deduped, documents)


class _SimilaritySearch:
    """Finds near-duplicate links among `summaries`, which has one row per distinct shingle set."""

    def __init__(self, texts: DataFrame, summaries: DataFrame, paths: ChosenPaths):
        self._paths = paths
        roots = F.explode(F.sequence(F.lit(1), F.lit(paths.trees))).alias("bucket")
        members = self._branch(summaries.select("doc_id", "tokens", roots))
        shared_buckets = (
            members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        )
        self._members = materialize(balanced_join(members, shared_buckets, ["bucket"]))

        # Most documents never share a bucket, so they can be pruned from all later passes.
        pruned = _filter_by_ids(
            summaries, self._members.select("doc_id").distinct(), "left_semi"
        )
        self._originals = replace_materialized(summaries, pruned)
        self._texts = materialize(
            _filter_by_ids(texts, self._originals, "left_semi").distinct()
        )

    def groups(self, known_links: DataFrame) -> DataFrame:
        """Find links in up to three passes and group all links with `find_duplicate_groups`."""
        groups = _merge_groups(known_links, self._confirm(self._random_mates()))

        # One verified link merges two groups, so check other pairs only if the closest all fail.
        levels = list(self._descend(groups))
        leaves = reduce(DataFrame.union, map(self._tiled_leaves, levels))
        closest = self._candidates(
            leaves, _GROUP_PAIR_KEYS, "distance", _TRIES_PER_TWO_GROUPS
        )
        checked_pairs = [self._confirm(closest)]
        failure_counts = (
            checked_pairs[0].where("NOT linked").groupBy(*_GROUP_PAIR_KEYS).count()
        )
        unresolved = failure_counts.where(F.col("count") >= _TRIES_PER_TWO_GROUPS)
        if not unresolved.isEmpty():
            retry_groups = unresolved.select(
                F.explode(F.array(*_GROUP_PAIR_KEYS)).alias("group")
            )
            pairs = self._candidates(
                leaves.join(retry_groups, "group", "semi"), _GROUP_PAIR_KEYS
            )
            checked_pairs.append(
                self._confirm(pairs.join(unresolved, _GROUP_PAIR_KEYS, "semi"))
            )
        release(self._members, self._originals, self._texts, *levels)
        return _merge_groups(groups, *checked_pairs)

    def _branch(self, members: DataFrame) -> DataFrame:
        """Assign each member of a tree node (`bucket`) to one child node per branch."""

        def hash_child(branch: int) -> Column:
            path = F.xxhash64("bucket", F.lit(branch), F.lit(self._paths.seed))
            hashes = (
                F.xxhash64(path, F.lit(step)) for step in range(_TOKENS_PER_LEVEL)
            )
            return F.xxhash64(
                path,
                *(minwise_token("tokens", F.pmod(h, NUM_MINHASHES)) for h in hashes),
            )

        children = F.array(*map(hash_child, range(self._paths.branches)))
        return members.withColumn("bucket", F.explode(children)).drop("tokens")

    def _descend(self, groups: DataFrame) -> Iterator[DataFrame]:
        """Yield, for each tree level, the members of nodes that still contain multiple groups.

        A node is split again if `rest`, the number of members outside its `largest` group,
        exceeds `leaf_size`.
        """
        members = self._members.join(
            groups, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "bucket", "size", "doc_id", F.coalesce("root", "doc_id").alias("group")
        )
        # A first-level node's size bounds the size of its descendants, so it sets their salt count.
        n_salts = tile_count(F.col("size"), _MEMBERS_PER_SALT)
        for depth in range(1, self._paths.max_levels + 1):
            nodes = (
                members.groupBy("bucket", "size", "group")
                .count()
                .groupBy("bucket", "size")
            )
            nodes = nodes.agg(
                F.max(F.struct("count", "group")).alias("largest"),
                (F.sum("count") - F.max("count")).alias("rest"),
            ).where("rest > 0")
            needs_split = (F.col("rest") > self._paths.leaf_size) & (
                depth < self._paths.max_levels
            )
            nodes = nodes.withColumns(
                {
                    "crowded": needs_split,
                    "salt": F.explode(F.sequence(F.lit(0), n_salts - 1)),
                }
            )
            salted = members.withColumn("salt", assign_tile("doc_id", n_salts))
            level = materialize(salted.join(nodes.drop("size"), ["bucket", "salt"]))
            yield level
            members_to_split = level.where("crowded").select(
                "bucket", "size", "doc_id", "group"
            )
            if members_to_split.isEmpty():
                return
            tokens = self._originals.select("doc_id", "tokens")
            members = self._branch(members_to_split.join(tokens, "doc_id"))

    def _tiled_leaves(self, level: DataFrame) -> DataFrame:
        """Tile each leaf for all-pairs comparison, skipping pairs within its largest group."""
        rest_tiles = tile_count(F.col("rest"), self._paths.leaf_size)
        largest_tiles = tile_count(F.col("largest.count"), self._paths.leaf_size)
        in_largest = F.col("group") == F.col("largest.group")
        tile = F.when(in_largest, rest_tiles + assign_tile("doc_id", largest_tiles))
        last_partner = (
            F.when(in_largest, rest_tiles).otherwise(rest_tiles + largest_tiles) - 1
        )
        return level.where("NOT crowded").select(
            *("bucket", "doc_id", "group"),
            tile.otherwise(assign_tile("doc_id", rest_tiles)).alias("tile"),
            F.sequence(F.lit(0), last_partner).alias("partners"),
        )

    def _random_mates(self) -> DataFrame:
        """Sample a few candidate pairs per document from its tile in each first-level node.

        Random links almost surely connect a dense group, whereas nearest-neighbor links would
        form isolated clusters.
        """
        tile = assign_tile("doc_id", tile_count(F.col("size"), self._paths.leaf_size))
        tiled = self._members.withColumns(
            {"group": F.col("doc_id"), "tile": tile, "partners": F.array(tile)}
        )
        pairs = self._candidates(tiled, ["left"], "lot", _TRIES_PER_DOCUMENT)
        id_cols = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        return pairs.select(*id_cols).distinct()

    def _candidates(
        self,
        tiled: DataFrame,
        keys: list[str],
        rank_by: str = "lot",
        limit: int | None = None,
    ) -> DataFrame:
        """Return cross-group candidate pairs, optionally only the first `limit` per key."""
        percent = self._paths.percent
        order_by = [rank_by, "left", "right"]

        def compare(
            rows: pa.RecordBatch, ranges: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for pairs in _generate_candidate_pairs(rows, ranges, percent):
                if keys == _GROUP_PAIR_KEYS:
                    pairs = pairs[pairs["left_group"] < pairs["right_group"]]
                if limit:
                    pairs = pairs.sort_values(order_by).groupby(keys).head(limit)
                yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)

        sketches = self._originals.select("doc_id", "n_shingles", "sketch")
        members = tiled.select("bucket", "tile", "partners", "doc_id", "group")
        pairs = compare_tiles(
            members.join(sketches, "doc_id"), compare, _PAIR_SCHEMA
        ).distinct()
        return _top_n_per_key(pairs, keys, order_by, limit) if limit else pairs

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Verify each pair against its full shingle sets and add the result as `linked`."""
        text_pairs = pairs
        for side in ("left", "right"):
            text_pairs = text_pairs.join(self._texts.toDF(side, f"{side}_text"), side)
        shingle_words = self._paths.shingle_words
        percent = self._paths.percent
        is_similar = are_similar("left_text", "right_text", shingle_words, percent)
        return materialize(
            text_pairs.select(*pairs.columns, is_similar.alias("linked"))
        )


def _merge_groups(groups: DataFrame, *checked_pairs: DataFrame) -> DataFrame:
    links = (pairs.where("linked").select("left", "right") for pairs in checked_pairs)
    merged = find_duplicate_groups(groups, *links)
    release(groups, *checked_pairs)
    return merged


def _generate_candidate_pairs(
    rows: pa.RecordBatch, ranges: np.ndarray, percent: int
) -> Iterator[pd.DataFrame]:
    """Yield batches of distinct pairs that pass `filter_candidate_pairs`, in both directions."""
    ids, groups, sizes = (
        rows[name].to_numpy() for name in ("doc_id", "group", "n_shingles")
    )
    sketches, _ = flatten_bytes(rows["sketch"])
    id_hashes = splitmix64(ids.view(np.uint64))
    left_start, left_end, right_start, right_end = ranges.T
    left_indices = concat_ranges(left_start, left_end)
    start = np.maximum(np.repeat(right_start, left_end - left_start), left_indices + 1)
    end = np.repeat(right_end, left_end - left_start)
    for chunk in batch_slices(pa.array(end - start), _PAIR_BATCH_SIZE):
        left = np.repeat(left_indices[chunk], (end - start)[chunk])
        right = concat_ranges(start[chunk], end[chunk])
        cross_group = groups[left] != groups[right]
        left, right, distance = filter_candidate_pairs(
            sketches, sizes, left[cross_group], right[cross_group], percent
        )
        left, right = np.concatenate([left, right]), np.concatenate([right, left])
        if len(left):
            yield pd.DataFrame(
                {
                    "left": ids[left],
                    "right": ids[right],
                    "left_group": groups[left],
                    "right_group": groups[right],
                    "distance": np.tile(distance, 2),
                    "lot": splitmix64(id_hashes[left] + 2 * id_hashes[right]).view(
                        np.int64
                    ),
                }
            ).drop_duplicates(["left", "right"])


def _top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, ranked by `order_by`.

    Spark also applies the limit before the shuffle, so a hot key does not overload a task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("place", row_number)
        .where(F.col("place") <= limit)
        .drop("place")
    )


def _filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join `rows` with `ids` on `doc_id`.

    Uses a shuffle hash join because `ids` grows with the corpus and wide rows are costly to sort.
    """
    return balanced_join(
        rows, ids.select("doc_id").hint("shuffle_hash"), ["doc_id"], how
    )
