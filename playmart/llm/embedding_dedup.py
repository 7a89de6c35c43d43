"""Embedding deduplication with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table buckets
the vectors by several quantised Gaussian projections, and vectors that share a bucket are verified
with exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from playmart.llm.groups import find_duplicate_groups, local_connected_components
from playmart.llm.tiles import compare_tiles, tile_count, assign_tile
from playmart.operators.joins import balanced_join
from playmart.scratch import materialize, release

# A bucket width of four times the search radius is close to optimal.
_BUCKET_WIDTH_FACTOR = 4
_TARGET_RANDOM_COLLISIONS = 0.15
_HASH_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PStableLsh:
    """LSH with `tables` hashes, each combining `projections` values floor((a . v + b) / `width`)."""

    projections: int
    tables: int
    width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        unrelated_cosine: float,
        seed: int = 0,
    ) -> PStableLsh:
        """Choose enough projections to make random collisions rare, and enough tables that a
        pair exactly at `threshold` collides with probability `recall`."""
        width = _BUCKET_WIDTH_FACTOR * _cosine_to_euclidean(threshold)
        p_near, p_far = (
            _collision_probability(width / _cosine_to_euclidean(c))
            for c in (threshold, unrelated_cosine)
        )
        projections = math.ceil(
            math.log(max(n_vectors, 1) / _TARGET_RANDOM_COLLISIONS) / -math.log(p_far)
        )
        tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
        return cls(projections, tables, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key per table. Keys differ across tables and dimensions."""
        dimension = unit_vectors.shape[1]
        shape = (self.tables, self.projections)
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            self._drawn[dimension] = (
                rng.standard_normal((dimension, math.prod(shape))) / self.width,
                rng.random(math.prod(shape)),
                rng.integers(2**64, size=shape, dtype=np.uint64),
                rng.integers(2**64, size=self.tables, dtype=np.uint64),
            )
        directions, shifts, factors, salts = self._drawn[dimension]
        bins = (
            np.floor(unit_vectors @ directions + shifts)
            .astype(np.int64)
            .view(np.uint64)
        )
        return splitmix64(
            (bins.reshape(-1, *shape) * factors).sum(axis=2) + salts
        ).view(np.int64)


def link_embeddings(
    df: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.99,
    unrelated_cosine: float = 0.0,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows whose cosine similarity is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of directly linked rows),
    `component_id` (the smallest id in its connected component) and `kept` (whether that id is its
    own). There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs are almost always found. `unrelated_cosine`, the typical
    similarity of non-duplicate vectors, only affects performance.

    Identical vectors are hashed and compared once. Large buckets are compared in tiles of
    `tile_rows` rows, which emit link counts and spanning edges rather than all pairs.

    Null, empty and zero vectors, vectors with null or non-finite components, and rows with a null
    id are never linked and are kept. Vectors of different dimensions are never linked. Duplicate
    rows link to each other, and rows with the same id share a component. Other columns are ignored.
    """
    if not unrelated_cosine < threshold < 1 or not 0 < recall < 1:
        raise ValueError("need unrelated_cosine < threshold < 1 and 0 < recall < 1")
    vec_id = F.col("vec_id").cast("long")
    embedding = F.col("embedding")
    fingerprint = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), embedding)) for salt in (0, 1))
    )
    fingerprinted_df = df.select(
        vec_id.alias("vec_id"),
        embedding,
        F.when(vec_id.isNotNull() & _is_finite_nonzero(embedding), fingerprint).alias(
            "fingerprint"
        ),
    )
    points_df = materialize(
        fingerprinted_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("point", F.monotonically_increasing_id())
    )
    lsh = PStableLsh.tuned(points_df.count(), threshold, recall, unrelated_cosine, seed)
    links_df = _find_similarity_links(points_df, lsh, threshold, tile_rows)

    degrees_df = links_df.groupBy("point").agg(F.sum("links").alias("links"))
    n_links = F.zeroifnull(F.col("links")) + F.col("copies") - 1
    counts_df = points_df.join(degrees_df, "point", "left").select(
        "fingerprint", "first_id", n_links.alias("n_links")
    )
    joined_df = balanced_join(
        fingerprinted_df.drop("embedding"), counts_df, ["fingerprint"], "left"
    )
    joined_df = materialize(joined_df.drop("fingerprint"))
    groups_df = find_duplicate_groups(
        links_df.select("first_id", "root"),
        joined_df.filter("vec_id != first_id").select("vec_id", "first_id"),
    )
    release(points_df, links_df)

    component_id = F.coalesce("root", "vec_id")
    return joined_df.join(
        groups_df.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select(
        "vec_id",
        F.zeroifnull(F.col("n_links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _collision_probability(ratio: float) -> float:
    """Return a pair's collision probability per projection, given `ratio` = width / distance."""
    return math.erf(ratio / 2**0.5) + (2 / math.pi) ** 0.5 / ratio * math.expm1(
        -(ratio**2) / 2
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return components, offsets and norms after exact power-of-two scaling to avoid overflow."""
    components = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(components), offsets[:-1]))
    components = np.ldexp(components, np.repeat(-exponents, np.diff(offsets)))
    return components, offsets, np.sqrt(np.add.reduceat(components**2, offsets[:-1]))


def _find_similarity_links(
    points_df: DataFrame, lsh: PStableLsh, threshold: float, tile_rows: int
) -> DataFrame:
    """Return rows of `point`, its `first_id`, a reachable `root` and a partial `links` count."""

    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(embeddings).to_numpy()
        keys = np.empty((len(embeddings), lsh.tables), np.int64)
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            for batch in np.array_split(
                indices, math.ceil(len(indices) / _HASH_BATCH_SIZE)
            ):
                components, _, norms = _scale_vectors(embeddings.take(batch))
                keys[batch] = lsh.buckets(
                    components.reshape(len(batch), -1) / norms[:, None]
                )
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * lsh.tables
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    hashed_df = materialize(
        points_df.select("point", compute_buckets("embedding").alias("buckets"))
    )
    entries_df = hashed_df.select(
        "point", F.posexplode("buckets").alias("table", "bucket")
    )
    buckets_df = entries_df.groupBy("bucket", "table").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("point")).alias("company")
    )
    # Near-duplicates collide in most tables, so keep only the first bucket for each set of members.
    buckets_df = (
        buckets_df.filter("size > 1")
        .groupBy("size", "company")
        .agg(F.min_by("bucket", "table").alias("bucket"))
        .select("bucket", tile_count(F.col("size"), tile_rows).alias("tiles"))
    )
    members_df = balanced_join(entries_df, buckets_df, ["bucket"]).join(
        points_df, "point"
    )
    members_df = members_df.select(
        "bucket",
        assign_tile("point", F.col("tiles")).alias("tile"),
        F.sequence(F.lit(0), F.col("tiles") - 1).alias("partners"),
        *("table", "point", "first_id", "copies", "embedding"),
    )
    links_df = materialize(
        compare_tiles(
            members_df,
            lambda batch, ranges: _check_cosines(batch, ranges, lsh, threshold),
            "point long, first_id long, root long, links long",
        )
    )
    release(hashed_df)
    return links_df


def _check_cosines(
    batch: pa.RecordBatch, ranges: np.ndarray, lsh: PStableLsh, threshold: float
) -> Iterator[pa.RecordBatch]:
    table, point, first_id, copies = (
        batch[name].to_numpy() for name in ("table", "point", "first_id", "copies")
    )
    components, offsets, norms = _scale_vectors(batch["embedding"])
    link_counts = np.zeros(len(batch), np.int64)
    roots = first_id.copy()

    # Most buckets are random collisions of two unrelated vectors, so filter those out in bulk.
    pairs = np.flatnonzero(ranges[:, 3] - ranges[:, 0] == 2)
    pair_starts = ranges[pairs, 0]
    lhs, rhs = (
        components[concat_ranges(offsets[i], offsets[i + 1])]
        for i in (pair_starts, pair_starts + 1)
    )
    dots = np.add.reduceat(
        lhs * rhs, lengths_to_offsets(np.diff(offsets)[pair_starts])[:-1]
    )
    below_threshold = (
        dots
        < (threshold - _ROUNDING_TOLERANCE)
        * norms[pair_starts]
        * norms[pair_starts + 1]
    )

    for start, left_end, right_start, end in np.delete(
        ranges, pairs[below_threshold], axis=0
    ).tolist():
        vectors = components[offsets[start] : offsets[end]].reshape(end - start, -1)
        tile_norms = norms[start:end, None]
        left_rows = slice(left_end - start)
        right_rows = slice(right_start - start, None)
        cosines = (
            vectors[left_rows]
            @ vectors[right_rows].T
            / (tile_norms[left_rows] * tile_norms[right_rows].T)
        )
        left, right = np.nonzero(cosines >= threshold)
        right += right_rows.start
        left, right = left[left < right], right[left < right]
        if not len(left):
            continue
        # Count each pair only in the first hash table where it collides.
        for prior_buckets in lsh.buckets(vectors / tile_norms).T[: table[start]]:
            unseen = prior_buckets[left] != prior_buckets[right]
            left, right = left[unseen], right[unseen]
            if not len(left):
                break
        else:
            left, right = left + start, right + start
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            linked_rows, root_rows = local_connected_components(left, right)
            roots[linked_rows] = first_id[root_rows]
    result = {"point": point, "first_id": first_id, "root": roots, "links": link_counts}
    yield pa.record_batch(result).filter(link_counts > 0)
