"""Exact nearest-neighbour search by edit distance, without all-pairs comparison within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import balanced_join
from playmart.operators.relational import count_by, distinct_rows
from playmart.scratch import materialize


def find_nearest_text(
    probes: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_distance: int = 2,
) -> DataFrame:
    """Return each probe's `nearest` entry in its group within `max_distance`, and the `distance`.

    Both inputs must be unique on `keys` and `text_col`. Ties resolve to the lexicographically
    smallest entry, and probes with no match are dropped.

    Entries are split into `max_distance` + 1 segments, which serve as blocking keys. At least one
    segment is unaffected by the edits, so a probe is joined only to entries that share a segment
    with it. Oversized blocks, such as a numbered series, are matched by deletion variants instead.
    In both cases the work per probe is bounded by its length, not by the size of its group.
    """
    probes = probes.select(*keys, text_col)
    entries = entries.select(*keys, F.col(text_col).alias("nearest"))
    entry_specs = [(0, segment, 0) for segment in range(max_distance + 1)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    entry_segments = entries.withColumn(
        "_block", _explode_segments(keys, "nearest", entry_specs, max_distance + 1)
    )
    probe_segments = probes.withColumn(
        "_block", _explode_segments(keys, text_col, probe_specs, max_distance + 1)
    )

    block_sizes = count_by(
        entry_segments, ["_block", F.length("nearest").alias("_length")]
    )
    max_variants = F.pow(F.col("_length") + 1, max_distance)
    hot_blocks = materialize(
        block_sizes.filter(F.col("row_count") > max_variants).select("_block")
    )
    small_block_entries = balanced_join(
        entry_segments, hot_blocks, ["_block"], "left_anti"
    )
    candidates = balanced_join(
        probe_segments, small_block_entries, [*keys, "_block"]
    ).drop("_block")
    if not hot_blocks.isEmpty():

        def build_hot_block_variants(df: DataFrame, column: str) -> DataFrame:
            hot_rows = balanced_join(df, hot_blocks, ["_block"], "left_semi")
            return _generate_deletion_variants(
                distinct_rows(hot_rows, [*keys, column]), column, max_distance
            )

        # Entries with the same variant and deletion positions are reached by the same edits,
        # so only the smallest of them can be the best match through that variant.
        entry_variants = (
            build_hot_block_variants(entry_segments, "nearest")
            .groupBy(*keys, "_left", "_deleted")
            .agg(F.min("nearest").alias("nearest"))
        )
        probe_variants = build_hot_block_variants(probe_segments, text_col)
        variant_matches = balanced_join(
            probe_variants,
            entry_variants.drop("_deleted"),
            [*keys, "_left"],
            costly=True,
        )
        candidates = candidates.unionByName(variant_matches.select(*candidates.columns))

    return (
        candidates.withColumn(
            "distance", F.levenshtein(text_col, "nearest", max_distance)
        )
        .filter(F.col("distance") >= 0)
        .groupBy(*keys, text_col)
        .agg(F.min(F.struct("distance", "nearest")).alias("best"))
        .select(*keys, text_col, "best.nearest", "best.distance")
    )


def _explode_segments(
    keys: Sequence[str],
    text_col: str,
    specs: Sequence[tuple[int, int, int]],
    n_segments: int,
) -> Column:
    """Explode (length_diff, segment, shift) `specs` into one row per distinct segment hash.

    Segment bounds are computed for an entry `length_diff` characters shorter than `text_col`,
    then offset by `shift`.
    """

    def hash_segment(spec: Column) -> Column:
        length_diff = spec[0]
        segment = spec[1]
        shift = spec[2]
        length = F.length(text_col) - length_diff
        start, end = (
            (length * i / n_segments).cast("int") for i in (segment, segment + 1)
        )
        return F.xxhash64(
            *keys,
            length,
            segment,
            F.substring(text_col, start + shift + 1, end - start),
        )

    spec_array = F.array(*(F.lit(list(spec)) for spec in specs))
    return F.explode(F.array_distinct(F.transform(spec_array, hash_segment)))


def _generate_deletion_variants(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Return one row per way to delete up to `max_deletions` characters.

    `_deleted` holds the deletion positions and `_left` holds the remaining text.
    """
    variant = F.col("_left")
    df = df.withColumns({"_left": F.col(text_col), "_deleted": F.lit([0])})
    for _ in range(max_deletions):
        # Positions are non-decreasing, and deleting one past the end is a no-op.
        positions = F.sequence(F.element_at("_deleted", -1), F.length(variant))
        df = df.withColumn("_at", F.explode(positions)).withColumns(
            {
                "_left": F.overlay(variant, F.lit(""), F.col("_at") + 1, 1),
                "_deleted": F.array_append("_deleted", F.col("_at")),
            }
        )
    return df.drop("_at")
