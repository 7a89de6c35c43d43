"""Tiled pairwise comparison of bucket members, so that no bucket has to fit in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import run_bounds

# Takes a batch and the row ranges (left start, left end, right start, right end) of each tile pair
# to compare. When a tile is compared with itself, both ranges are the same.
Comparison = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]


def tile_count(row_count: Column, rows_per_tile: int) -> Column:
    return F.ceil(row_count / rows_per_tile).cast("int")


def assign_tile(member_col: str, n_tiles: Column) -> Column:
    """Hash a member to a tile, salted by `bucket` so buckets split the same members differently."""
    return F.pmod(F.xxhash64("bucket", member_col), n_tiles).cast("int")


def compare_tiles(members: DataFrame, compare_fn: Comparison, schema: str) -> DataFrame:
    """Compare each `tile` of a `bucket` with every tile in its `partners` array.

    The partner relation must be symmetric. `compare_fn` receives the other columns of `members`,
    batched across many small buckets. It must return far fewer rows than there are pairs.
    """
    payload_cols = members.drop("bucket", "tile", "partners").columns
    tile_pair = F.least("tile", "partner"), F.greatest("tile", "partner")
    replicated = members.withColumn("partner", F.explode("partners")).select(
        F.xxhash64("bucket", *tile_pair).alias("meeting"),
        F.sign(F.col("tile") - F.col("partner")).cast("byte").alias("side"),
        *payload_cols,
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile_pair(batches):
            yield from compare_fn(batch, _tile_ranges(batch))

    partitioned = replicated.repartition("meeting").sortWithinPartitions(
        "meeting", "side"
    )
    return partitioned.mapInArrow(compare_partition, schema)


def _rebatch_by_tile_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, buffering each batch's last tile pair (`meeting`) until it is complete."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_pair_start = int(run_bounds(combined["meeting"].to_numpy())[-2])
        buffered = [combined.slice(last_pair_start)]
        if last_pair_start:
            yield combined.slice(0, last_pair_start)
    yield from buffered


def _tile_ranges(batch: pa.RecordBatch) -> np.ndarray:
    side = batch["side"].to_numpy()
    bounds = run_bounds(batch["meeting"].to_numpy())
    starts, ends = bounds[:-1], bounds[1:]
    splits = starts + np.add.reduceat(side < 0, starts, dtype=np.int64)
    is_self_pair = side[starts] == 0
    ranges = np.stack(
        [starts, np.where(is_self_pair, ends, splits), splits, ends], axis=1
    )
    return ranges[
        np.where(is_self_pair, ends - starts > 1, (starts < splits) & (splits < ends))
    ]
