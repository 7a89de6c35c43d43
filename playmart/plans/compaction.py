"""Compaction of the small files that repeated appends create in a partitioned table."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import settings
from playmart.sources.updates import TableUpdate
from playmart.sources.warehouse import Warehouse
from playmart.tables import BY_VERSION, TableSpec

# Each partition is scanned separately, so this limits the size of the query plan.
_PARTITIONS_PER_UPDATE = 128

# Spark would otherwise run a union of single-partition DataFrames as one task.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def partition_file_stats(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the number of `files` and total `bytes` of each non-empty `partition`."""
    warehouse.read(spec)
    files = warehouse.spark.table(warehouse.name(spec)).select(
        F.col(spec.partitioning.name).alias("partition"),
        "_metadata.file_path",
        "_metadata.file_size",
    )
    by_partition = files.distinct().groupBy("partition")
    return by_partition.agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_table(
    warehouse: Warehouse,
    spec: TableSpec,
    small_file_bytes: int = 32 << 20,
    target_file_bytes: int = 128 << 20,
) -> list[str | None]:
    """Compact the partitions with more than one file per `small_file_bytes`, and return them.

    Files are rewritten to about `target_file_bytes` without changing any rows. An interrupted job
    is completed by the table's next update. Streaming writes to the table must be paused during
    compaction and can resume afterwards.
    """
    if spec.partitioning in (None, BY_VERSION):
        raise ValueError(
            f"{spec.name} is not split into partitions that can be rewritten alone"
        )
    # Starting an update recovers any interrupted one, whose files must not count in the stats.
    TableUpdate(warehouse, spec)
    max_files = F.ceil(F.col("bytes") / small_file_bytes)
    fragmented = partition_file_stats(warehouse, spec).filter(
        F.col("files") > max_files
    )
    sizes = fragmented.select(F.col("partition").cast("string"), "bytes").collect()
    file_counts = {
        partition: math.ceil(size / target_file_bytes) for partition, size in sizes
    }
    for start in range(0, len(file_counts), _PARTITIONS_PER_UPDATE):
        _rewrite_partitions(
            warehouse,
            spec,
            dict(list(file_counts.items())[start : start + _PARTITIONS_PER_UPDATE]),
        )
    return list(file_counts)


def _rewrite_partitions(
    warehouse: Warehouse, spec: TableSpec, file_counts: dict[str | None, int]
) -> None:
    """Rewrite each partition to its target file count, with one task per file and no shuffle."""
    update = TableUpdate(warehouse, spec)
    partitioning = spec.partitioning
    table = warehouse.spark.table(warehouse.name(spec))
    coalesced = (
        table.filter(
            F.col(partitioning.name).eqNullSafe(
                F.lit(value).cast(partitioning.data_type)
            )
        ).coalesce(count)
        for value, count in file_counts.items()
    )
    with settings(warehouse.spark, _DISABLE_UNION_PARTITIONING_CONF):
        update.write(file_counts, reduce(DataFrame.union, coalesced), file_counts)
