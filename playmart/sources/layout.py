"""Limit the number of output files per partition, avoiding a shuffle where possible."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import is_simple_scan, scanned_bytes, settings

# Below this size, shuffling is cheaper than checking whether a shuffle is needed.
_WORTH_MEASURING_BYTES = 8 << 20
_MIN_ROWS_PER_FILE = 25_000
_MAX_ROWS_PER_TASK = 1_500_000

# Concurrent output writers let a task skip sorting its rows by partition.
_MAX_OPEN_FILES = 128
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)
}


@contextmanager
def grouped_for_writing(
    rows: DataFrame, column: str, files: Mapping | None = None
) -> Iterator[DataFrame]:
    """Yield `rows` distributed for a write partitioned by `column`.

    `files` optionally maps each partition value to its maximum file count.
    Unlike `repartition`, rebalancing lets multiple tasks write a skewed partition.
    """
    if (
        unshuffled_df := _try_partition_without_shuffle(rows, column, files)
    ) is not None:
        with settings(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
            yield unshuffled_df
    elif files is None:
        yield rows.hint("rebalance", column)
    else:
        file_limits = F.create_map(
            *(
                F.lit(item)
                for value, limit in files.items()
                for item in (_label(value), limit)
            )
        )
        file_limit = file_limits[F.coalesce(F.col(column).cast("string"), F.lit(""))]
        data_columns = [name for name in rows.columns if name != column]
        yield rows.repartition(column, F.pmod(F.xxhash64(*data_columns), file_limit))


def _try_partition_without_shuffle(
    rows: DataFrame, column: str, files: Mapping | None
) -> DataFrame | None:
    """Return `rows`, coalesced if needed to limit file counts, or None if a shuffle is needed."""
    if not is_simple_scan(rows) or scanned_bytes(rows) < _WORTH_MEASURING_BYTES:
        return None
    task_values_df = rows.select(
        F.col(column).alias("value"), F.spark_partition_id().alias("task")
    )
    grouped_counts = (
        task_values_df.groupBy("value", "task")
        .count()
        .groupBy(F.col("value").cast("string"))
    )
    partition_stats = grouped_counts.agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    ).collect()
    if files is not None:
        file_limits = {_label(value): limit for value, limit in files.items()}
        within_limits = all(
            stats.files <= file_limits.get(_label(stats.value), 0)
            for stats in partition_stats
        )
        return rows if within_limits else None
    total_rows = sum(stats.rows for stats in partition_stats)
    if (
        sum(stats.files - 1 for stats in partition_stats)
        <= total_rows / _MIN_ROWS_PER_FILE
    ):
        return rows
    if len(partition_stats) >= _MAX_OPEN_FILES:
        return None
    # Coalesce to write larger files, capping rows per task regardless of table size.
    return rows.coalesce(
        1
        + total_rows
        // min(len(partition_stats) * _MIN_ROWS_PER_FILE, _MAX_ROWS_PER_TASK)
    )


def _label(value: object) -> str:
    return "" if value is None else str(value)
