"""SparkSession configuration and query plan inspection helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_UNKNOWN_BYTES = 2**63 - 1
_SMALL_FILE_BYTES = 4 << 20

# Rows are 10-20x larger in memory than in Parquet.
_FILE_BYTES_PER_TASK = 12 << 20

# The codec for large tables. Snappy, Spark's default, compresses IDs and timestamps poorly.
TABLE_COMPRESSION = "zstd"

# These only affect performance. Results are the same in any session, regardless of time zone.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The catalog consists of many small files; this packs eight times as many into a task.
    "spark.sql.files.openCostInBytes": "512k",
    # Loads, iterations and micro-batches reuse more plans than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid a sort in tasks that write to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Nothing here reads _SUCCESS files, and a load would write dozens.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [key for key in values if original[key] != values[key]]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original[key])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently to make use of idle cores.

    Jobs inherit the caller's job group and are cancelled with it. Waits for all jobs to finish,
    then returns their results or raises the first failure in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: close for file scans, far too high after a join."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(table: DataFrame) -> int:
    """Estimate the table's total input size. If any size is unknown, assume all files are small."""
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    if _UNKNOWN_BYTES in sizes:
        return len(table.inputFiles()) * _SMALL_FILE_BYTES
    return sum(sizes)


def tasks_for(table: DataFrame) -> int:
    """Return a task count that scales with input size, keeping the data per task bounded."""
    return max(
        shuffle_partitions(table.sparkSession),
        scanned_bytes(table) // _FILE_BYTES_PER_TASK,
    )


def is_simple_scan(table: DataFrame) -> bool:
    """Return whether the plan only projects and filters one source, making it cheap to rescan.

    A left anti join with a broadcastable right side counts as a filter.
    """
    node = table._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter") or (
        node.nodeName() == "Join"
        and node.joinType().sql() == "LEFT ANTI"
        and int(str(node.right().stats().sizeInBytes()))
        <= _broadcast_threshold_bytes(table.sparkSession)
    ):
        node = node.children().head()
    return node.children().isEmpty()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast join threshold."""
    return estimated_bytes(table) <= _broadcast_threshold_bytes(table.sparkSession)


def _broadcast_threshold_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
