"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playmart.paths import hadoop_path
from playmart.session import settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_RUN_FOLDER = f"playmart-{uuid4().hex}"

# Upstream shuffle files are no longer needed once the result is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _run_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_RUN_FOLDER}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_run_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to Parquet on shared storage and read them back.

    This truncates the lineage and survives executor loss. Downstream steps also get column
    pruning and accurate size statistics for broadcast decisions. `compression` defaults to the
    session's codec.
    """
    folder = new_folder(rows.sparkSession, "rows")
    _scoped_folders.get([]).append(folder)
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder, compression=compression)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _folder_by_df[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Others are ignored."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            _delete(df.sparkSession, folder)


def replace_materialized(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows`, then release the `previous` iteration's result."""
    materialized = materialize(rows)
    release(previous)
    return materialized


@contextmanager
def temporary_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete results materialized in this context, except those passed to `keep`."""
    folders: list[str] = []
    outer_folders = _scoped_folders.get([])

    def keep(df: DataFrame) -> DataFrame:
        folders.remove(_folder_by_df[df])
        outer_folders.append(_folder_by_df[df])
        return df

    token = _scoped_folders.set(folders)
    try:
        yield keep
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _delete(spark, folder)


def remove_run_folder(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames backed by it."""
    _delete(spark, _run_folder(spark))


def _delete(spark: SparkSession, folder: str) -> None:
    filesystem, path = hadoop_path(spark, folder)
    filesystem.delete(path, True)
