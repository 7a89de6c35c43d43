"""Atomic appends across multiple tables."""

from __future__ import annotations

from itertools import count
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from playmart.paths import hadoop_path
from playmart.sources.layout import grouped_for_writing
from playmart.sources.notes import MetadataStore
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec

_PENDING_COMMIT_KEY = "unfinished_commit"


class Commit:
    """Context manager that stages appends and moves them into their tables on successful exit.

    All moves are recorded in a write-ahead log before any file is moved. A job that fails before
    that point changes no table data; one that fails after it is rolled forward by the next commit
    to the warehouse. Appends to different tables may run concurrently.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._folder = f"{warehouse.location}/_incoming/{uuid4().hex}"
        self._numbers = count()
        self._moves: dict[str, str] = {}

    def __enter__(self) -> Commit:
        recover_interrupted_commit(self.warehouse)
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            _metadata_store(self.warehouse).put(_PENDING_COMMIT_KEY, self._moves)
            recover_interrupted_commit(self.warehouse)
        filesystem, staging_path = hadoop_path(self.warehouse.spark, self._folder)
        filesystem.delete(staging_path, True)

    def new_folder(self) -> str:
        """Return a unique staging path on the warehouse's file system. It is deleted on exit."""
        return f"{self._folder}/{next(self._numbers)}"

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        folder = self.new_folder()
        rows = rows.select(*spec.columns)
        if partitioning := spec.partitioning:
            with grouped_for_writing(
                rows.withColumn(partitioning.name, partitioning.value),
                partitioning.name,
            ) as rows:
                rows.write.parquet(folder, partitionBy=partitioning.name)
        else:
            rows.write.parquet(folder)
        self.append_files(spec, folder)

    def append_files(self, spec: TableSpec, folder: str) -> None:
        """Append the Parquet files under a `new_folder` path without rewriting them."""
        self.warehouse.create(spec)
        if self.warehouse.definition(spec.name).partitioning != spec.partitioning:
            raise ValueError(f"{spec.name} is stored with another partitioning")
        self._moves[folder] = spec.name


def recover_interrupted_commit(warehouse: Warehouse) -> None:
    pending_moves = _metadata_store(warehouse).get(_PENDING_COMMIT_KEY)
    if not pending_moves:
        return
    for folder, table_name in pending_moves.items():
        spec = warehouse.definition(table_name)
        filesystem, source = hadoop_path(warehouse.spark, folder)
        if filesystem.exists(source):
            _move_files(
                filesystem,
                source,
                hadoop_path(warehouse.spark, warehouse.folder(spec))[1],
            )
        if spec.partitioning and warehouse.exists(spec):
            warehouse.spark.catalog.recoverPartitions(warehouse.name(spec))
    _metadata_store(warehouse).put(_PENDING_COMMIT_KEY, None)


def _metadata_store(warehouse: Warehouse) -> MetadataStore:
    return MetadataStore(warehouse.spark, f"{warehouse.location}/_notes")


def _move_files(filesystem: JavaObject, source: JavaObject, target: JavaObject) -> None:
    filesystem.mkdirs(target)
    for status in filesystem.listStatus(source):
        path = status.getPath()
        target_path = target.suffix(f"/{path.getName()}")
        if status.isDirectory():
            _move_files(filesystem, path, target_path)
        elif path.getName().endswith(".parquet") and not filesystem.rename(
            path, target_path
        ):
            raise OSError(f"could not move {path} to {target_path}")
