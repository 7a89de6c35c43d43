"""Idempotent table updates that can be retried after a failure at any point."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.relational import sum_by
from playmart.sources.warehouse import Warehouse, get_partition_values
from playmart.tables import TableSpec, fields

_MAX_VERSIONS = 16


def upsert(warehouse: Warehouse, spec: TableSpec, changed: DataFrame) -> None:
    """Upsert `changed` by key into a table partitioned by version.

    Rows are appended as a new version without rewriting existing data. Once there are too many
    versions to merge on read, they are compacted into one.
    """
    if changed.isEmpty():
        return
    warehouse.create(spec)
    partitions = warehouse.spark.sql(
        f"SHOW PARTITIONS {warehouse.name(spec)}"
    ).collect()
    version = 1 + max(
        (int(name.partition("=")[2]) for (name,) in partitions), default=-1
    )
    warehouse.overwrite_partition(spec, version, changed)
    if version >= _MAX_VERSIONS:
        warehouse.swap_in(spec, warehouse.read(spec))


class TableUpdate:
    """A single table update that rewrites only the affected partitions.

    New rows are staged in `<table>_pending` and logged in `<table>_changes` before the target is
    overwritten. A failure before the log entry leaves the table unchanged; after it, the change is
    rolled forward from the staged rows when the next update begins.

    Writing is a no-op if `change_id` has already been `applied`. Changes that are inherently
    idempotent do not need an ID.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, change_id: str | None = None
    ):
        self._warehouse = warehouse
        self._spec = spec
        self._change_id = change_id or uuid4().hex
        self._pending = TableSpec(f"{spec.name}_pending", spec.fields)
        self._changes = TableSpec(
            f"{spec.name}_changes",
            fields(change_id="string", partitions="array<string>", finished="boolean"),
        )
        self.applied = self._change_id in self._recover()

    def read(self, partitions: Collection) -> DataFrame:
        return self._warehouse.read(self._spec, partitions)

    def write(
        self, partitions: Collection, rows: DataFrame, files: Mapping | None = None
    ) -> None:
        """Overwrite `partitions` with `rows`, all of which must belong to those partitions.

        `files` optionally maps each partition value to its maximum file count.
        """
        if self.applied or not partitions:
            return
        self._warehouse.overwrite(self._pending, rows)
        self._note(self._change_id, _stringify_partitions(partitions), finished=False)
        self._finish(self._change_id, _stringify_partitions(partitions), files)
        self.applied = True

    def add_counts(self, counts: DataFrame, keys: Sequence[str]) -> list:
        """Add `counts` to the rows with matching `keys` and return the affected partitions."""
        measures = [name for name in self._spec.columns if name not in keys]
        partitions = get_partition_values(self._spec, counts)
        self.write(
            partitions,
            sum_by(self.read(partitions).unionByName(counts), keys, *measures),
        )
        return partitions

    def _recover(self) -> set[str]:
        """Complete any interrupted change and return its ID, plus this change's ID if logged."""
        logged_changes = (
            self._warehouse.read(self._changes)
            .groupBy("change_id", "partitions")
            .agg(F.max("finished").alias("finished"))
            .filter(~F.col("finished") | (F.col("change_id") == self._change_id))
            .collect()
        )
        for change in logged_changes:
            if not change.finished:
                self._finish(change.change_id, change.partitions)
        return {change.change_id for change in logged_changes}

    def _finish(
        self, change_id: str, labels: list, files: Mapping | None = None
    ) -> None:
        rows = self._warehouse.read(self._pending)
        self._warehouse.overwrite(self._spec, rows, files)
        for stale_partition in set(labels) - set(
            get_partition_values(self._spec, rows)
        ):
            self._warehouse.clear_partition(self._spec, stale_partition)
        self._note(change_id, labels, finished=True)
        self._warehouse.drop(self._pending)

    def _note(self, change_id: str, labels: list[str | None], finished: bool) -> None:
        self._warehouse.append_row(
            self._changes, change_id=change_id, partitions=labels, finished=finished
        )


def _stringify_partitions(partitions: Collection) -> list[str | None]:
    return [None if value is None else str(value) for value in partitions]
