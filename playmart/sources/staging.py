"""Load the activity log and the song catalog into their staging tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.scratch import materialize, release
from playmart.session import run_concurrently
from playmart.sources.commits import Commit, recover_interrupted_commit
from playmart.sources.json_files import ParsedFiles, read_lines
from playmart.sources.json_records import RecordFormat
from playmart.sources.warehouse import Warehouse
from playmart.tables import Partitioning, TableSpec, fields

BAD_RECORD_FIELDS = fields(
    file_path="string",
    line_no="bigint",
    reason="string",
    column_name="string",
    line="string",
)

_BY_SOURCE = Partitioning("source", "string")

QUARANTINE = TableSpec(
    "quarantine", fields(source="string") + BAD_RECORD_FIELDS, partitioning=_BY_SOURCE
)

# A file is identified by its path relative to the source root and its content digest.
LOADED_FILES = TableSpec(
    "loaded_files",
    fields(source="string", file_path="string", digest="string"),
    partitioning=_BY_SOURCE,
)

RELOADED_RECORDS = TableSpec(
    "reloaded_records",
    fields(source="string", file_path="string", line_no="bigint", line_hash="bigint"),
)


@dataclass(frozen=True)
class Source:
    """A directory tree of JSON Lines files and its mapping to a staging table."""

    name: str
    root: str
    record_format: RecordFormat
    tiny_files: bool = False

    @classmethod
    def log(cls, root: str, json_paths: Sequence[str]) -> Source:
        return cls("log", root, RecordFormat.by_paths(STAGING_EVENTS, json_paths))

    @classmethod
    def catalog(cls, root: str) -> Source:
        return cls(
            "catalog", root, RecordFormat.by_name(STAGING_SONGS), tiny_files=True
        )

    @property
    def spec(self) -> TableSpec:
        return self.record_format.spec

    def format_in(self, warehouse: Warehouse) -> RecordFormat:
        """Return the record format, including staging columns added by schema evolution."""
        stored_spec = warehouse.definition(self.spec.name) or self.spec
        added_fields = tuple(
            field for field in stored_spec.fields if field.json_key is not None
        )
        keys = (*self.record_format.keys, *(field.json_key for field in added_fields))
        return RecordFormat(
            replace(self.spec, fields=self.spec.fields + added_fields), keys
        )

    def parse(self, commit: Commit, lines: DataFrame | None = None) -> ParsedFiles:
        """Parse `lines` (default: all lines under the source root) as part of `commit`."""
        lines = (
            read_lines(commit.warehouse.spark, self.root) if lines is None else lines
        )
        record_format = self.format_in(commit.warehouse)
        return ParsedFiles(
            lines, self.root, record_format, commit.new_folder(), self.tiny_files
        )


def load_source(warehouse: Warehouse, source: Source, overwrite: bool = False) -> None:
    """Atomically stage valid records, quarantine invalid ones and mark the files as loaded.

    Appends by default. With `overwrite`, first removes this source's data from all three tables.
    """
    if overwrite:
        recover_interrupted_commit(warehouse)
        for spec in (LOADED_FILES, QUARANTINE):
            warehouse.clear_partition(spec, source.name)
        warehouse.drop(source.spec)
    with Commit(warehouse) as commit:
        _stage_files(commit, source, source.parse(commit))


@contextmanager
def staging_new_files(
    warehouse: Warehouse, source: Source, lines: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the valid records from files that have not been loaded yet.

    The files are staged as in `load_source` when the context exits without an error. If `lines`
    is given, only those source lines are processed.
    """
    with Commit(warehouse) as commit:
        parsed_files = source.parse(commit, lines)
        loaded_files_df = warehouse.read(LOADED_FILES, [source.name])
        already_loaded_df = materialize(
            parsed_files.per_file().join(
                loaded_files_df, ["file_path", "digest"], "left_semi"
            )
        )
        skipped = None if already_loaded_df.isEmpty() else already_loaded_df
        yield parsed_files.good(skipped)
        _stage_files(commit, source, parsed_files, skipped)
        release(already_loaded_df)


def load_files_strict(warehouse: Warehouse, source: Source) -> DataFrame:
    """Append only files with no invalid records and return a report covering every file."""
    with Commit(warehouse) as commit:
        parsed_files = source.parse(commit)
        report_df = materialize(parsed_files.per_file().drop("digest"))
        _stage_files(
            commit, source, parsed_files, skipped=report_df.filter("bad_records > 0")
        )
    loaded_rows = F.when(F.col("bad_records") == 0, F.col("records")).otherwise(0)
    return report_df.withColumn("loaded_rows", loaded_rows)


def _stage_files(
    commit: Commit,
    source: Source,
    parsed_files: ParsedFiles,
    skipped: DataFrame | None = None,
) -> None:
    def append_records() -> None:
        if skipped is None:
            commit.append_files(source.spec, parsed_files.good_folder)
        else:
            commit.append(source.spec, parsed_files.good(skipped))

    def append_report(spec: TableSpec, df: DataFrame) -> None:
        df = df if skipped is None else df.join(skipped, "file_path", "left_anti")
        commit.append(spec, df.withColumn("source", F.lit(source.name)))

    run_concurrently(
        commit.warehouse.spark,
        append_records,
        lambda: append_report(QUARANTINE, parsed_files.bad()),
        lambda: append_report(LOADED_FILES, parsed_files.per_file()),
    )
