"""Access to a data directory containing staged data and the next delivery of raw files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.session import run_concurrently
from playmart.sources.json_files import read_json_paths
from playmart.sources.json_records import RecordFormat, parse_valid_records
from playmart.sources.line_archive import json_lines, restore_files
from playmart.sources.staging import Source

DATED_EVENTS_SCHEMA = f"{STAGING_EVENTS.schema}, file_date date"
DATED_CATALOG_SCHEMA = f"{STAGING_SONGS.schema}, file_date date"
LINES_SCHEMA = "file_path string, line_no bigint, line string"


@dataclass(frozen=True)
class Dataset:
    """The six Parquet tables in `folder` that serve as input to the predefined queries.

    `staging_events` and `staging_songs` include the `file_date` of each row's delivery. The next
    delivery is archived in `log_lines` and `song_lines`, with the log's JSONPaths mapping in
    `log_paths`. `repaired_lines` holds the corrections submitted for that delivery.
    """

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def events(self) -> DataFrame:
        return self._read("staging_events", DATED_EVENTS_SCHEMA)

    def catalog(self) -> DataFrame:
        return self._read("staging_songs", DATED_CATALOG_SCHEMA)

    def staging(self) -> tuple[DataFrame, DataFrame]:
        """Return the staged events and the staged catalog."""
        return self.events(), self.catalog()

    def log_lines(self) -> DataFrame:
        return self._read("log_lines", LINES_SCHEMA)

    def song_lines(self) -> DataFrame:
        return self._read("song_lines", LINES_SCHEMA)

    def repaired_lines(self) -> DataFrame:
        return self._read(
            "repaired_lines", f"repair_id bigint, source string, {LINES_SCHEMA}"
        )

    def log_paths(self) -> list[str]:
        return read_json_paths(self.spark, f"{self.folder}/log_paths.parquet")

    def log_format(self) -> RecordFormat:
        return RecordFormat.by_paths(STAGING_EVENTS, self.log_paths())

    def delivered_events(self) -> DataFrame:
        """Parse the next delivery's valid log records directly from the archive."""
        return parse_valid_records(json_lines(self.log_lines()), self.log_format())

    def delivered_catalog(self) -> DataFrame:
        """Parse the next delivery's valid catalog records directly from the archive."""
        return parse_valid_records(
            json_lines(self.song_lines()), RecordFormat.by_name(STAGING_SONGS)
        )

    def restore_log(self) -> Source:
        """Restore the next delivery's log files in their original directory layout."""
        return Source.log(restore_files(self.log_lines()), self.log_paths())

    def restore_catalog(self) -> Source:
        """Restore the next delivery's catalog files in their original directory layout."""
        return Source.catalog(restore_files(self.song_lines()))

    def restore_trees(self) -> list[str]:
        """Restore the next delivery's log and catalog files and return their root directories."""
        return run_concurrently(
            self.spark,
            lambda: restore_files(self.log_lines()),
            lambda: restore_files(self.song_lines()),
        )

    def restore_delivery(self) -> tuple[str, list[str], str]:
        """Restore the next delivery and return its log root, JSONPaths mapping and catalog root."""
        log_root, catalog_root = self.restore_trees()
        return log_root, self.log_paths(), catalog_root


def split_deliveries(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split staged rows into up to `num_batches` non-empty `file_date` ranges, oldest first."""
    dates = sorted(date for (date,) in df.select("file_date").distinct().collect())
    boundaries = [len(dates) * i // num_batches for i in range(num_batches + 1)]
    return [
        df.filter(F.col("file_date").between(dates[start], dates[end - 1]))
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    ]
