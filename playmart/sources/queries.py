"""Ingestion queries for a data directory's incoming batch. Writes go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from playmart.operators.profiling import profile_columns
from playmart.operators.relational import union_labelled
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.scratch import materialize
from playmart.sources import json_files, json_records, staging
from playmart.sources import warehouse as catalog_tables
from playmart.sources.dataset import Dataset
from playmart.sources.evolution import add_new_staging_columns
from playmart.sources.line_archive import json_lines, with_archived_paths
from playmart.sources.warehouse import Warehouse


def _restore_sources(spark: SparkSession, data_dir: str) -> list[staging.Source]:
    dataset = Dataset(spark, data_dir)
    return [dataset.restore_log(), dataset.restore_catalog()]


def _load_staging_table(spark: SparkSession, source: staging.Source) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    staging.load_source(warehouse, source)
    return warehouse.read(source.spec)


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files using their positional mapping and return the events staging table."""
    return _load_staging_table(spark, Dataset(spark, data_dir).restore_log())


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog files by key name and return the songs staging table."""
    return _load_staging_table(spark, Dataset(spark, data_dir).restore_catalog())


def load_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources, rejecting files with any invalid record, and return a per-file report."""
    warehouse = Warehouse.scratch(spark)
    reports = {
        source.name: staging.load_files_strict(warehouse, source)
        for source in _restore_sources(spark, data_dir)
    }
    return with_archived_paths(union_labelled(reports, "source"))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records for repair and return them with their location and reason."""
    dataset = Dataset(spark, data_dir)
    catalog_format = json_records.RecordFormat.by_name(STAGING_SONGS)
    invalid_by_source = {
        "log": json_records.bad_records(
            json_lines(dataset.log_lines()), dataset.log_format()
        ),
        "catalog": json_records.bad_records(
            json_lines(dataset.song_lines()), catalog_format
        ),
    }
    return Warehouse.scratch(spark).store(
        staging.QUARANTINE, union_labelled(invalid_by_source, "source")
    )


def evolve_staging_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add staging columns for new JSON keys, load the log and return non-null counts per column."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    log_source = dataset.restore_log()
    warehouse.overwrite(STAGING_EVENTS, dataset.events())
    add_new_staging_columns(warehouse, log_source)
    staging.load_source(warehouse, log_source)

    evolved_format = log_source.format_in(warehouse)
    key_by_column = dict(zip(evolved_format.spec.columns, evolved_format.keys))
    return profile_columns(
        warehouse.read(evolved_format.spec),
        evolved_format.spec.columns,
        json_key=lambda name: F.lit(key_by_column[name]),
        added=lambda name: F.lit(name not in STAGING_EVENTS.columns),
        total_rows=lambda name: F.count("*"),
        present=F.count,
    ).drop("column_name")


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input files of both sources with their sizes."""
    manifests = {
        source.name: json_files.source_manifest(spark, source.root)
        for source in _restore_sources(spark, data_dir)
    }
    return with_archived_paths(union_labelled(manifests, "source"))


def union_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged catalog with the incoming batch, allowing their columns to differ."""
    dataset = Dataset(spark, data_dir)
    batches = {
        "staged": dataset.catalog(),
        "new": dataset.delivered_catalog().drop("line_no"),
    }
    return union_labelled(batches, "batch")


def scan_json_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog files with an inferred schema, serializing nested values as JSON."""
    root = Dataset(spark, data_dir).restore_catalog().root
    records_df = json_files.scan_json_tree(spark, root, strict=False)
    nested_columns = [
        f.name for f in records_df.schema if not isinstance(f.dataType, AtomicType)
    ]
    # Column pruning affects which lines count as malformed, so materialize all columns once.
    flat_df = records_df.withColumns({name: F.to_json(name) for name in nested_columns})
    return materialize(flat_df) if flat_df.columns else flat_df


def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed log records mapped by JSON path, without storing them."""
    dataset = Dataset(spark, data_dir)
    root = dataset.restore_log().root
    return json_files.load_json_paths(
        spark, root, STAGING_EVENTS, dataset.log_paths(), strict=False
    )


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed catalog records mapped by key name, without storing them."""
    root = Dataset(spark, data_dir).restore_catalog().root
    return json_files.load_json_auto(spark, root, STAGING_SONGS, strict=False)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert log records to the staging types; `column_name` is each row's first failed column."""
    dataset = Dataset(spark, data_dir)
    raw_df = json_records.extract_raw_values(
        json_lines(dataset.log_lines()), dataset.log_format()
    )
    objects_df = raw_df.filter("is_object").drop("is_object", "line")
    return json_records.coerce_types(objects_df, STAGING_EVENTS)


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming batch with an explicit column list and return the songs staging table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(STAGING_SONGS, dataset.catalog())
    columns = STAGING_SONGS.columns
    incoming_df = dataset.delivered_catalog().select(*columns)
    catalog_tables.insert_select(incoming_df, warehouse.name(STAGING_SONGS), columns)
    return warehouse.read(STAGING_SONGS)
