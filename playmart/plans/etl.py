"""End-to-end ETL: load two JSON directory trees through staging into the star schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.profiling import profile_columns
from playmart.operators.relational import union_labelled
from playmart.paths import exists
from playmart.plans import star
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.scratch import materialize
from playmart.sources.commits import recover_interrupted_commit
from playmart.sources.staging import (
    LOADED_FILES,
    QUARANTINE,
    RELOADED_RECORDS,
    Source,
    load_source,
)
from playmart.sources.warehouse import Warehouse, reset_tables
from playmart.tables import TableSpec, fields

logger = logging.getLogger(__name__)

Mode = Literal["overwrite", "append", "resume"]
MODES = get_args(Mode)

# A table is considered committed only once it is recorded here.
LOAD_PROGRESS = TableSpec("load_progress", fields(table_name="string", attempt="int"))

# Staging tables have no primary key, so the load summary uses these columns instead.
_STAGING_KEYS = {STAGING_EVENTS: "userid", STAGING_SONGS: "song_id"}


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop the load metadata and quarantine, and recreate the seven warehouse tables empty."""
    recover_interrupted_commit(warehouse)
    warehouse.drop(LOAD_PROGRESS, LOADED_FILES, QUARANTINE, RELOADED_RECORDS)
    reset_tables(warehouse, WAREHOUSE_TABLES)


def run_etl(
    warehouse: Warehouse,
    log_root: str,
    json_paths: Sequence[str],
    catalog_root: str,
    mode: Mode = "overwrite",
) -> None:
    """Stage both directory trees, then populate the star schema from the stored staging tables.

    Invalid records go to the quarantine table. Each table is committed separately, and the first
    failure stops the job. The modes are:

    - `overwrite` resets the warehouse first, so it is idempotent.
    - `resume` completes an interrupted `overwrite`. It skips committed tables and discards
      uncommitted writes to the others.
    - `append` adds the delivery to staging and reruns all five inserts over all of staging.
      This duplicates previously loaded rows; `playmart.plans.incremental` avoids that.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    sources = {
        STAGING_EVENTS: Source.log(log_root, json_paths),
        STAGING_SONGS: Source.catalog(catalog_root),
    }
    for root in (log_root, catalog_root):
        if not exists(warehouse.spark, root):
            raise FileNotFoundError(f"there is no folder {root}")
    if mode == "append":
        for source in sources.values():
            load_source(warehouse, source)
        insert_star(warehouse)
        return

    if mode == "overwrite":
        reset_warehouse(warehouse)
    committed = dict(warehouse.read(LOAD_PROGRESS).collect())
    attempt = max(committed.values(), default=0) + 1
    for spec in WAREHOUSE_TABLES:
        if spec.name in committed:
            continue
        if spec in sources:
            load_source(warehouse, sources[spec], overwrite=mode == "resume")
        elif spec == SONGPLAYS:
            warehouse.drop(spec)
            warehouse.append_numbered(spec, _build_star_table(warehouse, spec))
        else:
            warehouse.overwrite(spec, _build_star_table(warehouse, spec))
        warehouse.append_row(LOAD_PROGRESS, table_name=spec.name, attempt=attempt)
        logger.info("attempt %d committed %s", attempt, spec.name)


def insert_star(warehouse: Warehouse) -> None:
    """Append rows built from all staged data to the five star tables, continuing the fact ids."""
    for spec in STAR_TABLES:
        append = warehouse.append_numbered if spec == SONGPLAYS else warehouse.append
        append(spec, _build_star_table(warehouse, spec))
        logger.info("appended to %s", spec.name)


def _build_star_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    read = warehouse.read
    builders = {
        SONGPLAYS: lambda: star.build_facts(read(STAGING_EVENTS), read(STAGING_SONGS)),
        USERS: lambda: star.build_users(read(STAGING_EVENTS)),
        SONGS: lambda: star.build_songs(read(STAGING_SONGS)),
        ARTISTS: lambda: star.build_artists(read(STAGING_SONGS)),
        TIME: lambda: star.build_time(read(SONGPLAYS)),
    }
    return builders[spec]()


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Return each table's `row_count` and its number of distinct keys as `key_count`."""
    counts = {
        spec.name: warehouse.read(spec).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(spec.primary_key or _STAGING_KEYS[spec]).alias(
                "key_count"
            ),
        )
        for spec in WAREHOUSE_TABLES
    }
    return union_labelled(counts, "table_name")


def row_counts(
    warehouse: Warehouse,
    alias: str = "row_count",
    specs: Sequence[TableSpec] = WAREHOUSE_TABLES,
) -> DataFrame:
    """Return a snapshot of each table's row count; later writes do not change the result."""
    counts = {
        spec.name: warehouse.read(spec).agg(F.count("*").alias(alias)) for spec in specs
    }
    return materialize(union_labelled(counts, "table_name"))


def describe_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per column as registered in the Spark catalog, with its table's row count."""

    def describe_table(df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        return profile_columns(
            df,
            df.columns,
            column_no=lambda name: F.lit(df.columns.index(name) + 1),
            data_type=lambda name: F.lit(dtypes[name]),
            row_count=lambda name: F.count("*"),
        ).select("column_no", "column_name", "data_type", "row_count")

    descriptions = {spec.name: describe_table(warehouse.read(spec)) for spec in specs}
    return union_labelled(descriptions, "table_name")
