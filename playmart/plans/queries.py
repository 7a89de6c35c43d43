"""Entry points that run the batch jobs on a data directory. Each writes to a scratch warehouse."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.relational import union_batches
from playmart.plans import (
    corrections,
    dimensions,
    erasure,
    etl,
    incremental,
    publishing,
    star,
)
from playmart.schemas import (
    ARTISTS,
    FACT_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.scratch import new_folder
from playmart.sources import warehouse as catalog_tables
from playmart.sources.dataset import Dataset, split_deliveries
from playmart.sources.json_records import RecordFormat
from playmart.sources.line_archive import with_restored_paths
from playmart.sources.staging import QUARANTINE
from playmart.sources.warehouse import Warehouse


def _create_staged_warehouse(data: Dataset) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    warehouse.overwrite(STAGING_EVENTS, data.events())
    warehouse.overwrite(STAGING_SONGS, data.catalog())
    return warehouse


def _load_delivery(warehouse: Warehouse, data: Dataset, mode: etl.Mode) -> None:
    etl.run_etl(warehouse, *data.restore_delivery(), mode)


def _stored_songplays(warehouse: Warehouse, data: Dataset) -> DataFrame:
    warehouse.append_numbered(
        SONGPLAYS, star.build_facts(data.events(), data.catalog())
    )
    return warehouse.read(SONGPLAYS)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into an empty warehouse; return row and distinct key counts per table."""
    warehouse = Warehouse.scratch(spark)
    _load_delivery(warehouse, Dataset(spark, data_dir), "overwrite")
    return etl.load_summary(warehouse)


def run_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, then append the delivery; return row counts after each run."""
    data = Dataset(spark, data_dir)
    warehouse = _create_staged_warehouse(data)
    etl.insert_star(warehouse)
    first_counts = etl.row_counts(warehouse, "rows_after_first")
    _load_delivery(warehouse, data, "append")
    return first_counts.join(
        etl.row_counts(warehouse, "rows_after_second"), "table_name"
    )


def run_etl_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, merge the delivery's new rows; return row and distinct key counts."""
    data = Dataset(spark, data_dir)
    warehouse = _create_staged_warehouse(data)
    etl.insert_star(warehouse)
    incremental.backfill_late_catalog(warehouse, data.restore_catalog())
    incremental.merge_log(warehouse, data.restore_log())
    return etl.load_summary(warehouse)


def run_warehouse_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice, publish twice, erase and reset; return row counts per table after each step."""
    delivery = Dataset(spark, data_dir).restore_delivery()
    location = new_folder(spark, "warehouse")

    def reopen_warehouse() -> Warehouse:
        """Reopen under a new database name to simulate the empty Spark catalog of a new process."""
        return Warehouse(spark, location, f"playmart_{uuid4().hex}")

    def load(warehouse: Warehouse) -> None:
        etl.run_etl(warehouse, *delivery)

    def publish(warehouse: Warehouse) -> None:
        facts = warehouse.read(SONGPLAYS).select(*FACT_COLUMNS)
        publishing.publish_checked_songplays(warehouse, facts)

    all_tables = (
        *WAREHOUSE_TABLES,
        publishing.PUBLISHED_SONGPLAYS,
        publishing.REJECTED_SONGPLAYS,
    )
    steps = [
        *[(load, WAREHOUSE_TABLES)] * 2,
        *[(publish, all_tables)] * 2,
        (erasure.erase_closed_accounts, all_tables),
        (etl.reset_warehouse, WAREHOUSE_TABLES),
    ]
    counts = []
    for step_number, (command, tables) in enumerate(steps, 1):
        command(reopen_warehouse())
        step_counts = etl.row_counts(reopen_warehouse(), specs=tables)
        counts.append(step_counts.select(F.lit(step_number).alias("step"), "*"))
    return union_batches(counts)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse with staged data; return the column metadata of its empty tables."""
    warehouse = _create_staged_warehouse(Dataset(spark, data_dir))
    etl.reset_warehouse(warehouse)
    return etl.describe_tables(warehouse)


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the star schema but keep staging; return row counts before and after."""
    warehouse = _create_staged_warehouse(Dataset(spark, data_dir))
    etl.insert_star(warehouse)
    counts_before = etl.row_counts(warehouse, "rows_before")
    catalog_tables.reset_tables(warehouse, STAR_TABLES)
    return counts_before.join(etl.row_counts(warehouse, "rows_after"), "table_name")


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact table: deduplicated plays joined to the catalog, with ids from 1."""
    return _stored_songplays(Warehouse.scratch(spark), Dataset(spark, data_dir))


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the users dimension."""
    users = star.build_users(Dataset(spark, data_dir).events())
    return Warehouse.scratch(spark).store(USERS, users)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the songs dimension."""
    songs = star.build_songs(Dataset(spark, data_dir).catalog())
    return Warehouse.scratch(spark).store(SONGS, songs)


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the artists dimension."""
    artists = star.build_artists(Dataset(spark, data_dir).catalog())
    return Warehouse.scratch(spark).store(ARTISTS, artists)


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the time dimension from the stored fact table."""
    warehouse = Warehouse.scratch(spark)
    songplays = _stored_songplays(warehouse, Dataset(spark, data_dir))
    return warehouse.store(TIME, star.build_time(songplays))


def write_keyed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bucketed star schema; return row counts per song id in the co-located tables."""
    data = Dataset(spark, data_dir)
    tables = publishing.write_keyed_layout(
        Warehouse.scratch(spark), data.events(), data.catalog()
    )
    return publishing.rows_per_song(tables[SONGPLAYS], tables[SONGS])


def publish_checked_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts that satisfy the constraints; return all facts with a `published` flag."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publishing.publish_checked_songplays(
        warehouse, star.build_facts(data.events(), data.catalog())
    )
    return (
        warehouse.read(publishing.PUBLISHED_SONGPLAYS)
        .unionByName(
            warehouse.read(publishing.REJECTED_SONGPLAYS), allowMissingColumns=True
        )
        .withColumn("published", F.isnull("broken_column"))
    )


def export_wide_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export facts and dimension attributes as one denormalized table, partitioned by month."""
    events, catalog = Dataset(spark, data_dir).staging()
    wide = publishing.build_wide_songplays(
        star.build_facts(events, catalog),
        star.build_users(events),
        star.build_songs(catalog),
        star.build_artists(catalog),
    )
    return publishing.export_by_month(wide, new_folder(spark, "export"))


def merge_songplays_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally from three batches of deliveries, replaying the last."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batches = split_deliveries(data.events(), 3)
    for batch in batches + batches[-1:]:
        incremental.merge_songplays(warehouse, batch, data.catalog())
    return warehouse.read(incremental.DAILY_SONGPLAYS)


def backfill_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unmatched plays using the new catalog delivery; return the appended facts."""
    data = Dataset(spark, data_dir)
    warehouse = _create_staged_warehouse(data)
    _stored_songplays(warehouse, data)
    return incremental.backfill_late_catalog(warehouse, data.restore_catalog())


def reload_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery and apply its repairs twice; return row counts before and after repair."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _load_delivery(warehouse, data, "overwrite")
    counts_before = etl.row_counts(
        warehouse, "rows_before", (*WAREHOUSE_TABLES, QUARANTINE)
    )
    formats = {"catalog": RecordFormat.by_name(STAGING_SONGS), "log": data.log_format()}
    repairs = with_restored_paths(data.repaired_lines())
    for _ in range(2):
        corrections.reload_quarantined_records(warehouse, repairs, formats)
    quarantine_counts = warehouse.read(QUARANTINE).select(
        F.lit(QUARANTINE.name), F.count("*"), F.count_distinct("source", "file_path")
    )
    counts_after = etl.load_summary(warehouse).union(quarantine_counts)
    return counts_before.join(
        counts_after.withColumnRenamed("row_count", "rows_after"), "table_name"
    )


def retract_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract the latest log and catalog deliveries; return row counts before and after."""
    events, catalog = Dataset(spark, data_dir).staging()
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(corrections.DATED_EVENTS, events)
    warehouse.overwrite(corrections.DATED_SONGS, catalog)
    etl.insert_star(warehouse)
    counts_before = etl.row_counts(warehouse, "rows_before")
    latest_dates = (df.agg(F.max("file_date")).first()[0] for df in (events, catalog))
    corrections.retract_deliveries(warehouse, *latest_dates)
    counts_after = etl.load_summary(warehouse).withColumnRenamed(
        "row_count", "rows_after"
    )
    return counts_before.join(counts_after, "table_name")


def refresh_daily_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily play counts per song after the new delivery, with the plays that it added."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    incremental.refresh_daily_song_counts(warehouse, data.events(), "staged")
    incremental.refresh_daily_song_counts(warehouse, data.delivered_events(), "new")
    added_plays = F.when(
        F.col("last_delivery") == "new", F.col("added_plays")
    ).otherwise(0)
    counts = warehouse.read(incremental.DAILY_SONG_COUNTS)
    return counts.withColumn("added_plays", added_plays).drop("last_delivery")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new delivery; return the current row per user with its upsert `outcome`."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimensions.upsert_users(warehouse, data.events())
    outcomes = dimensions.upsert_users(warehouse, data.delivered_events())
    users = warehouse.read(dimensions.CURRENT_USERS)
    return users.join(outcomes, "user_id", "left").fillna({"outcome": "unchanged"})


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches of catalog deliveries; return the current row per song."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_deliveries(Dataset(spark, data_dir).catalog(), 2):
        dimensions.upsert_songs(warehouse, batch)
    return warehouse.read(dimensions.CURRENT_SONGS)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each user's level (free or paid)."""
    history = dimensions.user_level_history(Dataset(spark, data_dir).events())
    return Warehouse.scratch(spark).store(dimensions.USER_LEVEL_HISTORY, history)


def consolidate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the artists table with one consolidated row per artist id."""
    artists = dimensions.consolidate_artists(Dataset(spark, data_dir).catalog())
    return Warehouse.scratch(spark).store(dimensions.CONSOLIDATED_ARTISTS, artists)


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from a stored copy; return row counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(STAGING_EVENTS, data.events())
    warehouse.overwrite(USERS, star.build_users(data.events()))
    warehouse.overwrite(TIME, star.build_time(_stored_songplays(warehouse, data)))
    tables = (STAGING_EVENTS, SONGPLAYS, USERS, TIME)
    counts_before = etl.row_counts(warehouse, "rows_before", tables)
    erasure.erase_closed_accounts(warehouse)
    return counts_before.join(
        etl.row_counts(warehouse, "rows_after", tables), "table_name"
    )
