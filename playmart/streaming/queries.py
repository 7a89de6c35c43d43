"""Entry points that replay a dataset through the streaming jobs, restarting between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.joins import join_on
from playmart.operators.relational import union_labelled
from playmart.plans.compaction import compact_table, partition_file_stats
from playmart.plans.etl import insert_star
from playmart.plans.incremental import DAILY_SONGPLAYS
from playmart.reports import charts
from playmart.schemas import (
    FACT_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)
from playmart.scratch import materialize, new_folder
from playmart.sources.dataset import Dataset
from playmart.sources.line_archive import restore_files
from playmart.sources.staging import Source
from playmart.sources.warehouse import Warehouse
from playmart.streaming import listeners, loading, monitors
from playmart.streaming.runner import StreamJob, replay
from playmart.tables import TableSpec


def _replay_into_warehouse(data: Dataset, job: StreamJob) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    replay(data.events(), warehouse, job)
    return warehouse


def stream_load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery's log files in two batches and return the staging table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    log_source = Source.log(new_folder(spark, "landing"), data.log_paths())
    in_first_batch = F.xxhash64("file_path") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        restore_files(data.log_lines().filter(batch_filter), log_source.root)
        loading.stream_load_event_log(log_source, warehouse).awaitTermination()
    return warehouse.read(STAGING_EVENTS)


def stream_etl_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivery's files into a preloaded warehouse and return both song reports."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(STAGING_EVENTS, data.events())
    warehouse.overwrite(STAGING_SONGS, data.catalog())
    insert_star(warehouse)

    log_source = Source.log(new_folder(spark, "landing"), data.log_paths())
    catalog_source = Source.catalog(new_folder(spark, "landing"))
    in_first_batch = F.xxhash64("file_path") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        restore_files(data.log_lines().filter(batch_filter), log_source.root)
        restore_files(data.song_lines().filter(batch_filter), catalog_source.root)
        loading.stream_deliveries(
            [catalog_source, log_source], warehouse
        ).awaitTermination()

    songplays, users, songs = map(warehouse.read, (SONGPLAYS, USERS, SONGS))
    reports = {
        "top_songs_by_gender": charts.top_songs_by_gender(songplays, users, songs),
        "top_songs": charts.top_songs(songplays, songs),
    }
    return union_labelled(reports, "report").orderBy("report", F.desc("play_count"))


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated songplay facts built from the event stream."""
    data = Dataset(spark, data_dir)
    warehouse = _replay_into_warehouse(
        data, partial(loading.stream_songplays, catalog=data.catalog())
    )
    return warehouse.read(DAILY_SONGPLAYS).select(*FACT_COLUMNS)


def compact_streamed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and facts in eight batches, compact, and return daily row and file counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = partial(loading.stream_events_and_songplays, catalog=data.catalog())
    replay(data.events(), warehouse, job, batches=8)

    def compact_and_report(spec: TableSpec, time_col: str, user_col: str) -> DataFrame:
        before = partition_file_stats(warehouse, spec).toDF(
            "day", "files_before", "bytes_before"
        )
        before = materialize(before)
        compact_table(warehouse, spec)
        after = (
            partition_file_stats(warehouse, spec)
            .drop("bytes")
            .toDF("day", "files_after")
        )
        grouped_by_day = warehouse.read(spec).groupBy(F.to_date(time_col).alias("day"))
        report = grouped_by_day.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(user_col).alias("listeners"),
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
        )
        for file_stats in (before, after):
            report = join_on(report, file_stats, ["day"], "inner", null_safe=True)
        return report.withColumnRenamed("day", "event_date")

    reports = {
        "staging_events": compact_and_report(loading.DAILY_EVENTS, "ts", "userid"),
        "songplays": compact_and_report(DAILY_SONGPLAYS, "start_time", "user_id"),
    }
    return union_labelled(reports, "table_name")


def stream_hourly_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs per hour, counting plays up to three days late."""
    warehouse = _replay_into_warehouse(
        Dataset(spark, data_dir), monitors.stream_hourly_top_songs
    )
    return warehouse.read(monitors.HOURLY_TOP_SONGS)


def stream_match_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of plays with no catalog match over sliding 24-hour windows."""
    data = Dataset(spark, data_dir)
    warehouse = _replay_into_warehouse(
        data, partial(monitors.stream_match_monitor, catalog=data.catalog())
    )
    return monitors.unmatched_rates(warehouse)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current level and running totals."""
    warehouse = _replay_into_warehouse(
        Dataset(spark, data_dir), listeners.stream_current_users
    )
    return warehouse.read(listeners.USER_TOTALS)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening sessions, using a 30-minute inactivity gap."""
    warehouse = _replay_into_warehouse(
        Dataset(spark, data_dir), listeners.stream_listening_sessions
    )
    return warehouse.read(listeners.LISTENING_SESSIONS)


def stream_upgrade_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upgrade page view with its confirmation, if one followed within 30 minutes."""
    warehouse = _replay_into_warehouse(
        Dataset(spark, data_dir), listeners.stream_upgrade_conversions
    )
    return warehouse.read(listeners.UPGRADE_CONVERSIONS)
