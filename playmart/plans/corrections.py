"""Corrections to a loaded warehouse: reloading repaired records and retracting deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import prefilter_by_keys, exclude_rows
from playmart.operators.relational import isin_null_safe
from playmart.plans import star
from playmart.plans.incremental import STAR_UPDATES
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playmart.scratch import materialize, temporary_results
from playmart.sources.commits import Commit
from playmart.sources.json_records import RecordFormat, parse_valid_records
from playmart.sources.staging import QUARANTINE, RELOADED_RECORDS
from playmart.sources.updates import TableUpdate
from playmart.sources.warehouse import Warehouse, get_partition_values
from playmart.tables import Partitioning, TableSpec, fields

# Staging tables partitioned by delivery date, so that a single delivery can be retracted.
DATED_EVENTS, DATED_SONGS = (
    replace(
        spec,
        fields=spec.fields + fields(file_date="date"),
        partitioning=Partitioning("file_date", "date"),
    )
    for spec in (STAGING_EVENTS, STAGING_SONGS)
)

_QUARANTINE_KEY = ["source", "file_path", "line_no"]


def reload_quarantined_records(
    warehouse: Warehouse, repairs: DataFrame, formats: Mapping[str, RecordFormat]
) -> None:
    """Reload quarantined records from their repaired lines.

    `repairs` has the columns `repair_id`, `source`, `file_path`, `line_no` and `line`. For each
    quarantined record, the earliest repair that is valid in its source's format is loaded into
    staging and the star schema, and the record is removed from quarantine. Other repairs are
    ignored. A repair is recorded in the same commit as its staged row, so reruns are idempotent.
    """

    def read_quarantined() -> DataFrame:
        return warehouse.read(QUARANTINE).withColumn("line_hash", F.xxhash64("line"))

    def read_unrepaired() -> DataFrame:
        reloaded = warehouse.read(RELOADED_RECORDS)
        return read_quarantined().join(reloaded, reloaded.columns, "left_anti")

    for source, record_format in formats.items():
        spec = record_format.spec
        with temporary_results(warehouse.spark), Commit(warehouse) as commit:
            pending = (
                read_unrepaired()
                .filter(F.col("source") == source)
                .select(*RELOADED_RECORDS.columns)
            )
            valid_repairs = materialize(
                parse_valid_records(
                    repairs.join(pending, _QUARANTINE_KEY), record_format
                )
                .groupBy(*pending.columns)
                .agg(F.min_by(F.struct(*spec.columns), "repair_id").alias("record"))
                .select(*pending.columns, "record.*")
            )
            if not valid_repairs.isEmpty():
                STAR_UPDATES[spec](warehouse, valid_repairs)
                commit.append(spec, valid_repairs)
                commit.append(RELOADED_RECORDS, valid_repairs)
    if read_unrepaired().count() < read_quarantined().count():
        warehouse.swap_in(QUARANTINE, read_unrepaired())


def retract_deliveries(
    warehouse: Warehouse, log_date: date | None = None, catalog_date: date | None = None
) -> None:
    """Remove a log and/or catalog delivery, and the star schema rows derived only from them.

    Staging must be stored as `DATED_EVENTS` and `DATED_SONGS`. Only weekly partitions with deleted
    facts are rewritten, and the remaining facts keep their ids. Staging is updated last, so an
    interrupted job is safe to rerun.
    """

    def split_by_date(
        spec: TableSpec, file_date: date | None
    ) -> tuple[DataFrame, DataFrame]:
        df = warehouse.read(spec)
        is_retracted = F.col("file_date").eqNullSafe(F.lit(file_date))
        return df.filter(is_retracted), df.filter(~is_retracted)

    retracted_events, remaining_events = split_by_date(DATED_EVENTS, log_date)
    retracted_songs, remaining_songs = split_by_date(DATED_SONGS, catalog_date)
    with temporary_results(warehouse.spark):
        affected_facts = materialize(
            star.build_facts(retracted_events, warehouse.read(DATED_SONGS)).union(
                star.build_facts(remaining_events, retracted_songs)
            )
        )
        week = Partitioning.by_week("ts").value.cast("string")
        related_events = remaining_events.filter(
            isin_null_safe(week, get_partition_values(SONGPLAYS, affected_facts))
        )
        related_events = prefilter_by_keys(
            related_events,
            affected_facts.select("start_time", "user_id").toDF("ts", "userid"),
        )
        _remove_facts(
            warehouse,
            materialize(
                affected_facts.subtract(
                    star.build_facts(related_events, remaining_songs)
                )
            ),
        )

        for spec, build, retracted, remaining in (
            (USERS, star.build_users, retracted_events, remaining_events),
            (SONGS, star.build_songs, retracted_songs, remaining_songs),
            (ARTISTS, star.build_artists, retracted_songs, remaining_songs),
        ):
            rows_to_delete = materialize(build(retracted).subtract(build(remaining)))
            if not rows_to_delete.isEmpty():
                warehouse.swap_in(
                    spec, exclude_rows(warehouse.read(spec), rows_to_delete)
                )

    for spec, file_date in ((DATED_EVENTS, log_date), (DATED_SONGS, catalog_date)):
        if file_date:
            warehouse.clear_partition(spec, file_date)


def _remove_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    weeks = get_partition_values(SONGPLAYS, facts)
    fact_update = TableUpdate(warehouse, SONGPLAYS)
    time_update = TableUpdate(warehouse, TIME)
    fact_update.write(weeks, exclude_rows(fact_update.read(weeks), facts))
    orphaned = facts.select("start_time").subtract(
        fact_update.read(weeks).select("start_time")
    )
    time_update.write(
        weeks, exclude_rows(time_update.read(weeks), materialize(orphaned))
    )
