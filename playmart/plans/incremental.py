"""Incremental jobs that load one delivery at a time and handle late data, duplicates and reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.operators.joins import join_on, prefilter_by_keys, exclude_rows
from playmart.operators.relational import count_by, distinct_rows, union_batches
from playmart.operators.text_codes import DictionaryEncoder
from playmart.plans import star
from playmart.plays import TRACK_KEY, rename_track_columns, select_non_null_plays
from playmart.schemas import (
    ARTISTS,
    FACT_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playmart.scratch import materialize, temporary_results
from playmart.session import TABLE_COMPRESSION, fits_broadcast
from playmart.sources.staging import Source, staging_new_files
from playmart.sources.updates import TableUpdate
from playmart.sources.warehouse import Warehouse, get_partition_values
from playmart.tables import Partitioning, TableSpec, fields

DAILY_SONGPLAYS = TableSpec(
    "daily_songplays",
    SONGPLAYS.fields + fields(first_file_date="date"),
    primary_key="songplay_id",
    partitioning=Partitioning.by_day("start_time"),
)

DAILY_SONG_COUNTS = TableSpec(
    "daily_song_counts",
    fields(
        play_date="date",
        artist="string",
        song="string",
        plays="bigint",
        last_delivery="string",
        added_plays="bigint",
    ),
    partitioning=Partitioning("play_date", "date"),
)

# Partitions smaller than this fraction of a delivery's largest one are treated as late data.
_LATE_ROW_FRACTION = 0.1


def _find_duplicate_candidates(
    warehouse: Warehouse, spec: TableSpec, facts: DataFrame
) -> DataFrame:
    """Return a superset of the existing rows that match a row in `facts`.

    The larger a delivery, the more old partitions its late rows touch. Those partitions are
    prefiltered so that a few late rows do not cause all of their facts to be shuffled.
    """
    partition_col = spec.partitioning.value.cast("string")
    counts = dict(facts.groupBy(partition_col).count().collect())
    threshold = _LATE_ROW_FRACTION * max(counts.values(), default=0)
    late_partitions = [
        name for name, count in counts.items() if name is not None and count < threshold
    ]
    existing = warehouse.read(
        spec, [name for name in counts if name not in late_partitions]
    )
    if not late_partitions:
        return existing
    late_facts = facts.filter(partition_col.isin(late_partitions)).select(*FACT_COLUMNS)
    return existing.union(
        prefilter_by_keys(warehouse.read(spec, late_partitions), late_facts)
    )


def _append_new_facts(
    warehouse: Warehouse,
    spec: TableSpec,
    facts: DataFrame,
    partitions: list,
    encoder: DictionaryEncoder,
) -> DataFrame:
    """Assign ids to the `facts` not already in the table, append them, and read them back.

    Duplicates share a start time, so only the facts' own `partitions` are scanned.
    """
    if fits_broadcast(facts):
        existing = warehouse.read(spec, partitions).select(*FACT_COLUMNS)
        existing = join_on(existing, facts, FACT_COLUMNS, "left_semi", null_safe=True)
        new_facts = join_on(facts, existing, FACT_COLUMNS, "left_anti", null_safe=True)
    else:
        existing = _find_duplicate_candidates(warehouse, spec, facts).select(
            *FACT_COLUMNS
        )
        new_facts = exclude_rows(facts, existing, encoder)
    first_id = warehouse.append_numbered(spec, new_facts)
    return warehouse.read(spec, partitions).filter(F.col("songplay_id") >= first_id)


def merge_songplays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Insert the facts from `events` that are not already in `daily_songplays`, and return them.

    Existing facts and their ids are never rewritten, and only the daily partitions that the
    delivery affects are read.
    """
    with temporary_results(warehouse.spark):
        encoder = star.build_fact_encoder(events)
        facts = star.build_facts(
            events, catalog, codes=encoder, first_file_date="file_date"
        )
        facts = materialize(facts, TABLE_COMPRESSION)
        days = get_partition_values(DAILY_SONGPLAYS, facts)
        return _append_new_facts(warehouse, DAILY_SONGPLAYS, facts, days, encoder)


def _append_missing(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, partitions: list | None = None
) -> None:
    warehouse.append(
        spec, df.select(*spec.columns).subtract(warehouse.read(spec, partitions))
    )


def _add_facts(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Append missing `songplays` and `time` rows, reading only the affected weekly partitions."""
    encoder = star.build_fact_encoder(events)
    facts = materialize(star.build_facts(events, catalog, codes=encoder))
    weeks = get_partition_values(SONGPLAYS, facts)
    _append_missing(warehouse, TIME, star.build_time(facts), weeks)
    return _append_new_facts(warehouse, SONGPLAYS, facts, weeks, encoder)


def add_events_to_star(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Append missing star schema rows for `events` before they are staged; return the new facts."""
    with temporary_results(warehouse.spark):
        _append_missing(warehouse, USERS, star.build_users(events))
        return _add_facts(warehouse, events, warehouse.read(STAGING_SONGS))


def add_songs_to_star(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Append missing star schema rows for `catalog` before it is staged; return the new facts.

    `songplays` must be up to date with staging, so that only new catalog entries need matching.
    """
    entry_columns = ["artist_name", "title", "song_id", "artist_id"]
    with temporary_results(warehouse.spark):
        _append_missing(warehouse, SONGS, star.build_songs(catalog))
        _append_missing(warehouse, ARTISTS, star.build_artists(catalog))
        staged_entries = distinct_rows(warehouse.read(STAGING_SONGS), entry_columns)
        new_entries = materialize(
            distinct_rows(catalog, entry_columns).subtract(staged_entries)
        )
        events = warehouse.read(STAGING_EVENTS)
        if not fits_broadcast(new_entries):
            events = prefilter_by_keys(
                events, rename_track_columns(new_entries).select(*TRACK_KEY)
            )
        return _add_facts(warehouse, events, new_entries)


STAR_UPDATES = {STAGING_EVENTS: add_events_to_star, STAGING_SONGS: add_songs_to_star}


def backfill_late_catalog(warehouse: Warehouse, source: Source) -> DataFrame:
    """Backfill facts for staged plays whose catalog entry arrived late; return the appended facts.

    The delivery is staged last, so a rerun after a failure still sees its entries as new and
    appends any missing rows. Files already staged by any load are skipped.
    """
    with staging_new_files(warehouse, source) as catalog:
        return add_songs_to_star(warehouse, catalog)


def merge_log(warehouse: Warehouse, source: Source) -> DataFrame:
    """Merge a log delivery into a loaded warehouse; return the appended facts.

    Unlike the `append` load, this skips files that are already staged and adds only rows missing
    from the star schema. Together with `backfill_late_catalog` it is equivalent to a full rebuild.
    """
    with staging_new_files(warehouse, source) as events:
        return add_events_to_star(warehouse, events)


def refresh_daily_song_counts(
    warehouse: Warehouse, events: DataFrame, delivery_id: str
) -> None:
    """Add a delivery's plays to the daily counts, rewriting only the affected partitions.

    The job is idempotent per `delivery_id`. Each partition records the last delivery that updated
    it and how many plays that delivery added.
    """
    update = TableUpdate(warehouse, DAILY_SONG_COUNTS, delivery_id)
    if update.applied:
        return
    plays = select_non_null_plays(events, "ts", *TRACK_KEY)
    new_counts = materialize(
        count_by(plays, [F.to_date("ts").alias("play_date"), *TRACK_KEY], "plays")
    )
    days = get_partition_values(DAILY_SONG_COUNTS, new_counts)
    existing_counts = update.read(days).drop("added_plays")
    merged = (
        union_batches(
            [existing_counts, new_counts.withColumn("added_plays", F.col("plays"))]
        )
        .groupBy("play_date", *TRACK_KEY)
        .agg(total("plays").alias("plays"), total("added_plays").alias("added_plays"))
    )
    update.write(days, merged.withColumn("last_delivery", F.lit(delivery_id)))
