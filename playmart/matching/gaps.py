"""Report where the exact join between the event log and catalog drops or duplicates plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import balanced_join
from playmart.operators.relational import count_by, distinct_rows, not_null
from playmart.plays import (
    TRACK_KEY,
    rename_track_columns,
    filter_plays,
    count_catalog_tracks,
    select_non_null_plays,
)


def count_plays_per_track(events: DataFrame) -> DataFrame:
    return count_by(select_non_null_plays(events, *TRACK_KEY), TRACK_KEY, "plays")


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each unmatched (artist, song) with the reason, play count and listener count."""
    plays = filter_plays(events).select(*TRACK_KEY, "userid")
    unmatched = (
        balanced_join(plays, count_catalog_tracks(catalog), TRACK_KEY, "left_anti")
        .groupBy(*TRACK_KEY)
        .agg(F.count("*").alias("plays"), F.count_distinct("userid").alias("listeners"))
    )
    known_artists = count_by(rename_track_columns(catalog), ["artist"], "records")
    reason = (
        F.when(F.isnull("artist") | F.isnull("song"), "missing_text")
        .when(F.isnull("records"), "unknown_artist")
        .otherwise("unknown_title")
    )
    return balanced_join(
        unmatched, known_artists, ["artist"], "left", costly=True
    ).select(*TRACK_KEY, reason.alias("reason"), "plays", "listeners")


def ambiguous_catalog_entries(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each (artist_name, title) with multiple song ids, and how many plays it fans out."""
    song_ids = distinct_rows(
        not_null(rename_track_columns(catalog), *TRACK_KEY, "song_id"),
        [*TRACK_KEY, "song_id"],
    )
    ambiguous = (
        song_ids.groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("song_ids"),
            F.min("song_id").alias("first_song_id"),
            F.max("song_id").alias("last_song_id"),
        )
        .filter(F.col("song_ids") > 1)
    )
    return (
        ambiguous.join(count_plays_per_track(events), TRACK_KEY, "left")
        .fillna({"plays": 0})
        .withColumnsRenamed({"artist": "artist_name", "song": "title"})
    )
