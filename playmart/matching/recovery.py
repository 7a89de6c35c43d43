"""Fallback catalog matching by duration, normalized text and edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normal_form
from playmart.matching.gaps import count_plays_per_track
from playmart.operators.edit_distance import find_nearest_text
from playmart.operators.joins import balanced_join
from playmart.operators.ordered import (
    RunningAggregate,
    asof_join,
    with_running_aggregates,
)
from playmart.operators.relational import distinct_rows, not_null
from playmart.plays import (
    TRACK_KEY,
    rename_track_columns,
    filter_plays,
    count_catalog_tracks,
)
from playmart.scratch import materialize


def _get_tracks_with_ids(catalog: DataFrame) -> DataFrame:
    return not_null(rename_track_columns(catalog), *TRACK_KEY, "song_id")


def _get_min_song_id(songs: DataFrame, *keys: str) -> DataFrame:
    return songs.groupBy(*keys).agg(F.min("song_id").alias("song_id"))


def _find_unmatched_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return count_plays_per_track(events).join(
        count_catalog_tracks(catalog), TRACK_KEY, "left_anti"
    )


def _finite_or_null(column: str) -> Column:
    return F.when(F.abs(column) < float("inf"), F.col(column))


def match_by_duration(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each matched play to the song id whose duration is closest to the play's length.

    Ties, and plays whose gap cannot be computed, resolve to the smallest id. Each distinct length
    is compared only with the nearest duration on either side, regardless of the number of
    recordings. All recordings are checked only when floating-point rounding gives the next
    duration the same gap.
    """
    songs = _get_tracks_with_ids(catalog).withColumn(
        "seconds", _finite_or_null("duration")
    )
    plays = not_null(filter_plays(events), *TRACK_KEY).select(
        "ts",
        "userid",
        "session_id",
        *TRACK_KEY,
        _finite_or_null("length").alias("seconds"),
    )
    lengths = distinct_rows(plays, [*TRACK_KEY, "seconds"])
    durations = with_running_aggregates(
        _get_min_song_id(not_null(songs, "seconds"), *TRACK_KEY, "seconds"),
        TRACK_KEY,
        ["seconds"],
        before={"shorter": RunningAggregate.max("seconds")},
        after={"longer": RunningAggregate.min("seconds")},
    )
    matched = balanced_join(
        lengths, _get_min_song_id(songs, *TRACK_KEY), TRACK_KEY, costly=True
    )
    neighbours = asof_join(
        matched, durations, TRACK_KEY, "seconds", below="shorter", above="longer"
    )

    def gap_to(duration: Column) -> Column:
        return F.abs(F.col("seconds") - duration)

    def build_candidate(side: str) -> Column:
        gap = gap_to(F.col(side).seconds)
        return F.when(gap.isNotNull(), F.struct(gap.alias("gap"), f"{side}.song_id"))

    best = F.least(build_candidate("shorter"), build_candidate("longer"))
    next_gap = F.least(gap_to(F.col("shorter.shorter")), gap_to(F.col("longer.longer")))
    nearest = materialize(
        neighbours.select(
            *lengths.columns,
            best.gap.alias("gap_seconds"),
            F.coalesce(best.song_id, "song_id").alias("song_id"),
            (next_gap == best.gap).alias("tied"),
        )
    )
    recordings = distinct_rows(songs, [*TRACK_KEY, "duration", "song_id"])
    ties = nearest.filter("tied").drop("song_id").join(recordings, TRACK_KEY)
    ties = ties.filter(gap_to(_finite_or_null("duration")) == F.col("gap_seconds"))
    best_matches = (
        _get_min_song_id(ties, *lengths.columns, "gap_seconds")
        .unionByName(nearest.filter("tied IS NOT TRUE").drop("tied"))
        .select(*lengths.columns, "song_id", "gap_seconds")
    )
    resolved = balanced_join(
        plays, materialize(best_matches), lengths.columns, null_safe=True
    )
    return resolved.drop("seconds")


def match_normalized(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recover unmatched (artist, song) pairs by normalizing case, whitespace and Unicode form.

    Each recovered pair gets the smallest matching `song_id` and the number of `candidates`.
    """
    normalized_keys = {f"{name}_form": normal_form(F.col(name)) for name in TRACK_KEY}
    candidates = (
        _get_tracks_with_ids(catalog)
        .withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(
            F.min("song_id").alias("song_id"),
            F.count_distinct("song_id").alias("candidates"),
        )
    )
    unmatched = _find_unmatched_tracks(events, catalog).withColumns(normalized_keys)
    return balanced_join(
        unmatched, candidates, list(normalized_keys), costly=True
    ).select(*TRACK_KEY, "song_id", "candidates", "plays")


def match_fuzzy_titles(
    events: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find each unmatched song's nearest title by the same artist, within `max_distance` edits."""
    unmatched = materialize(_find_unmatched_tracks(events, catalog))
    titles = materialize(_get_min_song_id(_get_tracks_with_ids(catalog), *TRACK_KEY))
    return (
        find_nearest_text(unmatched, titles, ["artist"], "song", max_distance)
        .join(unmatched, TRACK_KEY)
        .join(titles.withColumnRenamed("song", "nearest"), ["artist", "nearest"])
        .select(
            *TRACK_KEY, F.col("nearest").alias("title"), "song_id", "distance", "plays"
        )
    )
