"""Song and artist popularity reports, built from the star schema.

Facts are aggregated before dimension joins, so a popular song enters each join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.text import coalesce_label
from playmart.functions.times import week_start, weekday
from playmart.operators.joins import balanced_join, lookup_dimension
from playmart.operators.ordered import RunningAggregate, with_running_aggregates
from playmart.operators.relational import (
    count_by,
    distinct_rows,
    not_null,
    sort_by_count,
    top_k_per_group,
    union_batches,
)
from playmart.plans.dimensions import min_per_key
from playmart.scratch import materialize
from playmart.session import fits_broadcast


def _plays_per_title(
    song_counts: DataFrame, songs: DataFrame, *group_cols: str
) -> DataFrame:
    version_counts = count_by(songs, ["song_id", "title"], "versions")
    if fits_broadcast(version_counts):
        with_titles = song_counts.join(version_counts, "song_id", "left")
    else:
        # The catalog side can be skewed here, since one song id may have many titles.
        song_counts = materialize(song_counts)
        unmatched = song_counts.join(
            distinct_rows(songs, ["song_id"]), "song_id", "left_anti"
        )
        with_titles = union_batches(
            [balanced_join(version_counts, song_counts, ["song_id"]), unmatched]
        )
    counts = with_titles.groupBy(
        *group_cols, coalesce_label("title").alias("song")
    ).agg(F.sum(F.col("plays") * F.coalesce("versions", F.lit(1))).alias("play_count"))
    return sort_by_count(counts, "play_count", [*group_cols, "song"])


def top_songs(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays with a non-null user id per title, most played first.

    This matches a plain star join: songs that share a title are grouped together, and a play
    counts once for each matching row in `songs`.
    """
    return _plays_per_title(
        count_by(songplays, ["song_id"], "plays", counted="user_id"), songs
    )


def top_songs_by_gender(
    songplays: DataFrame, users: DataFrame, songs: DataFrame
) -> DataFrame:
    """Count plays per gender and title, sorted globally with the most played first.

    As in a plain star join, a play counts once for each matching row in `users`.
    `top_songs_within_gender` counts each play only once.
    """
    user_versions = count_by(users, ["user_id", "gender"], "states")
    song_counts = (
        balanced_join(
            songplays.select("user_id", "song_id"),
            user_versions,
            ["user_id"],
            costly=True,
        )
        .groupBy("gender", "song_id")
        .agg(F.sum("states").alias("plays"))
    )
    return _plays_per_title(song_counts, songs, "gender")


def top_songs_within_gender(
    songplays: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most played song ids per gender, using each user's minimum gender value."""
    plays = not_null(songplays, "user_id", "song_id").select("user_id", "song_id")
    genders = min_per_key(users, "user_id", "gender")
    plays_with_gender = lookup_dimension(plays, genders, "user_id", costly=True)
    counts = count_by(plays_with_gender, ["gender", "song_id"], "plays")
    return top_k_per_group(counts, ["gender"], "plays", k, ["song_id"]).select(
        "gender", "place", "song_id", "plays"
    )


def top_artists(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Rank played artists by plays, with listener and song counts and share. Ties share a rank."""
    counts = materialize(
        not_null(songplays, "artist_id")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.count_distinct("song_id").alias("songs"),
        )
    )
    histogram = counts.groupBy("plays").agg(
        F.count("*").alias("artists"), F.sum("plays").alias("tier_plays")
    )
    histogram = with_running_aggregates(
        histogram,
        [],
        ["plays"],
        before={"plays_below": RunningAggregate.sum("tier_plays")},
        after={
            "plays_above": RunningAggregate.sum("tier_plays"),
            "ahead": RunningAggregate.sum("artists"),
        },
    )
    total_plays = F.col("plays_below") + F.col("tier_plays") + F.col("plays_above")
    ranks = histogram.select(
        "plays",
        (F.col("ahead") + 1).alias("play_rank"),
        (F.col("plays") / total_plays).alias("play_share"),
    )
    return (
        balanced_join(counts, ranks, ["plays"], costly=True)
        .join(min_per_key(artists, "artist_id", "name"), "artist_id", "left")
        .select(
            "artist_id",
            "name",
            "plays",
            "listeners",
            "songs",
            "play_rank",
            "play_share",
        )
    )


def weekly_song_chart(songplays: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most played song ids per week, with prior week's rank and weeks on chart."""
    plays = not_null(songplays, "start_time", "song_id")
    counts = count_by(
        plays, [week_start("start_time").alias("week_start"), "song_id"], "plays"
    )
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(song_window)) == 7
    )
    return top_k_per_group(counts, ["week_start"], "plays", k, ["song_id"]).select(
        "week_start",
        "place",
        "song_id",
        "plays",
        F.when(is_consecutive_week, F.lag("place").over(song_window)).alias(
            "previous_place"
        ),
        F.row_number().over(song_window).alias("weeks_on_chart"),
    )


def plays_cube(songplays: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners by level, weekday and hour, with all subtotals.

    `rolled_up` is the grouping id bitmask: 4 if level is rolled up, 2 for weekday and 1 for hour.
    """
    time_cols = [
        weekday("start_time").alias("weekday"),
        F.hour("start_time").alias("hour"),
    ]
    return (
        count_by(songplays, ["level", *time_cols, "user_id"], "plays")
        .cube("level", "weekday", "hour")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .select("rolled_up", "level", "weekday", "hour", "plays", "listeners")
    )


def known_release_years(songs: DataFrame) -> DataFrame:
    """Return the latest release year per song id, or null if its only year is 0 (unknown)."""
    return (
        not_null(songs, "song_id")
        .groupBy("song_id")
        .agg(F.max(F.when(F.col("year") > 0, F.col("year"))).alias("known_year"))
    )


def catalog_reach_by_decade(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count all songs and songs played at least once, per release decade."""
    year = F.col("known_year")
    return (
        known_release_years(songs)
        .join(count_by(songplays, ["song_id"], "plays"), "song_id", "left")
        .groupBy((year - year % 10).alias("decade"))
        .agg(
            F.count("*").alias("songs"),
            F.count("plays").alias("played_songs"),
            total("plays").alias("plays"),
        )
        .withColumn("played_share", F.col("played_songs") / F.col("songs"))
    )
