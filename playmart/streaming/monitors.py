"""Streaming metrics: hourly top songs and the share of plays with no catalog match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.aggregates import total
from playmart.functions.times import hour_start
from playmart.operators.relational import count_by, not_null, top_k_per_group
from playmart.plays import TRACK_KEY, filter_plays, count_catalog_tracks
from playmart.scratch import materialize
from playmart.sources.updates import TableUpdate
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import start
from playmart.tables import Partitioning, TableSpec, fields

HOURLY_SONG_COUNTS = TableSpec(
    "hourly_song_counts",
    fields(hour_start="timestamp_ntz", artist="string", song="string", plays="bigint"),
    partitioning=Partitioning.by_day("hour_start"),
)

HOURLY_TOP_SONGS = TableSpec(
    "hourly_top_songs",
    fields(
        hour_start="timestamp_ntz",
        place="int",
        artist="string",
        song="string",
        plays="bigint",
    ),
    partitioning=Partitioning.by_day("hour_start"),
)

LATE_PLAYS = TableSpec(
    "late_plays",
    fields(
        ts="timestamp_ntz",
        userid="bigint",
        artist="string",
        song="string",
        file_date="date",
    ),
    # A retried batch overwrites its own partition, which makes the write idempotent.
    partitioning=Partitioning("batch_id", "bigint"),
)

MATCH_WINDOWS = TableSpec(
    "match_windows",
    fields(window_start="timestamp_ntz", plays="bigint", unmatched="bigint"),
    partitioning=Partitioning("year", "int", "year(window_start)"),
)


def stream_hourly_top_songs(
    events: DataFrame,
    warehouse: Warehouse,
    k: int = 3,
    max_lag_days: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `k` most played songs per hour in `hourly_top_songs`.

    Plays delivered more than `max_lag_days` after their event date go to `late_plays` instead.
    Unlike a watermark, this rule does not depend on micro-batch boundaries.
    """
    is_late = F.datediff("file_date", F.to_date("ts")) > max_lag_days

    def update_top_songs(plays: DataFrame, batch_id: int) -> None:
        warehouse.overwrite_partition(LATE_PLAYS, batch_id, plays.filter(is_late))
        hour = hour_start("ts").alias("hour_start")
        counts = materialize(
            count_by(plays.filter(~is_late), [hour, *TRACK_KEY], "plays")
        )
        update = TableUpdate(warehouse, HOURLY_SONG_COUNTS, str(batch_id))
        days = update.add_counts(counts, ["hour_start", *TRACK_KEY])
        top_songs = top_k_per_group(
            update.read(days), ["hour_start"], "plays", k, TRACK_KEY
        )
        warehouse.overwrite(HOURLY_TOP_SONGS, top_songs)

    plays = not_null(filter_plays(events), "ts", *TRACK_KEY).select(*LATE_PLAYS.columns)
    return start(plays, warehouse, HOURLY_TOP_SONGS.name, update_top_songs, every)


def stream_match_monitor(
    events: DataFrame,
    warehouse: Warehouse,
    catalog: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Count total and unmatched plays in `match_windows` per 24-hour window, sliding by 6 hours."""
    catalog_tracks = count_catalog_tracks(catalog)

    def update_windows(plays: DataFrame, batch_id: int) -> None:
        hourly_counts = count_by(
            plays, [hour_start("ts").alias("hour"), *TRACK_KEY], "plays"
        )
        window = F.window("hour", "24 hours", "6 hours")
        counts = (
            hourly_counts.join(catalog_tracks, TRACK_KEY, "left")
            .groupBy(window.start.alias("window_start"))
            .agg(
                total("plays").alias("plays"),
                total("plays", F.isnull("catalog_rows")).alias("unmatched"),
            )
        )
        update = TableUpdate(warehouse, MATCH_WINDOWS, str(batch_id))
        update.add_counts(materialize(counts), ["window_start"])

    plays = not_null(filter_plays(events), "ts").select("ts", *TRACK_KEY)
    return start(plays, warehouse, MATCH_WINDOWS.name, update_windows, every)


def unmatched_rates(warehouse: Warehouse) -> DataFrame:
    """Return the windows recorded so far, each with its `unmatched_share`."""
    share = F.col("unmatched") / F.col("plays")
    return warehouse.read(MATCH_WINDOWS).withColumn("unmatched_share", share)
