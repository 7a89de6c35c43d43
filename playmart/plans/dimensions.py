"""Dimensions with unique keys: current users and songs, level history, consolidated artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import argmax
from playmart.operators.ordered import RunningAggregate, with_running_aggregates
from playmart.operators.relational import count_by, not_null, project_rename
from playmart.plans.star import ARTIST_COLUMNS, USER_COLUMNS
from playmart.plays import filter_plays
from playmart.schemas import ARTISTS, SONGS, STAGING_SONGS, USERS
from playmart.scratch import materialize, release, replace_materialized
from playmart.sources.updates import upsert
from playmart.sources.warehouse import Warehouse
from playmart.tables import BY_VERSION, TableSpec, fields

CURRENT_USERS = TableSpec(
    "current_users",
    USERS.fields + fields(last_play="timestamp_ntz"),
    primary_key="user_id",
    partitioning=BY_VERSION,
)

CURRENT_SONGS = TableSpec(
    "current_songs",
    SONGS.fields + fields(first_seen="date", last_seen="date"),
    primary_key="song_id",
    partitioning=BY_VERSION,
)

SONGS_WITHOUT_ID = TableSpec(
    "songs_without_id", STAGING_SONGS.fields + fields(file_date="date")
)

USER_LEVEL_HISTORY = TableSpec(
    "user_level_history",
    fields(
        user_id="bigint",
        version="int",
        level="string",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
    ),
)

CONSOLIDATED_ARTISTS = TableSpec(
    "consolidated_artists",
    ARTISTS.fields + fields(songs="bigint"),
    primary_key="artist_id",
)

# A user's current state is the max struct of these columns: latest play first, then tie-breakers.
_USER_STATE_COLUMNS = ("last_play", "level", "last_name", "first_name", "gender")


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert a delivery into `current_users`, keeping the state from each user's latest play.

    Late-arriving older plays have no effect. Returns the delivery's users with their
    `outcome`: 'inserted', 'updated' if a name, gender or level changed, or 'unchanged'.
    """
    plays = not_null(filter_plays(events), "userid", "ts")
    incoming = materialize(
        project_rename(plays, USER_COLUMNS | {"ts": "last_play"})
        .groupBy("user_id")
        .agg(F.max(F.struct(*_USER_STATE_COLUMNS)).alias("delivered"))
    )
    existing = warehouse.read(CURRENT_USERS).join(incoming, "user_id", "left_semi")
    existing = existing.select(
        "user_id", F.struct(*_USER_STATE_COLUMNS).alias("stored")
    )
    merged = incoming.join(existing, "user_id", "left")
    merged = replace_materialized(
        incoming, merged.withColumn("winner", F.greatest("stored", "delivered"))
    )
    changed = merged.filter("winner IS DISTINCT FROM stored")
    upsert(warehouse, CURRENT_USERS, changed.select("user_id", "winner.*"))

    before, after = (
        F.col(name).dropFields("last_play") for name in ("stored", "winner")
    )
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("updated")
    )
    return merged.select("user_id", outcome.alias("outcome"))


def upsert_songs(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Upsert dated catalog rows into `current_songs`, keeping each song's latest delivered row.

    The upsert is idempotent and independent of delivery order. Rows with a null song id are
    written to `songs_without_id`.
    """
    null_id_rows = (
        catalog.filter(F.isnull("song_id")).select(*SONGS_WITHOUT_ID.columns).distinct()
    )
    warehouse.append(
        SONGS_WITHOUT_ID, null_id_rows.subtract(warehouse.read(SONGS_WITHOUT_ID))
    )

    state = F.struct("last_seen", "title", "artist_id", "year", "duration")
    incoming = materialize(
        not_null(catalog, "song_id")
        .withColumn("last_seen", F.col("file_date"))
        .groupBy("song_id")
        .agg(F.min("file_date").alias("earliest"), F.max(state).alias("delivered"))
    )
    existing = warehouse.read(CURRENT_SONGS).join(incoming, "song_id", "left_semi")
    merged = incoming.join(existing.withColumn("stored", state), "song_id", "left")
    changed = merged.filter(
        "stored IS NULL OR delivered > stored OR earliest < first_seen"
    ).select(
        "song_id",
        F.least("earliest", "first_seen").alias("first_seen"),
        F.greatest("stored", "delivered").alias("winner"),
    )
    changed = replace_materialized(
        incoming, changed.select("song_id", "first_seen", "winner.*")
    )
    upsert(warehouse, CURRENT_SONGS, changed)
    release(changed)


def user_level_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's level; `valid_to` is exclusive.

    If a user has several levels at the same timestamp, the maximum is used.
    """
    levels = (
        not_null(events, "userid", "ts", "level")
        .groupBy(F.col("userid").alias("user_id"), F.col("ts").alias("valid_from"))
        .agg(F.max("level").alias("level"))
    )
    previous = RunningAggregate.max(F.struct("valid_from", "level"))
    changes = (
        with_running_aggregates(
            levels, ["user_id"], ["valid_from"], before={"previous": previous}
        )
        .filter(~F.col("level").eqNullSafe(F.col("previous.level")))
        .drop("previous")
    )
    periods = with_running_aggregates(
        changes,
        ["user_id"],
        ["valid_from"],
        before={"earlier": RunningAggregate.count()},
        after={"valid_to": RunningAggregate.min("valid_from")},
    )
    return periods.withColumns(
        {
            "version": (F.col("earlier") + 1).cast("int"),
            "is_current": F.isnull("valid_to"),
        }
    ).select(*USER_LEVEL_HISTORY.columns)


def consolidate_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent attribute values and `songs` count.

    Empty strings and out-of-range coordinates are ignored, and ties resolve to the smallest value.
    """
    records = not_null(catalog, "artist_id").withColumnsRenamed(ARTIST_COLUMNS)
    validity_rules = {
        ("name",): F.col("name") != "",
        ("location",): F.col("location") != "",
        ("latitude", "longitude"): (F.abs("latitude") <= 90)
        & (F.abs("longitude") <= 180),
    }
    artists = records.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs")
    )
    for columns, is_valid in validity_rules.items():
        most_frequent = (
            count_by(records.filter(is_valid), ["artist_id", *columns], "votes")
            .groupBy("artist_id")
            .agg(*(argmax("votes", *columns)[name].alias(name) for name in columns))
        )
        artists = artists.join(most_frequent, "artist_id", "left")
    return artists.select(*CONSOLIDATED_ARTISTS.columns)


def min_per_key(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return the minimum non-null `attribute` per key, as a lookup that avoids join fan-out."""
    return (
        not_null(df, key, attribute).groupBy(key).agg(F.min(attribute).alias(attribute))
    )
