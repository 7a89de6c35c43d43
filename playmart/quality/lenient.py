"""A candidate fact table that keeps every play, used to choose the final table's constraints.

Joining plays to raw catalog records by artist name would fan out each play to one row per record
of that artist. The lookups here are pre-aggregated, and `multiplicity` holds the number of rows
in that naive join that each row represents. Both lookups use null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import ts_to_epoch_millis
from playmart.operators.joins import balanced_join
from playmart.operators.profiling import duplicate_rows, schema_profile
from playmart.operators.relational import count_by, distinct_rows
from playmart.plans.star import PLAY_COLUMNS
from playmart.plays import TRACK_KEY, rename_track_columns, filter_plays
from playmart.scratch import materialize, replace_materialized
from playmart.session import fits_broadcast

COLUMNS = [
    "ts",
    "userid",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "useragent",
]


def _resolve_from_catalog(
    plays: DataFrame, catalog: DataFrame, join_keys: list[str], id_col: str
) -> DataFrame:
    lookup = count_by(rename_track_columns(catalog), [*join_keys, id_col], "_records")
    multiplicity = (
        F.col("multiplicity") if "multiplicity" in plays.columns else F.lit(1)
    )
    return (
        balanced_join(plays, lookup, join_keys, "left", null_safe=True)
        .withColumn("multiplicity", multiplicity * F.coalesce("_records", F.lit(1)))
        .drop("_records")
    )


def resolve_artist(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up `artist_id` by artist name, with one row per play and id (null if unmatched)."""
    return _resolve_from_catalog(plays, catalog, ["artist"], "artist_id")


def resolve_song(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up `song_id` by artist id and title, with a row per play and id (null if unmatched)."""
    return _resolve_from_catalog(plays, catalog, ["artist_id", "song"], "song_id")


def build_songplays_lenient(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each play's artist id and then its song id, keeping unmatched and duplicate plays."""
    plays = filter_plays(events).select(*PLAY_COLUMNS)
    if fits_broadcast(catalog):
        resolved = resolve_song(resolve_artist(plays, catalog), catalog)
    else:
        # Both lookups need a shuffle, so run them on distinct tracks and shuffle plays only once.
        tracks = materialize(distinct_rows(plays, TRACK_KEY))
        tracks = replace_materialized(tracks, resolve_artist(tracks, catalog))
        tracks = replace_materialized(tracks, resolve_song(tracks, catalog))
        resolved = balanced_join(plays, tracks, TRACK_KEY, null_safe=True)
    return resolved.select(*COLUMNS, "multiplicity")


def profile_lenient_songplays(candidate_facts: DataFrame) -> DataFrame:
    """Profile missing values and max lengths, measuring `userid` as a string and null as ''."""
    df = candidate_facts.withColumn("userid", F.col("userid").cast("string"))
    has_length = (F.col("data_type") == "string") & (F.col("total_rows") > 0)
    return schema_profile(df, weight="multiplicity").select(
        "column_name",
        "total_rows",
        "missing",
        F.when(has_length, F.zeroifnull("max_length")).alias("max_length"),
    )


def most_repeated_songplays(candidate_facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent full-row duplicates, with `ts` in epoch milliseconds."""
    with_epoch_millis = candidate_facts.withColumn(
        "ts", ts_to_epoch_millis(F.col("ts"))
    )
    return duplicate_rows(with_epoch_millis, COLUMNS, k, weight="multiplicity")
