"""Filter song play events and join them to the song catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import KeyDistribution, balanced_join
from playmart.operators.relational import count_by, distinct_rows, not_null
from playmart.scratch import materialize
from playmart.session import fits_broadcast, tasks_for

# Values of the `page` column that the jobs use to classify events.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
CONFIRM_UPGRADE_PAGE = "ConfirmUpgrade"
CLOSE_ACCOUNT_PAGE = "CloseAccount"

# The event log identifies a song only by artist name and title.
TRACK_KEY = ["artist", "song"]

# The app reuses session ids across accounts.
SESSION_KEY = ["userid", "session_id"]

_CATALOG_ID_COLUMNS = ["song_id", "artist_id"]


def is_play(page: str = PLAY_PAGE) -> Column:
    return F.col("page") == page


def filter_plays(events: DataFrame, page: str = PLAY_PAGE) -> DataFrame:
    """Return the song play events. The page must match exactly; null pages are excluded."""
    return events.filter(is_play(page))


def select_non_null_plays(events: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from the plays where all of them are non-null, keeping duplicates."""
    return not_null(filter_plays(events), *columns).select(*columns)


def rename_track_columns(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's artist name and title columns to match the event log."""
    return catalog.withColumnsRenamed({"artist_name": "artist", "title": "song"})


def count_catalog_tracks(catalog: DataFrame) -> DataFrame:
    """Count the catalog records per non-null (artist, song) as `catalog_rows`."""
    return count_by(
        not_null(rename_track_columns(catalog), *TRACK_KEY), TRACK_KEY, "catalog_rows"
    )


def match_catalog(
    plays: DataFrame,
    catalog: DataFrame,
    dedupe_keys: Sequence[str] = (),
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Join each play to every (song_id, artist_id) with exactly the same artist and title.

    Unmatched plays are dropped. Duplicate catalog records match only once.

    With `dedupe_keys`, matches are deduplicated on those columns and both ids, and the result
    contains only these columns and `agg_exprs`. The join and deduplication then share one shuffle.
    """
    tracks = rename_track_columns(catalog).select(*TRACK_KEY, *_CATALOG_ID_COLUMNS)
    distinct_tracks = tracks.distinct()
    if not dedupe_keys:
        return balanced_join(plays, distinct_tracks, TRACK_KEY)

    def deduplicate(matches: DataFrame, *partition_cols: str) -> DataFrame:
        keys = [*partition_cols, *dedupe_keys, *_CATALOG_ID_COLUMNS]
        df = (
            matches.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else distinct_rows(matches, keys)
        )
        return df.drop(*partition_cols)

    if fits_broadcast(distinct_tracks):
        return deduplicate(balanced_join(plays, distinct_tracks, TRACK_KEY))

    # Ids listed under multiple track keys can produce duplicates across partitions.
    id_hash = F.xxhash64(*_CATALOG_ID_COLUMNS)
    track_hash = F.xxhash64(*TRACK_KEY)
    per_id = not_null(rename_track_columns(catalog), *TRACK_KEY).groupBy(
        id_hash.alias("_ids")
    )
    per_id = per_id.agg((F.min(track_hash) != F.max(track_hash)).alias("several"))
    multi_key_ids = materialize(per_id.filter("several").select("_ids"))
    distribution = KeyDistribution(
        not_null(plays, *TRACK_KEY), TRACK_KEY, max(map(tasks_for, (plays, catalog)))
    )
    single_key_matches, multi_key_matches = (
        distribution.gather(
            tracks.join(multi_key_ids, id_hash == F.col("_ids"), how),
            dedupe_keys,
            "_salt",
        )
        for how in ("left_anti", "left_semi")
    )
    locally_deduped = deduplicate(single_key_matches, *TRACK_KEY, "_salt")
    # Re-alias the columns so both union branches have the same plan for plays and share a shuffle.
    return locally_deduped.toDF(*locally_deduped.columns).union(
        deduplicate(multi_key_matches)
    )
