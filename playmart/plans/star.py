"""Build the five star schema tables from the staged event log and song catalog.

Each table is deduplicated on all of its columns, not on its key. A user seen as both free and
paid therefore has two rows in `users`, and a corrected song has two in `songs`. The jobs in
`playmart.plans.dimensions` build variants with unique keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import calendar_parts
from playmart.operators.ordered import surrogate_key
from playmart.operators.relational import distinct_rows, project_rename
from playmart.operators.text_codes import DictionaryEncoder
from playmart.plays import filter_plays, match_catalog
from playmart.schemas import ARTISTS, FACT_COLUMNS, SONGPLAYS, SONGS, TIME, USERS
from playmart.tables import TableSpec

# Mappings from staging column names to star schema column names.
PLAY_COLUMNS = {
    "ts": "start_time",
    "userid": "user_id",
    "level": "level",
    "artist": "artist",
    "song": "song",
    "session_id": "session_id",
    "location": "location",
    "useragent": "user_agent",
}
USER_COLUMNS = {
    "userid": "user_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "gender": "gender",
    "level": "level",
}
ARTIST_COLUMNS = {
    "artist_id": "artist_id",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}

# Highly repetitive string columns that account for most of a fact row's size.
DICTIONARY_ENCODED_COLUMNS = ("level", "location", "user_agent")


def _select_plays(events: DataFrame, *extra_cols: str) -> DataFrame:
    return project_rename(
        filter_plays(events), PLAY_COLUMNS | dict(zip(extra_cols, extra_cols))
    )


def matched_plays(events: DataFrame, catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the fact columns and `extra_cols` for each catalog match, keeping duplicates."""
    return match_catalog(_select_plays(events, *extra_cols), catalog).select(
        *FACT_COLUMNS, *extra_cols
    )


def build_fact_encoder(events: DataFrame) -> DictionaryEncoder:
    """Build a dictionary encoder from `events` for the fact table's repetitive string columns."""
    return DictionaryEncoder(_select_plays(events), DICTIONARY_ENCODED_COLUMNS)


def build_facts(
    events: DataFrame,
    catalog: DataFrame,
    columns: Sequence[str] = (),
    codes: DictionaryEncoder | None = None,
    **min_cols: str,
) -> DataFrame:
    """Build the fact rows without the surrogate key, which reports do not need.

    A play that matches two song ids produces two rows; plays that differ only in columns outside
    the fact table are deduplicated. `min_cols` adds columns, each the minimum of an event column.
    `columns` returns the distinct values of just those columns, to avoid shuffling the rest.
    Pass an existing `build_fact_encoder` result as `codes` to reuse it.
    """
    if columns:
        return distinct_rows(matched_plays(events, catalog), columns)
    plays = _select_plays(events, *min_cols.values())
    codes = codes or build_fact_encoder(events)
    dedupe_keys = [name for name in FACT_COLUMNS if name in plays.columns] + codes.added
    agg_exprs = [F.min(column).alias(name) for name, column in min_cols.items()]
    facts = match_catalog(codes.shorten(plays), catalog, dedupe_keys, agg_exprs)
    # Sort each user's identical strings together so they compress better in downstream shuffles.
    sort_key = F.xxhash64("user_id", "location", "user_agent", *codes.added)
    return codes.restore(facts.sortWithinPartitions(sort_key)).select(
        *FACT_COLUMNS, *min_cols
    )


def build_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table with a gapless surrogate key starting at 1."""
    return surrogate_key(build_facts(events, catalog), "songplay_id")


def build_users(events: DataFrame) -> DataFrame:
    """Return the distinct user records from all plays, including those with no catalog match."""
    return project_rename(filter_plays(events), USER_COLUMNS).distinct()


def build_songs(catalog: DataFrame) -> DataFrame:
    """Return every distinct version of each song, including unplayed songs."""
    return distinct_rows(catalog, SONGS.columns)


def build_artists(catalog: DataFrame) -> DataFrame:
    """Return every distinct version of each artist."""
    return project_rename(catalog, ARTIST_COLUMNS).distinct()


def build_time(songplays: DataFrame) -> DataFrame:
    """Return the calendar fields for each distinct timestamp in the fact table."""
    return distinct_rows(songplays, ["start_time"]).withColumns(
        calendar_parts("start_time")
    )


def build_star(
    events: DataFrame,
    catalog: DataFrame,
    store: Callable[[TableSpec, DataFrame], DataFrame] = lambda spec, df: df,
) -> dict[TableSpec, DataFrame]:
    """Build all five tables. The `store` callback can write each one and return the stored data."""
    songplays = store(SONGPLAYS, build_songplays(events, catalog))
    return {
        SONGPLAYS: songplays,
        USERS: store(USERS, build_users(events)),
        SONGS: store(SONGS, build_songs(catalog)),
        ARTISTS: store(ARTISTS, build_artists(catalog)),
        TIME: store(TIME, build_time(songplays)),
    }
