"""The two staging tables and the five tables of the star schema."""

from playmart.tables import Field, Partitioning, TableSpec

STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Field("artist", "string", width=255),
        Field("auth", "string", width=15),
        Field("firstname", "string", width=25),
        Field("gender", "string", width=1),
        Field("iteminsession", "int"),
        Field("lastname", "string", width=25),
        Field("length", "double"),
        Field("level", "string", width=5),
        Field("location", "string", width=50),
        Field("method", "string", width=10),
        Field("page", "string", width=20),
        Field("registration", "double"),
        Field("session_id", "bigint"),
        Field("song", "string", width=255),
        Field("status", "int"),
        Field("ts", "timestamp_ntz"),
        Field("useragent", "string", width=255),
        Field("userid", "bigint"),
    ),
    distribution_key="ts",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Field("artist_id", "string", width=25),
        Field("artist_latitude", "double"),
        Field("artist_location", "string", width=255),
        Field("artist_longitude", "double"),
        Field("artist_name", "string", width=255),
        Field("duration", "double"),
        Field("num_songs", "int"),
        Field("song_id", "string", width=25),
        Field("title", "string", width=255),
        Field("year", "int"),
    ),
    distribution_key="artist_id",
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz", required=True, foreign_table="time"),
        Field("user_id", "bigint", required=True, foreign_table="users"),
        Field("level", "string", required=True, width=5),
        Field("song_id", "string", width=25, foreign_table="songs"),
        Field("artist_id", "string", width=25, foreign_table="artists"),
        Field("session_id", "bigint", required=True),
        Field("location", "string", required=True, width=50),
        Field("user_agent", "string", required=True, width=255),
    ),
    primary_key="songplay_id",
    distribution_key="song_id",
    sort_keys=("user_id", "artist_id", "start_time"),
    partitioning=Partitioning.by_week("start_time"),
)

USERS = TableSpec(
    "users",
    (
        Field("user_id", "bigint", required=True),
        Field("first_name", "string", required=True, width=25),
        Field("last_name", "string", required=True, width=25),
        Field("gender", "string", required=True, width=1),
        Field("level", "string", required=True, width=5),
    ),
    primary_key="user_id",
    distribution_key="user_id",
    sort_keys=("user_id",),
)

SONGS = TableSpec(
    "songs",
    (
        Field("song_id", "string", required=True, width=25),
        Field("title", "string", width=255),
        Field("artist_id", "string", required=True, width=25),
        Field("year", "int", required=True),
        Field("duration", "double", required=True),
    ),
    primary_key="song_id",
    distribution_key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    (
        Field("artist_id", "string", required=True, width=25),
        Field("name", "string", required=True, width=255),
        Field("location", "string", width=255),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    primary_key="artist_id",
    distribution_key="artist_id",
)

TIME = TableSpec(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", "int", required=True),
        Field("day", "int", required=True),
        Field("week", "int", required=True),
        Field("month", "int", required=True),
        Field("year", "int", required=True),
        Field("weekday", "int", required=True),
    ),
    primary_key="start_time",
    distribution_key="start_time",
    sort_keys=("start_time",),
    partitioning=SONGPLAYS.partitioning,
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Listed in load order.
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES

# A fact consists of all songplays columns except the surrogate key.
FACT_FIELDS = SONGPLAYS.fields[1:]
FACT_COLUMNS = SONGPLAYS.columns[1:]
