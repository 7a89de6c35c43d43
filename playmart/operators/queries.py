"""Predefined queries on a data directory, for inspecting one operator's output at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import plays
from playmart.functions import text, times
from playmart.operators import joins, ordered, profiling, relational
from playmart.plans import star
from playmart.schemas import FACT_COLUMNS, STAGING_EVENTS
from playmart.sources.dataset import Dataset


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged events to song plays."""
    return plays.filter_plays(Dataset(spark, data_dir).events())


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user columns of each play, renamed to match the users dimension."""
    return relational.project_rename(filter_plays(spark, data_dir), star.USER_COLUMNS)


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to all matching catalog songs, before deduplication."""
    return star.matched_plays(*Dataset(spark, data_dir).staging())


def lookup_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the facts with the title, year and duration of every version of their song."""
    events, catalog = Dataset(spark, data_dir).staging()
    facts = star.build_facts(events, catalog)
    return joins.lookup_dimension(
        facts, star.build_songs(catalog), "song_id", costly=True
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts of known users to every version of their user and song."""
    events, catalog = Dataset(spark, data_dir).staging()
    dimensions = [
        (star.build_users(events), ["user_id"], "inner"),
        (star.build_songs(catalog), ["song_id"], "left"),
    ]
    return joins.star_join(star.build_facts(events, catalog), dimensions, costly=True)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of user, location and user agent."""
    events = Dataset(spark, data_dir).events()
    return relational.distinct_rows(events, ["userid", "location", "useragent"])


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events with a non-null user ID per level and page."""
    events = Dataset(spark, data_dir).events()
    return relational.count_by(
        events, ["level", "page"], "user_events", counted="userid"
    )


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all locations in descending order of play count."""
    counts = profiling.value_counts(filter_plays(spark, data_dir), "location", "plays")
    return relational.sort_by_count(counts, "plays", ["location"])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by play count."""
    counts = profiling.value_counts(filter_plays(spark, data_dir), "userid", "plays")
    return relational.top_k(counts, "plays", 10, ["userid"])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest staged events."""
    events = Dataset(spark, data_dir).events().drop("file_date")
    return relational.preview(events, order_by=["ts", *events.drop("ts").columns])


def preview_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the staged catalog, ordered by song ID."""
    catalog = Dataset(spark, data_dir).catalog().drop("file_date")
    return relational.preview(
        catalog, order_by=["song_id", *catalog.drop("song_id").columns]
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the facts in time order, so that the keys are deterministic."""
    facts = star.build_facts(*Dataset(spark, data_dir).staging())
    return ordered.surrogate_key(facts, "songplay_id", order_by=FACT_COLUMNS)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged events (with file dates) and the incoming batch (with file paths)."""
    dataset = Dataset(spark, data_dir)
    return relational.union_batches([dataset.events(), dataset.delivered_events()])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per user agent."""
    return profiling.value_counts(Dataset(spark, data_dir).events(), "useragent")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the plays."""
    return profiling.null_counts(
        filter_plays(spark, data_dir).select(*STAGING_EVENTS.columns)
    )


def max_string_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum length of each string column of the plays."""
    return profiling.max_string_lengths(filter_plays(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the users dimension's columns: position, type, missing values and maximum length."""
    return profiling.schema_profile(star.build_users(Dataset(spark, data_dir).events()))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated song records in the staged catalog."""
    catalog = Dataset(spark, data_dir).catalog()
    return profiling.duplicate_rows(catalog, ["song_id", "title", "artist_id", "year"])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the users dimension to strings, replacing missing values with ''."""
    return relational.fill_missing(star.build_users(Dataset(spark, data_dir).events()))


def epoch_millis_to_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each user's registration times to timestamps, or null if missing or out of range."""
    millis = F.col("registration")
    valid_millis = F.when(
        millis.between(times.MIN_EPOCH_MILLIS, times.MAX_EPOCH_MILLIS), F.floor(millis)
    )
    registered_at = times.epoch_millis_to_ts(valid_millis).alias("registered_at")
    return relational.distinct_rows(
        Dataset(spark, data_dir).events(), ["userid", registered_at]
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar fields from each distinct play timestamp, with or without a catalog match."""
    timestamps = relational.distinct_rows(filter_plays(spark, data_dir), ["ts"])
    return timestamps.withColumns(times.calendar_parts("ts"))


def coalesce_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays per logged song title, grouping missing titles under ''."""
    title = text.coalesce_label("song").alias("song")
    return relational.count_by(filter_plays(spark, data_dir), [title], "plays")


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog records by title length."""
    length = text.string_length("title").alias("title_length")
    return relational.count_by(Dataset(spark, data_dir).catalog(), [length], "records")


def row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a composite string key for each catalog record."""
    key = text.row_key(["song_id", "title", "artist_id", "year"]).alias("row_key")
    return Dataset(spark, data_dir).catalog().select("file_date", key)
