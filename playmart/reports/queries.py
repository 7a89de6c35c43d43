"""Predefined reports over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.relational import count_by, sample_by_key
from playmart.plans.star import build_artists, build_facts, build_songs, build_users
from playmart.reports import audience, charts, sessions, sketches
from playmart.schemas import STAGING_EVENTS
from playmart.sources.dataset import Dataset
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec, fields

SAMPLED_EVENTS = TableSpec(
    "sampled_events", STAGING_EVENTS.fields + fields(file_date="date")
)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per song title, in descending order."""
    events, catalog = Dataset(spark, data_dir).staging()
    return charts.top_songs(build_facts(events, catalog), build_songs(catalog))


def top_songs_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per gender and song title, in descending order."""
    events, catalog = Dataset(spark, data_dir).staging()
    facts = build_facts(events, catalog)
    return charts.top_songs_by_gender(facts, build_users(events), build_songs(catalog))


def top_songs_within_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per gender, counting each play once."""
    events, catalog = Dataset(spark, data_dir).staging()
    return charts.top_songs_within_gender(
        build_facts(events, catalog), build_users(events)
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all played artists, with their listener counts and listening share."""
    events, catalog = Dataset(spark, data_dir).staging()
    return charts.top_artists(build_facts(events, catalog), build_artists(catalog))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 20 songs, with the previous week's rank and weeks on the chart."""
    return charts.weekly_song_chart(build_facts(*Dataset(spark, data_dir).staging()))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by level, weekday and hour, including all subtotals."""
    return charts.plays_cube(build_facts(*Dataset(spark, data_dir).staging()))


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the catalog played at least once, by release decade."""
    events, catalog = Dataset(spark, data_dir).staging()
    return charts.catalog_reach_by_decade(
        build_facts(events, catalog), build_songs(catalog)
    )


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and four-week active listener counts for each day."""
    return audience.active_listeners(Dataset(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort that plays again in later weeks."""
    return audience.cohort_retention(Dataset(spark, data_dir).events())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free listeners who view the upgrade page, confirm, and play as paid users."""
    return audience.upgrade_funnel(Dataset(spark, data_dir).events())


def listener_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's play count, variety, top artist and longest streak."""
    return audience.listener_recap(Dataset(spark, data_dir).events())


def sample_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all events for a deterministic 10% sample of users and return their event counts."""
    sample = sample_by_key(Dataset(spark, data_dir).events(), "userid", 0.1)
    stored = Warehouse.scratch(spark).store(SAMPLED_EVENTS, sample)
    return count_by(stored, [F.col("userid").alias("user_id")], "events")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per app session."""
    return sessions.session_summary(Dataset(spark, data_dir).events())


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which each song is skipped within its first 30 seconds."""
    return sessions.song_skip_rates(Dataset(spark, data_dir).events())


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next songs for each song."""
    return sessions.next_song_transitions(Dataset(spark, data_dir).events())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day, for capacity planning."""
    return sessions.peak_concurrent_plays(Dataset(spark, data_dir).events())


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist, by month and overall, from stored daily sketches."""
    daily_sketches = sketches.summarize_artist_days(Dataset(spark, data_dir).events())
    stored = Warehouse.scratch(spark).store(sketches.ARTIST_DAILY_REACH, daily_sketches)
    return sketches.approx_artist_reach(stored)


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of played song length per level."""
    return sketches.approx_play_length_quantiles(Dataset(spark, data_dir).events())


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (songs with at least 0.2% of all plays) without counting every song."""
    return sketches.approx_heavy_songs(Dataset(spark, data_dir).events())
