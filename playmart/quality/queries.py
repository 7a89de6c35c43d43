"""Predefined data quality queries that run against a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import constraints, profiling
from playmart.operators.relational import union_labelled
from playmart.plans import star
from playmart.plays import TRACK_KEY, filter_plays
from playmart.quality import audit, deliveries, lenient, raw_fields
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.scratch import materialize
from playmart.sources.dataset import Dataset
from playmart.sources.json_files import read_lines
from playmart.sources.line_archive import json_lines
from playmart.sources.warehouse import Warehouse


def _build_star(spark: SparkSession, data_dir: str) -> constraints.Tables:
    return star.build_star(*Dataset(spark, data_dir).staging())


def _profile_staging_tables(
    dataset: Dataset, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = {STAGING_EVENTS: dataset.events(), STAGING_SONGS: dataset.catalog()}
    profiles = {
        spec.name: profile_fn(df.select(*spec.columns)) for spec, df in tables.items()
    }
    return union_labelled(profiles, "table_name")


def run_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the source files, store the report and return one summary row per section."""
    delivery = Dataset(spark, data_dir).restore_delivery()
    return audit.audit_summary(
        audit.run_source_audit(Warehouse.scratch(spark), *delivery)
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, JSON types and max lengths for every field in the source files."""
    log_root, catalog_root = Dataset(spark, data_dir).restore_trees()
    return raw_fields.profile_sources(
        read_lines(spark, log_root), read_lines(spark, catalog_root)
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files whose JSON keys differ from the mapping, to prevent silent data loss."""
    dataset = Dataset(spark, data_dir)
    return raw_fields.detect_schema_drift(
        json_lines(dataset.log_lines()), dataset.log_format().keys
    )


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged events per page."""
    return audit.page_counts(Dataset(spark, data_dir).events())


def key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per user id, song id and artist id, most frequent first."""
    return audit.key_frequencies(*Dataset(spark, data_dir).staging())


def busiest_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five timestamps with the most plays."""
    return audit.busiest_timestamps(Dataset(spark, data_dir).events())


def resolve_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the artist ids for every play by artist name."""
    dataset = Dataset(spark, data_dir)
    plays = filter_plays(dataset.events()).select("ts", "userid", *TRACK_KEY)
    return lenient.resolve_artist(plays, dataset.catalog())


def resolve_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the song ids for every play by resolved artist id and title."""
    plays = resolve_artist(spark, data_dir)
    return lenient.resolve_song(plays, Dataset(spark, data_dir).catalog())


def build_songplays_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candidate fact table, keeping unmatched and duplicate plays."""
    return lenient.build_songplays_lenient(*Dataset(spark, data_dir).staging())


def profile_lenient_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and max lengths in the candidate fact table."""
    return lenient.profile_lenient_songplays(build_songplays_lenient(spark, data_dir))


def most_repeated_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated rows of the candidate fact table."""
    return lenient.most_repeated_songplays(build_songplays_lenient(spark, data_dir))


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the position, type, missing values and max string length of every staging column."""
    return _profile_staging_tables(Dataset(spark, data_dir), profiling.schema_profile)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every staging column, to identify candidate keys."""
    return _profile_staging_tables(
        Dataset(spark, data_dir), profiling.approx_cardinality
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the star schema's not-null and length constraints."""
    return constraints.check_column_rules(_build_star(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the star schema's primary and foreign key constraints."""
    return constraints.check_keys(_build_star(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of every constraint declared on the star schema."""
    return constraints.check_constraints(_build_star(spark, data_dir))


def suggest_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer not-null and length constraints from the star's data, alongside the declared ones."""
    return constraints.suggest_column_rules(_build_star(spark, data_dir))


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew for the large tables' current and alternative distribution keys."""
    events, catalog = Dataset(spark, data_dir).staging()
    facts = materialize(star.build_facts(events, catalog).select("song_id", "user_id"))
    skew_by_table = {
        STAGING_EVENTS.name: profiling.key_skew(events, ["ts", "userid", "song"]),
        STAGING_SONGS.name: profiling.key_skew(catalog, ["artist_id", "title"]),
        SONGPLAYS.name: profiling.key_skew(facts, facts.columns),
    }
    return union_labelled(skew_by_table, "table_name")


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered log events and store the result."""
    deduped = deliveries.dedupe_events(Dataset(spark, data_dir).events())
    return Warehouse.scratch(spark).store(deliveries.CLEAN_EVENTS, deduped)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival lag for each daily delivery."""
    return deliveries.late_arrival_report(Dataset(spark, data_dir).events())


def reconcile_plays_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts of logged plays against fact rows."""
    return deliveries.reconcile_plays_to_facts(*Dataset(spark, data_dir).staging())


def catalog_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the new catalog delivery with the staged catalog."""
    dataset = Dataset(spark, data_dir)
    return deliveries.catalog_delivery_diff(
        dataset.catalog(), dataset.delivered_catalog()
    )
