"""Predefined matching reports that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import gaps, recovery
from playmart.sources.dataset import Dataset


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs dropped from the fact table as unmatched, with the reason."""
    return gaps.unmatched_plays(*Dataset(spark, data_dir).staging())


def ambiguous_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries with multiple song ids, and the number of affected plays."""
    return gaps.ambiguous_catalog_entries(*Dataset(spark, data_dir).staging())


def match_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each matched play to a single song id by closest duration."""
    return recovery.match_by_duration(*Dataset(spark, data_dir).staging())


def match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs that match only after normalizing case, whitespace and Unicode form."""
    return recovery.match_normalized(*Dataset(spark, data_dir).staging())


def match_fuzzy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest catalog song for each misspelled title by a known artist."""
    return recovery.match_fuzzy_titles(*Dataset(spark, data_dir).staging())
