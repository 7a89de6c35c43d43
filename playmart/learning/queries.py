"""Ready-made model queries on a data folder. Predictions hold out the last weeks for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.learning import estimates, listeners
from playmart.plans.star import build_facts
from playmart.sources.dataset import Dataset
from playmart.sources.warehouse import Warehouse


def _get_cutoff_date(holdout_weeks: int, events: DataFrame) -> date | None:
    """Return the start of the holdout period ending on the latest `file_date`, or None if empty."""
    return events.agg(F.date_sub(F.max("file_date"), 7 * holdout_weeks - 1)).first()[0]


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listener's risk of having no plays in the last four weeks from earlier data."""
    events = Dataset(spark, data_dir).events()
    return listeners.predict_churn(events, _get_cutoff_date(4, events))


def predict_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each free user's upgrade probability in the last four weeks from earlier data."""
    events = Dataset(spark, data_dir).events()
    return listeners.predict_upgrade(events, _get_cutoff_date(4, events))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by when they listen."""
    return listeners.segment_listeners(Dataset(spark, data_dir).events())


def forecast_location_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily plays in the last week with a forecast from earlier data."""
    events = Dataset(spark, data_dir).events()
    return estimates.forecast_location_plays(events, _get_cutoff_date(1, events))


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the release year of every song."""
    return estimates.estimate_release_year(Dataset(spark, data_dir).catalog())
