"""Ready-made graph queries on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from playmart.plans.star import build_artists, build_facts
from playmart.sources.dataset import Dataset
