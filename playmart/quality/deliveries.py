"""Check deliveries for duplicates, late arrivals, corrections and plays missing from the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.operators.relational import (
    count_by,
    not_null,
    union_batches,
    union_labelled,
)
from playmart.plans.star import build_facts
from playmart.plays import TRACK_KEY, filter_plays, count_catalog_tracks
from playmart.schemas import SONGS, STAGING_EVENTS
from playmart.session import tasks_for
from playmart.tables import TableSpec, fields

CLEAN_EVENTS = TableSpec(
    "clean_events",
    STAGING_EVENTS.fields + fields(first_file_date="date", copies="bigint"),
)


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, adding each one's first arrival date and number of `copies`.

    Duplicates are rare, so map-side aggregation would only hold each task's entire input in
    memory. Aggregation runs after the shuffle instead, with a partition count sized to the log.
    """
    # Exclude doubles: Spark normalizes them for grouping, which would trigger a second shuffle.
    partition_cols = [
        field.name for field in STAGING_EVENTS.fields if field.data_type != "double"
    ]
    repartitioned = events.repartition(tasks_for(events), *partition_cols)
    return repartitioned.groupBy(*STAGING_EVENTS.columns).agg(
        F.min("file_date").alias("first_file_date"), F.count("*").alias("copies")
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Report event arrival lag per delivery, to size the lookback window for refreshes."""
    lag = F.col("lag")
    lag_days_expr = F.datediff("file_date", F.to_date("ts")).alias("lag")
    return (
        count_by(events, ["file_date", lag_days_expr])
        .groupBy("file_date")
        .agg(
            total("row_count").alias("events"),
            total("row_count", lag == 0).alias("on_time"),
            total("row_count", lag > 0).alias("late"),
            total("row_count", lag < 0).alias("early"),
            total("row_count", lag.isNull()).alias("undated"),
            F.max(lag).alias("max_lag_days"),
            F.count(lag).alias("dates_touched"),
        )
    )


def reconcile_plays_to_facts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays, unmatched plays, matches after join fan-out and final fact rows per day."""
    plays = count_by(
        filter_plays(events), [F.to_date("ts").alias("play_date"), *TRACK_KEY], "plays"
    )
    matches = plays.join(count_catalog_tracks(catalog), TRACK_KEY, "left")
    facts = build_facts(events, catalog).select(
        F.to_date("start_time").alias("play_date"), F.lit(1).alias("facts")
    )
    return (
        union_batches([matches, facts])
        .groupBy("play_date")
        .agg(
            total("plays").alias("plays"),
            total("plays", F.isnull("catalog_rows")).alias("unmatched"),
            total(F.col("plays") * F.col("catalog_rows")).alias("matched_pairs"),
            total("facts").alias("facts"),
        )
    )


def catalog_delivery_diff(staged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Classify each song id as 'new', 'not_sent', 'changed' or 'unchanged', with version counts."""
    sides = {"staged": staged, "delivered": delivered}
    versions = (
        not_null(union_labelled(sides, "side"), "song_id")
        .groupBy(*SONGS.columns)
        .agg(*(F.bool_or(F.col("side") == side).alias(side) for side in sides))
    )
    counts = versions.groupBy("song_id").agg(
        F.count_if("staged").alias("staged_versions"),
        F.count_if("delivered").alias("delivered_versions"),
        F.count_if(~F.col("staged")).alias("new_versions"),
    )
    status = (
        F.when(F.col("staged_versions") == 0, "new")
        .when(F.col("delivered_versions") == 0, "not_sent")
        .when(F.col("new_versions") > 0, "changed")
        .otherwise("unchanged")
    )
    return counts.select("song_id", status.alias("status"), *counts.columns[1:])
