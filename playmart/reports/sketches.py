"""Approximate reports using bounded-size sketches, for logs too large to aggregate exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.operators.profiling import SKETCH_PRECISION
from playmart.operators.relational import sum_by
from playmart.plays import TRACK_KEY, filter_plays, select_non_null_plays
from playmart.scratch import materialize
from playmart.tables import Partitioning, TableSpec, fields

ARTIST_DAILY_REACH = TableSpec(
    "artist_daily_reach",
    fields(artist="string", play_date="date", plays="bigint", listeners="binary"),
    partitioning=Partitioning("month", "date", "trunc(play_date, 'month')"),
)

# Input partitions share this many frequent-items sketches, so that no task has to merge them all.
_NUM_SKETCHES = 256


def summarize_artist_days(events: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of listeners per artist and day."""
    return (
        select_non_null_plays(events, "artist", "userid", "ts")
        .groupBy("artist", F.to_date("ts").alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("userid", SKETCH_PRECISION).alias("listeners"),
        )
    )


def approx_artist_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into plays and estimated listeners per artist, by month and 'all'."""
    month = F.regexp_replace(F.col("play_date").cast("string"), r"-\d\d$", "")
    return (
        daily_sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"),
        )
    )


def approx_play_length_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of played song length per level, with rank error <= 1/`accuracy`."""
    length = F.col("length")
    quantiles = F.percentile_approx(
        length, [percent / 100 for percent in percentiles], accuracy
    )
    return (
        filter_plays(events)
        .filter((length > 0) & (length < float("inf")))
        .groupBy("level")
        .agg(F.count("*").alias("plays"), quantiles.alias("length_seconds"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "level", "plays", F.inline(F.arrays_zip("percentile", "length_seconds"))
        )
        .select("level", "percentile", "plays", "length_seconds")
    )


def approx_heavy_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every song with at least `min_share` of all plays, and none below half that share.

    Builds a fixed number of frequent-items sketches in a single pass and sums their counts. The
    error in each count is less than `min_share` / 4 of all plays.
    """
    num_counters = F.lit(math.ceil(24 / min_share))
    # Length-prefix the artist so that the key can be split back into artist and song.
    encoded_track = F.concat(F.length("artist"), F.lit(":"), *TRACK_KEY)
    sketches = materialize(
        select_non_null_plays(events, *TRACK_KEY)
        .groupBy((F.spark_partition_id() % _NUM_SKETCHES).alias("sketch_no"))
        .agg(
            F.count("*").alias("plays"),
            F.call_function(
                "approx_top_k", encoded_track, num_counters, num_counters
            ).alias("counts"),
        )
    )
    total_plays = sketches.agg(total("plays")).first()[0]
    counts = sum_by(sketches.select(F.inline("counts")), ["item"], "count")
    heavy_hitters = counts.filter(F.col("count") >= 0.75 * min_share * total_plays)

    prefix = F.substring_index("item", ":", 1)
    artist_start = F.length(prefix) + 2
    artist_length = prefix.cast("int")
    return heavy_hitters.select(
        F.substr("item", artist_start, artist_length).alias("artist"),
        F.substr("item", artist_start + artist_length).alias("song"),
        F.col("count").alias("plays"),
        F.lit(total_plays).cast("bigint").alias("total_plays"),
    )
