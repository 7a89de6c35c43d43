"""Test that sketches and samples match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from playmart.operators.relational import sample_by_key
from playmart.quality.queries import approx_column_cardinality
from playmart.reports import queries, sketches
from tests.support import run_sql_definition, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request, as_at_scale):
    return request.getfixturevalue(request.param)


def assert_estimates_last_column(df, exact_rows):
    estimates = {tuple(row[:-1]): row[-1] for row in df.collect()}
    exact = {row[:-1]: row[-1] for row in exact_rows}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - expected) <= max(2, 0.05 * expected)
        for key, expected in exact.items()
    )


def test_artist_reach(spark, data_dir):
    reach_df = queries.approx_artist_reach(spark, data_dir)
    assert_estimates_last_column(
        reach_df, run_sql_definition(data_dir, "exact_artist_reach")
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_column_cardinality(spark, request, folder):
    folder = request.getfixturevalue(folder)
    estimates_df = approx_column_cardinality(spark, folder)
    assert_estimates_last_column(
        estimates_df, run_sql_definition(folder, "exact_column_cardinality")
    )


def test_length_quantiles(spark, data_dir):
    sorted_lengths_sql = """
        SELECT level, list(length ORDER BY length) FROM staging_events
        WHERE page = 'NextSong' AND isfinite(length) AND length > 0 GROUP BY level"""
    lengths = dict(run_sql(data_dir, sorted_lengths_sql))
    quantiles = queries.approx_play_length_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(lengths)
    for level, percentile, plays, value in quantiles:
        assert plays == len(lengths[level])
        min_rank = bisect_left(lengths[level], value) + 1
        max_rank = bisect_right(lengths[level], value)
        tolerance = 0.001 * plays + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * plays / 100 <= max_rank + tolerance


def assert_finds_heavy_hitters(df, counts):
    total = sum(counts.values())
    heavy_hitters = {(row.artist, row.song): row for row in df.collect()}
    assert {
        track for track, plays in counts.items() if plays >= 0.002 * total
    } <= heavy_hitters.keys()
    for track, row in heavy_hitters.items():
        assert row.total_plays == total
        assert counts[track] >= 0.001 * total
        assert abs(row.plays - counts[track]) <= 0.0005 * total


def test_heavy_hitter_songs(spark, data_dir):
    exact_counts_sql = """
        SELECT artist, song, count(*) FROM staging_events
        WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"""
    counts = {
        (artist, song): plays
        for artist, song, plays in run_sql(data_dir, exact_counts_sql)
    }
    assert_finds_heavy_hitters(queries.approx_heavy_songs(spark, data_dir), counts)


def test_heavy_hitter_songs_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = (
        "CASE WHEN id % 500 < 3 THEN id % 500 WHEN id % 1100 = 7 THEN 7 ELSE id END"
    )
    events_df = spark.range(200_000, numPartitions=2).select(
        F.lit("NextSong").alias("page"),
        F.lit("1:2").alias("artist"),
        F.expr(title_expr).cast("string").alias("song"),
    )
    counts = {
        row[:2]: row[2] for row in events_df.groupBy("artist", "song").count().collect()
    }
    assert_finds_heavy_hitters(sketches.approx_heavy_songs(events_df), counts)


def test_sample_keeps_all_events_for_ten_percent_of_users(spark, large_dir):
    user_counts_sql = "SELECT userid, count(*) FROM staging_events WHERE userid IS NOT NULL GROUP BY ALL"
    all_counts = dict(run_sql(large_dir, user_counts_sql))
    sampled_counts = dict(queries.sample_listeners(spark, large_dir).collect())
    assert sampled_counts.items() <= all_counts.items()
    assert abs(len(sampled_counts) - len(all_counts) / 10) <= 1.2 * math.sqrt(
        len(all_counts)
    )


def test_sampled_keys_are_stable_when_rows_are_added(spark):
    small_sample, large_sample = (
        {
            row.id
            for row in sample_by_key(
                spark.range(size).repartition(3), "id", 0.1
            ).collect()
        }
        for size in (500, 1000)
    )
    assert small_sample == {key for key in large_sample if key < 500}
