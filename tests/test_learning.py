"""Tests that models outperform simple baselines on held-out data without target leakage."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.learning import estimates, listeners, queries
from playmart.sources.dataset import Dataset
from tests.samples import catalog_frame, event, events_frame, timestamp_at_minute, song
from tests.support import assert_rows_equal, run_sql_definition, run_sql

PLAYS_SCHEMA = (
    "user_id bigint, session_id bigint, start_time timestamp_ntz, song_id string"
)


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def split_history_and_future(data_dir):
    ((cutoff,),) = run_sql(data_dir, "SELECT max(file_date) - 13 FROM staging_events")
    history = defaultdict(set)
    future = defaultdict(set)
    for start_time, user_id, _, song_id, *_ in run_sql_definition(data_dir, "facts"):
        if None not in (start_time, user_id, song_id):
            (history if start_time.date() < cutoff else future)[user_id].add(song_id)
    return history, future


@pytest.mark.parametrize(("name", "least_area"), [("churn", 0.8), ("upgrade", 0.65)])
def test_predictions_meet_minimum_auc(spark, large_dir, name, least_area):
    predictions_pdf = getattr(queries, f"predict_{name}")(spark, large_dir).toPandas()
    _, labels, scores = (predictions_pdf[column] for column in predictions_pdf)
    assert area_under_curve(labels, scores) >= least_area


@pytest.mark.parametrize("name", ["churn", "upgrade"])
@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_predictions_cover_exactly_the_eligible_users(spark, request, folder, name):
    folder = request.getfixturevalue(folder)
    predictions = getattr(queries, f"predict_{name}")(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in predictions], run_sql_definition(folder, f"{name}_outcomes")
    )
    assert all(0 <= row[2] <= 1 for row in predictions)


@pytest.mark.parametrize(
    "feature", ["0D", "CAST(id % 2 AS DOUBLE)"], ids=["useless", "perfect"]
)
def test_scoring_handles_constant_and_perfectly_separating_features(spark, feature):
    users_df = spark.range(80).selectExpr(
        "id AS user_id", f"array({feature}, 1D) AS features", "id % 2 = 1 AS label"
    )
    assert all(
        0 < row.chance < 1
        for row in listeners.cross_fit_probabilities(users_df).collect()
    )


def test_churn_risk_does_not_depend_on_users_own_future_events(spark, medium_dir):
    events_df = Dataset(spark, medium_dir).events()
    cutoff = date(2025, 2, 17)
    before = listeners.predict_churn(events_df, cutoff).where("churned").first()
    future_events_df = events_frame(
        spark, [event(userid=before.user_id, ts=timestamp_at_minute(60 * 24 * 50))] * 99
    )
    rescored_df = listeners.predict_churn(
        events_df.unionByName(future_events_df), cutoff
    )
    after = rescored_df.where(F.col("user_id") == before.user_id).first()
    assert not after.churned
    assert after.risk == pytest.approx(before.risk)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_segments_report_listening_shares_per_user(spark, request, folder):
    folder = request.getfixturevalue(folder)
    shares_df = queries.listener_segments(spark, folder).drop("segment")
    assert_rows_equal(shares_df, run_sql_definition(folder, "listening_shares"))


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    users_pdf = queries.listener_segments(spark, medium_dir).drop("user_id").toPandas()
    points = users_pdf.drop(columns="segment").values
    centroids = users_pdf.groupby("segment").mean().values
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_identical_listeners_share_a_segment(spark):
    events_df = events_frame(spark, [event(userid=user_id) for user_id in range(3)])
    assert {
        row.segment for row in listeners.segment_listeners(events_df).collect()
    } == {0}


def test_forecast_outperforms_zero_and_seasonal_naive_baselines(spark, large_dir):
    baseline_sql = """
        SELECT location, ts::DATE + 7, count(*) FROM staging_events
        WHERE page = 'NextSong' GROUP BY ALL"""
    baseline = {
        (location, day): plays
        for location, day, plays in run_sql(large_dir, baseline_sql)
    }
    rows = queries.forecast_location_plays(spark, large_dir).collect()
    squared_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert squared_error < 0.7 * sum(row.actual**2 for row in rows)
    assert squared_error < 0.7 * sum(
        (baseline.get(row[:2], 0) - row.actual) ** 2 for row in rows
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_forecast_covers_every_known_location_and_day(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = queries.forecast_location_plays(spark, folder).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        run_sql_definition(folder, "last_week_location_plays"),
    )
    assert all(0 <= row.forecast < float("inf") for row in rows)


def test_forecast_captures_weekly_seasonality_and_ignores_future_events(spark):
    history = [
        event(ts=timestamp_at_minute(-day * 24 * 60))
        for day in range(1, 29)
        for _ in range(-day % 7)
    ]
    cutoff = timestamp_at_minute(0).date()
    forecast_df = estimates.forecast_location_plays(
        events_frame(spark, history + [event()] * 50), cutoff
    )
    assert dict(forecast_df.select("play_date", "forecast").collect()) == pytest.approx(
        {cutoff + timedelta(days=day_offset): day_offset for day_offset in range(7)}
    )


def test_release_year_estimates_outperform_median_baseline(spark, medium_dir):
    songs_pdf = queries.estimate_release_year(spark, medium_dir).toPandas()
    assert np.isfinite(songs_pdf.estimated_year).all() and songs_pdf.song_id.is_unique
    mae = (songs_pdf.known_year - songs_pdf.estimated_year).abs().mean()
    assert (
        mae <= 0.5 * (songs_pdf.known_year - songs_pdf.known_year.median()).abs().mean()
    )


def test_release_year_estimate_does_not_depend_on_songs_own_year(spark):
    other_songs = [
        song(song_id="S2"),
        song(song_id="S3", artist_id=None, artist_name=None, year=1950),
    ]

    def estimate_year(*songs):
        estimates_df = estimates.estimate_release_year(catalog_frame(spark, songs))
        return estimates_df.where("song_id = 'S1'").first().estimated_year

    assert (
        len(
            {
                estimate_year(song(year=year), *other_songs)
                for year in (None, 0, 1900, 2**31 - 1)
            }
        )
        == 1
    )
    assert estimate_year(song(), song(song_id="S2", year=0)) is None
