"""Forecasting of next week's plays and imputation of missing release years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.operators.joins import balanced_join
from playmart.operators.relational import count_by, not_null
from playmart.plays import select_non_null_plays
from playmart.scratch import materialize

_DAYS_PER_WEEK = 7

# Candidate half-lives, in days, for the exponential decay of a location's history.
_HALF_LIVES = (7, 14, 28, 56, 112)

# Weight of the prior, in songs, when shrinking a group's mean toward the broader estimate.
_PRIOR_SONGS = 0.2


def forecast_location_plays(events: DataFrame, cutoff: date | None) -> DataFrame:
    """Return each location's daily `forecast` and `actual` plays for the seven days from `cutoff`.

    The forecast is the location's exponentially weighted share of all plays, times the overall
    volume expected on that weekday. The half-life is selected by backtesting on the two weeks
    before the cutoff. The forecast uses only data from before the cutoff.
    """
    start = F.lit(cutoff).cast("date")
    day = F.col("day")
    plays = select_non_null_plays(events, "location", "ts")
    daily_plays = materialize(
        count_by(
            plays,
            ["location", F.datediff(F.to_date("ts"), start).alias("day")],
            "plays",
        )
    )
    volumes = dict(daily_plays.filter(day < 0).groupBy("day").sum("plays").collect())
    half_life = _select_half_life(daily_plays.filter(day < 0), volumes)

    def forecast_volume(offset: int) -> float:
        history_days = (
            range(offset - _DAYS_PER_WEEK, min(volumes, default=0) - 1, -_DAYS_PER_WEEK)
            or volumes
        )
        weights = {
            past_day: 0.5 ** (-past_day / half_life) for past_day in history_days
        }
        weighted_sum = sum(
            weight * volumes.get(past_day, 0) for past_day, weight in weights.items()
        )
        return weighted_sum / (sum(weights.values()) or 1)

    daily_forecasts = (
        F.struct(
            F.date_add(start, offset).alias("play_date"),
            total("plays", day == offset).alias("actual"),
            (
                _weighted_play_share(volumes, 0, half_life) * forecast_volume(offset)
            ).alias("forecast"),
        )
        for offset in range(_DAYS_PER_WEEK)
    )
    return (
        daily_plays.groupBy("location")
        .agg(F.min("day").alias("first_day"), F.array(*daily_forecasts).alias("days"))
        .filter(F.col("first_day") < 0)
        .select("location", F.inline("days"))
    )


def _weighted_play_share(
    volumes: dict[int, int], cutoff_day: int, half_life: int
) -> Column:
    """Return a location's exponentially weighted share of the plays before `cutoff_day`."""
    age = cutoff_day - F.col("day")
    history_days = (day for day in volumes if day < cutoff_day)
    weighted_total = sum(
        volumes[day] * 0.5 ** ((cutoff_day - day) / half_life) for day in history_days
    )
    return total(F.col("plays") * F.pow(0.5, age / half_life), age > 0) / (
        weighted_total or 1.0
    )


def _select_half_life(history: DataFrame, volumes: dict[int, int]) -> int:
    """Return the half-life with the lowest squared error in a backtest on the last two weeks."""

    def squared_error(half_life: int, start_day: int) -> Column:
        week = range(start_day, start_day + _DAYS_PER_WEEK)
        predicted = _weighted_play_share(volumes, start_day, half_life) * sum(
            volumes.get(day, 0) for day in week
        )
        return F.pow(predicted - total("plays", F.col("day").isin(*week)), 2)

    errors = (
        (
            squared_error(half_life, -_DAYS_PER_WEEK)
            + squared_error(half_life, -2 * _DAYS_PER_WEEK)
        ).alias(f"e{index}")
        for index, half_life in enumerate(_HALF_LIVES)
    )
    location_errors = history.groupBy("location").agg(*errors).drop("location")
    total_errors = location_errors.agg(*map(total, location_errors.columns)).first()
    return min(zip(total_errors, _HALF_LIVES))[1]


def estimate_release_year(catalog: DataFrame) -> DataFrame:
    """Return each song's `known_year`, if any, and a leave-one-out `estimated_year`.

    Uses hierarchical shrinkage: the catalog's mean year is refined by artist name, then by artist
    id. A song's own year is excluded from every aggregate, so the estimate can be evaluated on
    songs with a known year.
    """
    songs = materialize(
        not_null(catalog, "song_id")
        .groupBy("song_id")
        .agg(
            F.max(F.when(F.col("year") > 0, F.col("year"))).alias("known_year"),
            F.min(F.nullif("artist_name", F.lit(""))).alias("artist_name"),
            F.min("artist_id").alias("artist_id"),
        )
    )
    year_aggs = [
        total("known_year").alias("years"),
        F.count("known_year").alias("songs"),
    ]
    other_year_sum = F.zeroifnull("years") - F.zeroifnull("known_year")
    other_song_count = F.zeroifnull("songs") - F.isnotnull("known_year").cast("int")

    global_stats = songs.agg(*year_aggs).first().asDict()
    estimated = songs.withColumns(
        {name: F.lit(value) for name, value in global_stats.items()}
    )
    estimated = estimated.withColumn(
        "estimated_year", F.try_divide(other_year_sum, other_song_count)
    )
    prior = F.col("estimated_year")
    for group_key in ("artist_name", "artist_id"):
        group_stats = songs.groupBy(group_key).agg(*year_aggs)
        smoothed_mean = (other_year_sum + _PRIOR_SONGS * prior) / (
            other_song_count + _PRIOR_SONGS
        )
        estimated = balanced_join(
            estimated.drop(*global_stats), group_stats, [group_key], "left"
        ).withColumn(
            "estimated_year",
            F.when(F.isnull(group_key), prior).otherwise(smoothed_mean),
        )
    return estimated.select("song_id", "known_year", "estimated_year")
