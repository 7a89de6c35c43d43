"""Listener activity, retention and paid conversion reports, built from the staged event log.

Per-user windows have one row per day or week, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.aggregates import argmax, total
from playmart.functions.times import week_start
from playmart.operators.joins import balanced_join
from playmart.operators.relational import (
    count_by,
    distinct_rows,
    not_null,
    union_labelled,
)
from playmart.plays import (
    CONFIRM_UPGRADE_PAGE,
    TRACK_KEY,
    UPGRADE_PAGE,
    is_play,
    select_non_null_plays,
)
from playmart.scratch import materialize

# Number of days for which a play counts its listener as active.
ACTIVITY_WINDOWS = {"daily": 1, "weekly": 7, "monthly": 28}


def _listening_days(plays: DataFrame) -> DataFrame:
    return distinct_rows(plays, ["userid", F.to_date("ts").alias("day")])


def active_listeners(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and 28-day active listener counts for every date with a play.

    Each active day is carried forward until the user's next one. Each user is therefore counted
    once per date, and simple sums replace distinct counts over overlapping windows.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    span = F.least(
        F.datediff(next_active_day, "day"), F.lit(max(ACTIVITY_WINDOWS.values()))
    )
    user_days = _listening_days(
        select_non_null_plays(events, "userid", "ts")
    ).withColumn("span", span)
    active_counts = (
        total("users", F.col("age") < n).alias(name)
        for name, n in ACTIVITY_WINDOWS.items()
    )
    return (
        count_by(user_days, ["day", "span"], "users")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(F.date_add("day", "age").alias("play_date"))
        .agg(*active_counts)
        .filter(F.col("daily") > 0)
        .withColumn("stickiness", F.col("daily") / F.col("monthly"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    plays = select_non_null_plays(events, "userid", "ts")
    user_weeks = distinct_rows(
        plays, ["userid", week_start("ts").alias("week")]
    ).withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        count_by(user_weeks, ["cohort_week", weeks_since], "listeners")
        .withColumn(
            "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("listeners") / F.col("cohort_size"))
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users reaching each funnel step in strict time order, by week of first free play."""
    steps = {
        "free_listeners": is_play() & (F.col("level") == "free"),
        "viewed": F.col("page") == UPGRADE_PAGE,
        "confirmed": F.col("page") == CONFIRM_UPGRADE_PAGE,
        "played_paid": is_play() & (F.col("level") == "paid"),
    }
    users_by_step: dict[str, DataFrame] = {}
    previous_step_users = None
    for step, condition in steps.items():
        step_events = (
            not_null(events, "userid", "ts").filter(condition).select("userid", "ts")
        )
        if previous_step_users is None:
            step_events = step_events.withColumn("entered", F.col("ts"))
        else:
            step_events = balanced_join(
                step_events, previous_step_users, ["userid"]
            ).filter("ts > reached_at")
        previous_step_users = users_by_step[step] = materialize(
            step_events.groupBy("userid").agg(
                F.min("entered").alias("entered"), F.min("ts").alias("reached_at")
            )
        )
    return (
        union_labelled(users_by_step, "step")
        .groupBy(week_start("entered").alias("cohort_week"))
        .agg(*(F.count_if(F.col("step") == step).alias(step) for step in steps))
    )


def listener_recap(events: DataFrame) -> DataFrame:
    """Summarize each listener's plays, artists, top artist, active days and longest streak."""
    plays = select_non_null_plays(events, "userid", "ts", *TRACK_KEY)
    artist_stats = (
        count_by(plays.distinct(), ["userid", "artist"], "artist_plays")
        .groupBy("userid")
        .agg(
            F.sum("artist_plays").alias("plays"),
            F.count("*").alias("artists"),
            argmax("artist_plays", "artist").artist.alias("top_artist"),
            F.max("artist_plays").alias("top_artist_plays"),
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("userid").orderBy("day"))
    )
    activity_stats = (
        _listening_days(plays)
        .withColumn("streak", streak_id)
        .groupBy("userid", "streak")
        .agg(F.count("*").alias("days"), F.min("day").alias("start"))
        .groupBy("userid")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            argmax("days", "start").start.alias("streak_start"),
        )
    )
    return artist_stats.join(activity_stats, "userid").withColumnRenamed(
        "userid", "user_id"
    )
