"""Per-user streaming state: totals and level, listening sessions, and upgrade conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.aggregates import latest
from playmart.functions.times import seconds
from playmart.operators.ordered import asof_join
from playmart.operators.relational import not_null
from playmart.plays import (
    CONFIRM_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
    select_non_null_plays,
)
from playmart.scratch import materialize
from playmart.sources.updates import TableUpdate, upsert
from playmart.sources.warehouse import Warehouse, get_partition_values
from playmart.streaming.runner import start
from playmart.tables import BY_VERSION, Partitioning, TableSpec, fields

USER_TOTALS = TableSpec(
    "user_totals",
    fields(
        user_id="bigint",
        level="string",
        first_seen="timestamp_ntz",
        last_seen="timestamp_ntz",
        events="bigint",
        plays="bigint",
    ),
    primary_key="user_id",
    partitioning=BY_VERSION,
)

LISTENING_SESSIONS = TableSpec(
    "listening_sessions",
    fields(
        user_id="bigint", started="timestamp_ntz", ended="timestamp_ntz", plays="bigint"
    ),
    partitioning=Partitioning.by_day("ended"),
)

UPGRADE_STEPS = TableSpec(
    "upgrade_steps",
    fields(user_id="bigint", ts="timestamp_ntz", page="string"),
    partitioning=Partitioning.by_week("ts"),
)

UPGRADE_CONVERSIONS = TableSpec(
    "upgrade_conversions",
    fields(user_id="bigint", viewed_at="timestamp_ntz", confirmed_at="timestamp_ntz"),
    partitioning=Partitioning.by_week("viewed_at"),
)

_MINUTES_PER_WEEK = 7 * 24 * 60


def stream_current_users(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's level and running totals in `user_totals`.

    Spark's state store holds one row per user and emits the rows updated by each batch. The level
    comes from the latest event by event time, so a late-arriving older event never overwrites it.
    """
    totals = (
        not_null(events, "userid", "ts")
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            latest("level", by="ts").alias("level"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
        )
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, USER_TOTALS, materialize(batch_df))

    return start(
        totals, warehouse, USER_TOTALS.name, upsert_totals, every, output_mode="update"
    )


def merge_sessions(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's intervals (started, ended, plays) that overlap or are within the gap."""
    user_window = Window.partitionBy("user_id").orderBy("started", "ended")
    prev_max_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("started") > prev_max_end + seconds(gap_minutes * 60)
        )
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("plays").alias("plays"),
        )
        .drop("session")
    )


def stream_listening_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    gap_minutes: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's plays into `listening_sessions`, splitting on gaps > `gap_minutes`.

    A late play may extend a stored session or merge two, which are then replaced. Plays in the
    same tumbling window of `gap_minutes` always share a session and are pre-aggregated, so even
    the most active user sends a bounded number of rows per day to the window function.
    """
    gap = seconds(gap_minutes * 60)

    def update_sessions(plays: DataFrame, batch_id: int) -> None:
        update = TableUpdate(warehouse, LISTENING_SESSIONS, str(batch_id))
        intervals = materialize(
            plays.groupBy("user_id", F.window("ts", f"{gap_minutes} minutes"))
            .agg(
                F.min("ts").alias("started"),
                F.max("ts").alias("ended"),
                F.count("*").alias("plays"),
            )
            .drop("window")
        )
        user_bounds = intervals.groupBy("user_id").agg(
            (F.min("started") - gap).alias("earliest"),
            (F.max("ended") + gap).alias("latest"),
        )
        first_day = user_bounds.agg(
            F.to_date(F.min("earliest")).cast("string")
        ).first()[0]
        overlapping_sessions = (
            warehouse.read(LISTENING_SESSIONS, since=first_day)
            .join(user_bounds, "user_id")
            .filter("ended >= earliest AND started <= latest")
            .select(*intervals.columns)
        )
        days = get_partition_values(
            LISTENING_SESSIONS, intervals.unionByName(overlapping_sessions)
        )
        update.write(
            days, merge_sessions(update.read(days).unionByName(intervals), gap_minutes)
        )

    plays = select_non_null_plays(events, "userid", "ts").withColumnRenamed(
        "userid", "user_id"
    )
    return start(plays, warehouse, LISTENING_SESSIONS.name, update_sessions, every)


def match_confirmations(steps: DataFrame, within_minutes: int) -> DataFrame:
    """Match upgrade views in distinct `steps` to the user's next confirmation within the limit."""
    views, confirmations = (
        steps.filter(F.col("page") == page).drop("page")
        for page in (UPGRADE_PAGE, CONFIRM_UPGRADE_PAGE)
    )
    in_conversion_window = F.col("next.ts") <= F.col("ts") + seconds(
        within_minutes * 60
    )
    return asof_join(views, confirmations, ["user_id"], "ts", above="next").select(
        "user_id",
        F.col("ts").alias("viewed_at"),
        F.when(in_conversion_window, F.col("next.ts")).alias("confirmed_at"),
    )


def stream_upgrade_conversions(
    events: DataFrame,
    warehouse: Warehouse,
    within_minutes: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain upgrade page views and their confirmation times in `upgrade_conversions`.

    Views and confirmations may arrive out of order. Both are stored in `upgrade_steps`, and
    matches are recomputed for the weekly partitions whose views a batch can affect.
    """
    if not 0 <= within_minutes <= _MINUTES_PER_WEEK:
        raise ValueError("within_minutes must be between 0 and one week")
    conversion_window = seconds(within_minutes * 60)

    def update_conversions(batch_df: DataFrame, batch_id: int) -> None:
        steps = materialize(batch_df.distinct())
        lookback_steps = steps.withColumn("ts", F.col("ts") - conversion_window)
        weeks = get_partition_values(UPGRADE_STEPS, steps.unionByName(lookback_steps))
        warehouse.append(
            UPGRADE_STEPS, steps.subtract(warehouse.read(UPGRADE_STEPS, weeks))
        )

        lookahead_steps = steps.withColumn(
            "ts", F.col("ts") + seconds(_MINUTES_PER_WEEK * 60)
        )
        next_weeks = set(get_partition_values(UPGRADE_STEPS, lookahead_steps)) - set(
            weeks
        )
        next_week_confirmations = warehouse.read(UPGRADE_STEPS, next_weeks).filter(
            F.col("page") == CONFIRM_UPGRADE_PAGE
        )
        candidates = warehouse.read(UPGRADE_STEPS, weeks).unionByName(
            next_week_confirmations
        )
        warehouse.overwrite(
            UPGRADE_CONVERSIONS, match_confirmations(candidates, within_minutes)
        )

    steps = (
        not_null(events, "userid", "ts")
        .filter(F.col("page").isin(UPGRADE_PAGE, CONFIRM_UPGRADE_PAGE))
        .select(F.col("userid").alias("user_id"), "ts", "page")
    )
    return start(steps, warehouse, UPGRADE_CONVERSIONS.name, update_conversions, every)
