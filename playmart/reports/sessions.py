"""Session activity and daily concurrency reports over the staged event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import argmax
from playmart.functions.times import seconds
from playmart.operators.ordered import (
    RunningAggregate,
    asof_join,
    with_running_aggregates,
    with_next_row,
)
from playmart.operators.relational import (
    count_by,
    distinct_rows,
    not_null,
    sum_by,
    top_k_per_group,
)
from playmart.plays import (
    SESSION_KEY,
    TRACK_KEY,
    filter_plays,
    is_play,
    select_non_null_plays,
)
from playmart.scratch import materialize

NEXT_TRACK_KEY = ["next_artist", "next_song"]

_SECONDS_PER_DAY = 86_400


def session_plays(events: DataFrame, track_key: Sequence[str] = TRACK_KEY) -> DataFrame:
    """Return distinct plays with a non-null user, session, timestamp and `track_key`."""
    return select_non_null_plays(events, *SESSION_KEY, "ts", *track_key).distinct()


def session_summary(events: DataFrame) -> DataFrame:
    """Summarize each session's users, time range, events, plays, errors and entry/exit pages."""
    sort_key = F.struct("ts", "iteminsession", "page")
    columns = ["session_id", "userid", "ts", "iteminsession", "page", "status"]
    per_user = (
        distinct_rows(not_null(events, "session_id", "ts"), columns)
        .groupBy("session_id", "userid")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    return per_user.groupBy("session_id").agg(
        F.count("userid").alias("users"),
        F.min("first").ts.alias("started"),
        F.max("last").ts.alias("ended"),
        *(F.sum(name).alias(name) for name in ("events", "plays", "errors")),
        F.min("first").page.alias("entry_page"),
        F.max("last").page.alias("exit_page"),
    )


def song_skip_rates(events: DataFrame, skip_seconds: int = 30) -> DataFrame:
    """Compute how often each song has a later play in the same session within `skip_seconds`."""
    plays = session_plays(events)
    play_times = distinct_rows(plays, [*SESSION_KEY, "ts"])
    with_next = asof_join(
        plays, play_times, SESSION_KEY, "ts", above="next", equal_is_above=False
    )
    return (
        with_next.groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.count("next").alias("followed"),
            F.count_if(F.col("next.ts") < F.col("ts") + seconds(skip_seconds)).alias(
                "skipped"
            ),
        )
        .withColumn("skip_rate", F.try_divide("skipped", "followed"))
    )


def song_transitions(
    events: DataFrame, track_key: Sequence[str] = TRACK_KEY
) -> DataFrame:
    """Count transitions between different songs played consecutively within a session.

    The `track_key` columns identify a song and break ties between plays with the same timestamp.
    """
    next_columns = {f"next_{name}": F.col("next")[name] for name in track_key}
    pairs = with_next_row(
        session_plays(events, track_key), SESSION_KEY, ["ts", *track_key]
    ).withColumns(next_columns)
    transitions = pairs.filter(
        " OR ".join(f"{name} != next_{name}" for name in track_key)
    )
    return count_by(transitions, [*track_key, *next_columns], "transitions")


def next_song_transitions(events: DataFrame, k: int = 3) -> DataFrame:
    """Return each song's top `k` next songs, with their share of its outgoing transitions."""
    transitions = materialize(song_transitions(events))
    outgoing = transitions.groupBy(*TRACK_KEY).agg(
        F.sum("transitions").alias("outgoing")
    )
    share = F.col("transitions") / F.col("outgoing")
    return (
        top_k_per_group(transitions, TRACK_KEY, "transitions", k, NEXT_TRACK_KEY)
        .join(outgoing, TRACK_KEY)
        .select(
            *TRACK_KEY, "place", *NEXT_TRACK_KEY, "transitions", share.alias("share")
        )
    )


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the time it was first reached.

    A play lasts for the song's length, rounded down to seconds, and may cross midnight. A sweep
    line (a running sum over start and end events) avoids comparing plays pairwise.
    """
    plays = not_null(filter_plays(events), "ts").filter(
        F.col("length").between(1, _SECONDS_PER_DAY)
    )
    end_ts = F.timestamp_add("SECOND", F.floor("length"), "ts")
    endpoints = distinct_rows(plays, [*SESSION_KEY, "ts", "length"]).select(
        F.stack(F.lit(2), "ts", F.lit(1), F.lit(1), end_ts, F.lit(0), F.lit(-1)).alias(
            "instant", "starts", "change"
        )
    )
    deltas = sum_by(endpoints, ["instant"], "starts", "change")
    return (
        with_running_aggregates(
            deltas, [], ["instant"], before={"already": RunningAggregate.sum("change")}
        )
        .filter(F.col("starts") > 0)
        .withColumn("running", F.col("already") + F.col("change"))
        .groupBy(F.to_date("instant").alias("play_date"))
        .agg(
            F.sum("starts").alias("plays"),
            F.max("running").alias("peak"),
            argmax("running", "instant").instant.alias("peak_at"),
        )
    )
