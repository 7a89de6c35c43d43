"""Tests for streaming jobs across restarts, replaying micro-batches to simulate crash recovery."""

import os
import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from playmart.plans.incremental import DAILY_SONGPLAYS
from playmart.reports.charts import top_songs
from playmart.schemas import SONGPLAYS, SONGS, STAGING_EVENTS
from playmart.sources.staging import LOADED_FILES, QUARANTINE, Source
from playmart.streaming import listeners, loading, monitors
from playmart.streaming.runner import event_stream, replay
from tests.samples import (
    LOG_PATHS,
    NOON,
    catalog_frame,
    event,
    events_frame,
    log_line,
    timestamp_at_minute,
    song,
    song_line,
    write_files,
)
from tests.support import assert_rows_equal


def run_and_replay_last_batch(warehouse, start_query):
    """Run a stream, delete its last checkpoint commit, and restart it to replay that batch."""
    start_query().awaitTermination()
    (commits_dir,) = Path(warehouse.location.removeprefix("file:")).glob(
        "_streams/*/commits"
    )
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.recentProgress[0].batchId == int(last_commit.name)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    def write_and_process_batches(job, *batches):
        landing_dir = str(tmp_path / "landing")
        for events in batches:
            events_frame(spark, events).write.mode("append").parquet(landing_dir)
            run_and_replay_last_batch(
                warehouse, lambda: job(event_stream(spark, landing_dir), warehouse)
            )

    return write_and_process_batches


def test_each_log_file_is_loaded_exactly_once(warehouse, tmp_path):
    log_source = Source.log(str(tmp_path), LOG_PATHS)
    # The truncated line is synthetic test data.
    for files in (
        {"b/2.json": [log_line(), log_line()], "b/2.json.tmp": [log_line()]},
        {"a/1.json": ["", '{"artist": "Ad', log_line(userId="2")]},
    ):
        write_files(tmp_path, files)
        run_and_replay_last_batch(
            warehouse, lambda: loading.stream_load_event_log(log_source, warehouse)
        )
    assert_rows_equal(
        warehouse.read(STAGING_EVENTS).select("userid"), [(1,), (1,), (2,)]
    )
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("file_path", "line_no"), [("a/1.json", 2)]
    )


def test_old_and_hidden_files_are_loaded(warehouse, tmp_path):
    log_source = Source.log(str(tmp_path), LOG_PATHS)
    expected = []
    for file_names in (
        ["a.json", "_b.json"],
        ["old.json"],
        ["_late/c.json", ".d.json"],
    ):
        write_files(tmp_path, {name: [log_line(song=name)] for name in file_names})
        if "old.json" in file_names:
            os.utime(tmp_path / "old.json", (time.time() - 30 * 24 * 3600,) * 2)
        loading.stream_load_event_log(log_source, warehouse).awaitTermination()
        expected += [(name,) for name in file_names]
        assert_rows_equal(warehouse.read(STAGING_EVENTS).select("song"), expected)


def test_running_stream_detects_hidden_file_without_other_input(warehouse, tmp_path):
    loaded_files_dir = Path(warehouse.folder(LOADED_FILES).removeprefix("file:"))
    log_source = Source.log(str(tmp_path), LOG_PATHS)
    query = loading.stream_load_event_log(log_source, warehouse, every="1 second")
    write_files(tmp_path, {"_late.json": [log_line()]})
    deadline = time.time() + 120
    while not any(loaded_files_dir.rglob("*.parquet")) and time.time() < deadline:
        query.awaitTermination(1)
    query.stop()
    assert warehouse.read(STAGING_EVENTS).count() == 1


def test_reports_include_streamed_plays_when_catalog_arrives_late(warehouse, tmp_path):
    log_source = Source.log(
        write_files(tmp_path / "log", {"1.json": [log_line()]}), LOG_PATHS
    )
    catalog_source = Source.catalog(write_files(tmp_path / "songs", {}))
    loading.stream_deliveries(
        [catalog_source, log_source], warehouse
    ).awaitTermination()
    write_files(tmp_path / "songs", {"1.json": [song_line()]})
    write_files(tmp_path / "log", {"2.json": [log_line(userId="2")]})
    run_and_replay_last_batch(
        warehouse,
        lambda: loading.stream_deliveries([catalog_source, log_source], warehouse),
    )
    assert_rows_equal(
        top_songs(warehouse.read(SONGPLAYS), warehouse.read(SONGS)), [("Alpha", 2)]
    )
    assert warehouse.read(STAGING_EVENTS).count() == 2


@pytest.mark.parametrize(
    "instant", [datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59)]
)
def test_streams_handle_min_and_max_timestamps(spark, warehouse, instant):
    pages = ("NextSong", "Upgrade", "ConfirmUpgrade")
    events = events_frame(spark, [event(ts=instant, page=page) for page in pages])
    for job in (
        listeners.stream_listening_sessions,
        listeners.stream_upgrade_conversions,
    ):
        replay(events, warehouse, job)
    sessions, conversions = (
        [tuple(row.values()) for row in warehouse.read(spec).toArrow().to_pylist()]
        for spec in (listeners.LISTENING_SESSIONS, listeners.UPGRADE_CONVERSIONS)
    )
    assert sessions == [(1, instant, instant, 1)] and conversions == [
        (1, instant, instant)
    ]


def test_songplays_are_deduplicated_across_batches(spark, warehouse, feed):
    job = partial(loading.stream_songplays, catalog=catalog_frame(spark, [song()]))
    feed(
        job, [event(), event(ts=None)], [event(ts=None), event(ts=datetime(2001, 1, 1))]
    )
    assert_rows_equal(
        warehouse.read(DAILY_SONGPLAYS).select("start_time"),
        [(NOON,), (None,), (datetime(2001, 1, 1),)],
    )


def test_late_plays_update_top_songs_only_within_allowed_lateness(warehouse, feed):
    within_threshold = [event(song="Beta", file_date=date(2025, 1, 9))] * 2
    past_threshold = [event(song="Gamma", file_date=date(2025, 1, 10))] * 3
    feed(
        monitors.stream_hourly_top_songs,
        [event(ts=timestamp_at_minute(59))],
        within_threshold + past_threshold,
    )
    assert_rows_equal(
        warehouse.read(monitors.HOURLY_TOP_SONGS),
        [(NOON, 1, "Ada", "Beta", 2), (NOON, 2, "Ada", "Alpha", 1)],
    )
    assert_rows_equal(
        warehouse.read(monitors.LATE_PLAYS).select("song"), [("Gamma",)] * 3
    )


def test_play_is_counted_once_in_each_of_four_sliding_windows(spark, warehouse, feed):
    catalog = catalog_frame(spark, [song(), song(song_id="S2")])
    feed(
        partial(monitors.stream_match_monitor, catalog=catalog),
        [event()],
        [event(song=None)],
    )
    assert_rows_equal(
        monitors.unmatched_rates(warehouse),
        [(timestamp_at_minute(-60 * hours), 2, 1, 0.5) for hours in (0, 6, 12, 18)],
    )


def test_out_of_order_event_does_not_overwrite_user_level(warehouse, feed):
    feed(
        listeners.stream_current_users,
        [event(level="paid"), event(userid=2, level=None, page=None)],
        [
            event(ts=timestamp_at_minute(-5)),
            event(ts=timestamp_at_minute(5), level=None, page="Home"),
        ],
    )
    assert_rows_equal(
        warehouse.read(listeners.USER_TOTALS),
        [
            (1, "paid", timestamp_at_minute(-5), timestamp_at_minute(5), 3, 2),
            (2, None, NOON, NOON, 1, 0),
        ],
    )


def test_late_play_merges_two_sessions_across_midnight(warehouse, feed):
    midnight = 12 * 60
    initial_events = [
        event(ts=timestamp_at_minute(midnight + offset)) for offset in (-40, 20, 50.001)
    ]
    late_events = [event(ts=timestamp_at_minute(midnight - 10))]
    feed(
        listeners.stream_listening_sessions,
        initial_events,
        [event(page="Home")],
        late_events,
    )
    assert_rows_equal(
        warehouse.read(listeners.LISTENING_SESSIONS),
        [
            (
                1,
                timestamp_at_minute(midnight - 40),
                timestamp_at_minute(midnight + 20),
                3,
            ),
            (
                1,
                timestamp_at_minute(midnight + 50.001),
                timestamp_at_minute(midnight + 50.001),
                1,
            ),
        ],
    )


def test_late_play_is_merged_into_multi_day_session(warehouse, feed):
    session_events = [event(ts=timestamp_at_minute(30 * step)) for step in range(200)]
    feed(
        listeners.stream_listening_sessions,
        session_events,
        [event(ts=timestamp_at_minute(1))],
    )
    assert_rows_equal(
        warehouse.read(listeners.LISTENING_SESSIONS),
        [(1, NOON, timestamp_at_minute(30 * 199), 201)],
    )


def test_conversion_matches_view_and_confirmation_in_any_arrival_order(warehouse, feed):
    sunday_night = datetime(2025, 1, 5, 23, 50)
    monday = datetime(2025, 1, 6, 0, 20)
    view = partial(event, page="Upgrade", ts=sunday_night)
    confirmation = partial(event, page="ConfirmUpgrade", ts=monday)
    feed(
        listeners.stream_upgrade_conversions,
        [view(userid=1), view(userid=3), confirmation(userid=2)],
        [confirmation(userid=1)],
        [view(userid=2), view(userid=1)],
    )
    assert_rows_equal(
        warehouse.read(listeners.UPGRADE_CONVERSIONS),
        [(1, sunday_night, monday), (2, sunday_night, monday), (3, sunday_night, None)],
    )
