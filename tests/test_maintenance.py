"""Tests for table maintenance jobs, covering data preservation and idempotency."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from playmart.matching.recovery import match_by_duration
from playmart.plans import dimensions, erasure, etl, incremental, publishing, star
from playmart.quality.audit import run_source_audit
from playmart.schemas import (
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playmart.sources.staging import QUARANTINE, Source
from playmart.sources.updates import TableUpdate
from playmart.streaming.listeners import LISTENING_SESSIONS
from playmart.tables import TableSpec, fields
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
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    stored_files,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def stage(spark, warehouse):
    def stage_and_build_star(events, songs):
        warehouse.overwrite(STAGING_EVENTS, events_frame(spark, events))
        warehouse.overwrite(STAGING_SONGS, catalog_frame(spark, songs))
        etl.insert_star(warehouse)

    return stage_and_build_star


def test_merge_inserts_only_new_facts_and_preserves_ids(spark, warehouse):
    catalog = catalog_frame(spark, [song()])
    initial_events = [event(), event(ts=None, userid=None)]
    late_events = [
        row | {"file_date": date(2025, 2, 1)}
        for row in [*initial_events, event(ts=timestamp_at_minute(-MINUTES_PER_DAY))]
    ]

    def merge(events):
        return collect_rows(
            incremental.merge_songplays(warehouse, events_frame(spark, events), catalog)
        )

    existing_rows = merge(initial_events)
    inserted_rows = merge(late_events)
    assert [(row[0], row[1]) for row in inserted_rows] == [
        (3, timestamp_at_minute(-MINUTES_PER_DAY))
    ]
    assert merge(late_events) == []
    assert_rows_equal(
        warehouse.read(incremental.DAILY_SONGPLAYS), existing_rows + inserted_rows
    )


def test_late_catalog_backfill_appends_newly_matched_plays_once(
    warehouse, stage, tmp_path
):
    stage([event(), event(song="Beta"), event(song="Alpha (live)")], [song()])
    existing_rows = collect_rows(warehouse.read(SONGPLAYS))
    lines = [
        song_line(),
        song_line(song_id="S2", title="Beta"),
        song_line(title="Alpha (live)"),
    ]
    delivery = Source.catalog(write_files(tmp_path, {"late.json": lines}))

    inserted_rows = collect_rows(incremental.backfill_late_catalog(warehouse, delivery))
    assert [(row[0], row[4]) for row in inserted_rows] == [(2, "S2")]
    assert incremental.backfill_late_catalog(warehouse, delivery).isEmpty()
    assert_rows_equal(warehouse.read(SONGPLAYS), existing_rows + inserted_rows)
    assert warehouse.read(STAGING_SONGS).count() == 1 + len(lines)


def test_incremental_loads_match_full_star_schema_rebuild(warehouse, stage, tmp_path):
    stage(
        [event(), event(song="Beta", ts=timestamp_at_minute(1)), event(ts=None)],
        [song()],
    )
    events = [
        event(),
        event(ts=None),
        event(song="Beta", userid=2, ts=timestamp_at_minute(MINUTES_PER_DAY)),
    ]
    log_dir = write_files(tmp_path / "log", {"day.json": list(map(log_line, events))})
    catalog_dir = write_files(
        tmp_path / "songs", {"new.json": [song_line(title="Beta", artist_id="B")]}
    )
    for _ in range(2):
        incremental.merge_log(warehouse, Source.log(log_dir, LOG_PATHS))
        incremental.backfill_late_catalog(warehouse, Source.catalog(catalog_dir))

    staging_tables = [warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)]
    assert [table.count() for table in staging_tables] == [6, 2]
    for spec, rebuilt in star.build_star(*staging_tables).items():
        assert_rows_equal(
            warehouse.read(spec).drop("songplay_id"), rebuilt.drop("songplay_id")
        )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    def refresh(delivery_id, *events):
        incremental.refresh_daily_song_counts(
            warehouse, events_frame(spark, events), delivery_id
        )

    refresh("monday", event(), event(ts=timestamp_at_minute(-MINUTES_PER_DAY)))
    unaffected_partitions = [date(2025, 1, 5)]
    files_before = stored_files(
        warehouse.read(incremental.DAILY_SONG_COUNTS, unaffected_partitions)
    )
    for _ in range(2):
        refresh("tuesday", event(), event(ts=timestamp_at_minute(MINUTES_PER_DAY)))
    assert_rows_equal(
        warehouse.read(incremental.DAILY_SONG_COUNTS).select(
            "play_date", "plays", "added_plays"
        ),
        [(date(2025, 1, 5), 1, 1), (date(2025, 1, 6), 2, 1), (date(2025, 1, 7), 1, 1)],
    )
    assert (
        stored_files(
            warehouse.read(incremental.DAILY_SONG_COUNTS, unaffected_partitions)
        )
        == files_before
    )


def test_upsert_users_keeps_attributes_from_latest_play(spark, warehouse):
    def upsert(*events):
        return dict(
            dimensions.upsert_users(warehouse, events_frame(spark, events)).collect()
        )

    upsert(*(event(userid=user_id) for user_id in (1, 2, 3)))
    delivery = [
        event(userid=1, ts=timestamp_at_minute(1), lastname=None),
        event(userid=2, ts=timestamp_at_minute(-1), lastname="Older"),
        event(userid=3, ts=timestamp_at_minute(1)),
        event(userid=4),
    ]
    assert upsert(*delivery) == {
        1: "updated",
        2: "unchanged",
        3: "unchanged",
        4: "inserted",
    }
    assert set(upsert(*delivery).values()) == {"unchanged"}
    assert_rows_equal(
        warehouse.read(dimensions.CURRENT_USERS).select(
            "user_id", "last_name", "last_play"
        ),
        [
            (1, None, timestamp_at_minute(1)),
            (2, "Lee", NOON),
            (3, "Lee", timestamp_at_minute(1)),
            (4, "Lee", NOON),
        ],
    )


def test_upsert_songs_handles_out_of_order_and_duplicate_deliveries(spark, warehouse):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    older_songs = [song(file_date=january), song(song_id=None, file_date=january)]
    newer_songs = [song(file_date=february, year=None)]
    for delivery in (newer_songs, older_songs, older_songs):
        dimensions.upsert_songs(warehouse, catalog_frame(spark, delivery))
    assert_rows_equal(
        warehouse.read(dimensions.CURRENT_SONGS),
        [("S1", "Alpha", "A1", None, 200.5, january, february)],
    )
    assert warehouse.read(dimensions.SONGS_WITHOUT_ID).count() == 1


def test_erasure_hard_deletes_only_closed_accounts(warehouse, stage):
    closed_account_events = [
        event(ts=timestamp_at_minute(5)),
        event(),
        event(page="CloseAccount"),
    ]
    other_events = [
        event(userid=2),
        event(userid=None, ts=None),
        event(userid=None, page="CloseAccount"),
    ]
    stage(closed_account_events + other_events, [song()])
    expected_songplays = collect_rows(
        warehouse.read(SONGPLAYS).filter("user_id IS DISTINCT FROM 1")
    )
    old_files = stored_files(warehouse.read(STAGING_EVENTS))

    for _ in range(2):
        erasure.erase_closed_accounts(warehouse)
    assert_rows_equal(warehouse.read(SONGPLAYS), expected_songplays)
    assert_rows_equal(
        warehouse.read(STAGING_EVENTS).select("userid"), [(2,), (None,), (None,)]
    )
    assert_rows_equal(warehouse.read(USERS).select("user_id"), [(2,), (None,)])
    assert_rows_equal(warehouse.read(TIME).select("start_time"), [(NOON,), (None,)])
    assert not any(
        Path(file_uri.removeprefix("file://")).exists() for file_uri in old_files
    )


@pytest.mark.usefixtures("as_at_scale")
def test_bucketed_tables_are_sorted_and_join_without_shuffle(spark, warehouse):
    events = [event(userid=i * 7 % 50, song=f"T{i % 5}") for i in range(50)]
    songs = [song(song_id=f"S{i}" if i else None, title=f"T{i}") for i in range(5)]
    tables = publishing.write_keyed_layout(
        warehouse, events_frame(spark, events), catalog_frame(spark, songs), buckets=3
    )
    assert tables[SONGPLAYS].count() == 50
    assert "Exchange" not in get_executed_plan(
        tables[SONGPLAYS].join(tables[SONGS], "song_id")
    )
    count_plan = get_executed_plan(
        publishing.rows_per_song(tables[SONGPLAYS], tables[SONGS])
    )
    assert re.search(r"songplays\[.* Bucketed: false", count_plan)
    assert re.search(r"songs\[.* Bucketed: true", count_plan)
    for file_uri in stored_files(tables[SONGPLAYS]):
        user_ids = [row.user_id for row in spark.read.parquet(file_uri).collect()]
        assert user_ids == sorted(user_ids)


def test_export_partitions_by_month_and_fails_if_path_exists(spark, tmp_path):
    events = events_frame(spark, [event(), event(ts=None, gender="M")])
    catalog = catalog_frame(spark, [song(), song(title="Aardvark")])
    wide_songplays = publishing.build_wide_songplays(
        star.build_facts(events, catalog),
        star.build_users(events),
        star.build_songs(catalog),
        star.build_artists(catalog),
    )
    exported = publishing.export_by_month(wide_songplays, str(tmp_path / "export"))
    assert_rows_equal(
        exported.select("title", "gender", "year"),
        [("Aardvark", "F", 2025), ("Aardvark", "F", None)],
    )
    assert (tmp_path / "export" / "year=2025" / "month=1").is_dir()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publishing.export_by_month(wide_songplays, str(tmp_path / "export"))


@pytest.mark.parametrize(("ids", "expected"), [([], 1), ([2, 1, 3], 4), ([7, 2], 8)])
def test_next_id_exceeds_high_water_mark_even_after_deletes(
    spark, warehouse, ids, expected
):
    spec = TableSpec(
        "numbered", fields(number="bigint", id="bigint"), primary_key="number"
    )
    warehouse.append(
        spec, spark.createDataFrame([(number, 0) for number in ids], spec.schema)
    )
    assert warehouse.append_numbered(spec, spark.range(2)) == expected
    warehouse.swap_in(spec, warehouse.read(spec).limit(0))
    with patch.object(
        warehouse, "read", side_effect=AssertionError("the table is scanned")
    ):
        assert warehouse.append_numbered(spec, spark.range(1)) == expected + 2


def test_incremental_load_prunes_songplays_and_time_partitions(
    warehouse, stage, tmp_path
):
    stage(
        [
            event(ts=timestamp_at_minute(-9 * MINUTES_PER_DAY)),
            event(),
            event(song="Beta", ts=timestamp_at_minute(2)),
        ],
        [song()],
    )
    # Corrupt the earlier week's partition so that any job that reads it fails.
    for spec in (SONGPLAYS, TIME):
        (file_uri,) = stored_files(warehouse.read(spec, ["2024-12-23"]))
        Path(file_uri.removeprefix("file://")).write_text(
            "damaged on purpose for the test"
        )

    log_dir = write_files(
        tmp_path / "log",
        {"day.json": [log_line(), log_line(event(ts=timestamp_at_minute(1)))]},
    )
    catalog_dir = write_files(
        tmp_path / "songs", {"new.json": [song_line(title="Beta", song_id="S2")]}
    )
    merged = incremental.merge_log(warehouse, Source.log(log_dir, LOG_PATHS))
    assert_rows_equal(
        merged.select("songplay_id", "start_time"), [(3, timestamp_at_minute(1))]
    )
    backfilled = incremental.backfill_late_catalog(
        warehouse, Source.catalog(catalog_dir)
    )
    assert_rows_equal(
        backfilled.select("songplay_id", "start_time"), [(4, timestamp_at_minute(2))]
    )


def test_upserts_write_only_changed_rows(spark, warehouse):
    def upsert_dimensions(year):
        events = [event(userid=user_id) for user_id in range(30)] + [
            event(lastname=f"Z{year}")
        ]
        songs = [song(song_id=f"S{i}") for i in range(30)] + [song(year=year)]
        dimensions.upsert_users(warehouse, events_frame(spark, events))
        dimensions.upsert_songs(warehouse, catalog_frame(spark, songs))
        specs = (dimensions.CURRENT_USERS, dimensions.CURRENT_SONGS)
        tables = [spark.table(warehouse.name(spec)) for spec in specs]
        return set().union(*map(stored_files, tables)), [
            table.count() for table in tables
        ]

    files_before, row_counts = upsert_dimensions(2030)
    assert row_counts == [30, 30] and upsert_dimensions(2030) == (
        files_before,
        row_counts,
    )
    files_after, row_counts = upsert_dimensions(2031)
    assert row_counts == [31, 31] and files_before < files_after


def test_erasure_removes_user_from_all_tables(spark, warehouse, tmp_path):
    erased_user_id = 4242
    events = [
        event(userid=user_id, level=level)
        for user_id in (erased_user_id, 2)
        for level in ("free", None)
    ]
    events.append(event(userid=erased_user_id, page="CloseAccount"))
    lines = [
        *map(log_line, events),
        log_line(events[0], status="x"),
        log_line(status="x"),
    ]
    log_dir = write_files(tmp_path / "log", {"day.json": lines})
    catalog_dir = write_files(tmp_path / "songs", {"song.json": [song_line()]})
    etl.run_etl(warehouse, log_dir, LOG_PATHS, catalog_dir)
    run_source_audit(warehouse, log_dir, LOG_PATHS, catalog_dir)
    for _ in range(2):
        publishing.publish_checked_songplays(warehouse, warehouse.read(SONGPLAYS))
    dimensions.upsert_users(warehouse, events_frame(spark, events))
    incremental.merge_songplays(
        warehouse, events_frame(spark, events), warehouse.read(STAGING_SONGS)
    )
    sessions = spark.createDataFrame(
        [(erased_user_id, NOON, NOON, 1)], LISTENING_SESSIONS.schema
    )
    TableUpdate(warehouse, LISTENING_SESSIONS).write([NOON.date()], sessions)

    def find_tables_containing_user():
        root = Path(warehouse.location.removeprefix("file:"))
        files = root.rglob("*.parquet")
        file_contents = {
            file: str(pq.ParquetFile(file).read().to_pylist()) for file in files
        }
        matching_files = (
            file
            for file, text in file_contents.items()
            if re.search(rf"\b{erased_user_id}\b", text)
        )
        return {file.relative_to(root).parts[0] for file in matching_files}

    assert len(find_tables_containing_user()) == 12
    erasure.erase_closed_accounts(warehouse)
    assert find_tables_containing_user() == set()
    assert_rows_equal(
        warehouse.read(publishing.PUBLISHED_SONGPLAYS).select("user_id"), [(2,)]
    )
    assert warehouse.read(QUARANTINE).count() == 1


def test_duration_match_breaks_rounding_ties_by_smallest_song_id(spark):
    durations = {"S1": 30.3, "S2": 30.300000000000004, "S0": 30.0}
    catalog = catalog_frame(
        spark, [song(song_id=k, duration=v) for k, v in durations.items()]
    )
    events = events_frame(
        spark, [event(length=length) for length in (300.0, 1e300, 30.4)]
    )
    matched = match_by_duration(events, catalog).orderBy("gap_seconds")
    assert [row.song_id for row in matched.collect()] == ["S2", "S1", "S0"]
