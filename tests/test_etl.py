"""End-to-end ETL tests on a synthetic batch with hand-calculated expected results."""

from datetime import datetime
from unittest.mock import patch

import pytest

from playmart.plans import etl, incremental, queries
from playmart.quality import audit, lenient
from playmart.reports import charts
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.scratch import materialize
from playmart.sources.staging import QUARANTINE, Source
from playmart.sources.warehouse import Warehouse
from tests.samples import LOG_PATHS, event, log_line, song_line, write_files
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    collect_rows,
    stored_files,
    written_plans,
)

NEW_YEARS_EVE = datetime(2018, 12, 31, 23, 59, 59, 999000)
SUNDAY = datetime(2021, 1, 3)

EXPECTED_SUMMARY = [
    ("staging_events", 7, 3),
    ("staging_songs", 5, 4),
    ("songplays", 4, 4),
    ("users", 4, 3),
    ("songs", 4, 4),
    ("artists", 3, 2),
    ("time", 2, 2),
]


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    events = [
        event(ts=NEW_YEARS_EVE),
        event(ts=NEW_YEARS_EVE, iteminsession=1),
        event(ts=SUNDAY, level="paid", song="Beta"),
        event(ts=NEW_YEARS_EVE, userid=2, gender="M", artist="Bo", session_id=2),
        event(userid=3, song="alpha"),
        event(userid=3, artist="Nobody"),
        event(userid=None, page="Home", artist=None, song=None),
    ]
    songs = [
        song_line(),
        song_line(),
        song_line(
            song_id="S2", title="Beta", artist_location="", artist_latitude=None, year=0
        ),
        song_line(song_id="S3", artist_id="A2", artist_name="Bo"),
        song_line(song_id="S4", title="Beta"),
    ]
    input_dir = tmp_path_factory.mktemp("delivery")
    log_dir = write_files(
        input_dir / "log", {"2018/events.json": [*map(log_line, events), "cut off"]}
    )
    return (
        log_dir,
        LOG_PATHS,
        write_files(input_dir / "catalog", {"A/B/songs.json": songs}),
    )


@pytest.fixture(scope="module")
def loaded(spark, delivery):
    warehouse = Warehouse.scratch(spark)
    etl.run_etl(warehouse, *delivery)
    return warehouse


def test_load_populates_all_tables_and_quarantines_bad_records(loaded):
    assert_rows_equal(etl.load_summary(loaded), EXPECTED_SUMMARY)
    assert_rows_equal(
        loaded.read(QUARANTINE),
        [("log", "2018/events.json", 8, "malformed", None, "cut off")],
    )


def test_facts_drop_duplicate_and_unmatched_plays_and_fan_out_ambiguous_songs(loaded):
    assert_rows_equal(
        loaded.read(SONGPLAYS).select("user_id", "song_id"),
        [(1, "S1"), (2, "S3"), (1, "S2"), (1, "S4")],
    )


def test_dimension_keys_repeat_when_attributes_differ(loaded):
    assert_rows_equal(
        loaded.read(USERS).select("user_id", "level"),
        [(1, "free"), (1, "paid"), (2, "free"), (3, "free")],
    )
    assert_rows_equal(
        loaded.read(ARTISTS).select("artist_id", "location"),
        [("A1", "Oslo"), ("A1", ""), ("A2", "Oslo")],
    )


def test_time_dimension_covers_matched_plays_only(loaded):
    assert_rows_equal(
        loaded.read(TIME),
        [(NEW_YEARS_EVE, 23, 31, 1, 12, 2018, 1), (SUNDAY, 0, 3, 53, 1, 2021, 0)],
    )


def test_reports_are_sorted_and_count_a_user_once_per_dimension_row(loaded):
    songplays_df, users_df, songs_df = map(loaded.read, (SONGPLAYS, USERS, SONGS))
    assert collect_rows(charts.top_songs(songplays_df, songs_df)) == [
        ("Alpha", 2),
        ("Beta", 2),
    ]
    by_gender = collect_rows(
        charts.top_songs_by_gender(songplays_df, users_df, songs_df)
    )
    assert by_gender == [("F", "Beta", 4), ("F", "Alpha", 2), ("M", "Alpha", 1)]


def test_lenient_fact_multiplicity_sums_to_plain_join_row_count(loaded):
    staging_dfs = map(loaded.read, (STAGING_EVENTS, STAGING_SONGS))
    candidates = lenient.build_songplays_lenient(*staging_dfs).collect()
    assert (len(candidates), sum(row.multiplicity for row in candidates)) == (7, 30)


def test_append_doubles_row_counts_and_overwrite_resets_tables(warehouse, delivery):
    etl.run_etl(warehouse, *delivery)
    initial_files = stored_files(warehouse.read(SONGPLAYS))
    etl.run_etl(warehouse, *delivery, mode="append")
    assert_rows_equal(
        etl.row_counts(warehouse),
        [(table, 2 * count) for table, count, _ in EXPECTED_SUMMARY],
    )
    assert_rows_equal(
        warehouse.read(SONGPLAYS).select("songplay_id"), [(n,) for n in range(1, 9)]
    )
    assert initial_files < stored_files(warehouse.read(SONGPLAYS))

    etl.run_etl(warehouse, *delivery)
    assert_rows_equal(etl.load_summary(warehouse), EXPECTED_SUMMARY)
    assert warehouse.read(QUARANTINE).count() == 1


@pytest.mark.parametrize("stops_in", [STAGING_SONGS, USERS], ids=lambda spec: spec.name)
def test_resume_recovers_using_only_stored_files(spark, warehouse, delivery, stops_in):
    original_append_row = warehouse.append_row

    def crash_before_commit(spec, **values):
        if values["table_name"] == stops_in.name:
            warehouse.overwrite(
                stops_in, materialize(warehouse.read(stops_in).limit(1))
            )
            raise SimulatedCrash
        original_append_row(spec, **values)

    with patch.object(warehouse, "append_row", crash_before_commit), pytest.raises(
        SimulatedCrash
    ):
        etl.run_etl(warehouse, *delivery)
    committed_tables = WAREHOUSE_TABLES[: WAREHOUSE_TABLES.index(stops_in)]
    committed_files = [stored_files(warehouse.read(spec)) for spec in committed_tables]

    restarted = Warehouse(
        spark, warehouse.location, database=f"restarted_in_{stops_in.name}"
    )
    for _ in range(2):
        etl.run_etl(restarted, *delivery, mode="resume")
    assert_rows_equal(etl.load_summary(restarted), EXPECTED_SUMMARY)
    assert restarted.read(QUARANTINE).count() == 1
    assert [
        stored_files(restarted.read(spec)) for spec in committed_tables
    ] == committed_files
    assert_rows_equal(
        restarted.read(etl.LOAD_PROGRESS),
        [
            (spec.name, 1 if spec in committed_tables else 2)
            for spec in WAREHOUSE_TABLES
        ],
    )


def test_incremental_merge_loads_only_new_files(warehouse, tmp_path):
    log_dir = write_files(tmp_path / "log", {"1.json": [log_line(), log_line(), "cut"]})
    catalog_dir = write_files(tmp_path / "songs", {"1.json": [song_line()]})
    with written_plans() as plans:
        etl.run_etl(warehouse, log_dir, LOG_PATHS, catalog_dir)
    assert sum("iteminsession" in plan.partition("\n")[0] for _, plan in plans) == 1
    initial_summary = collect_rows(etl.load_summary(warehouse))
    incremental.merge_log(warehouse, Source.log(log_dir, LOG_PATHS))
    incremental.backfill_late_catalog(warehouse, Source.catalog(catalog_dir))
    assert_rows_equal(etl.load_summary(warehouse), initial_summary)

    write_files(tmp_path / "log", {"2.json": [log_line(userId="2")]})
    assert incremental.merge_log(warehouse, Source.log(log_dir, LOG_PATHS)).count() == 1
    assert_rows_equal(
        warehouse.read(STAGING_EVENTS).select("userid"), [(1,), (1,), (2,)]
    )
    assert warehouse.read(QUARANTINE).count() == 1


def test_invalid_arguments_fail_before_tables_are_dropped(loaded, delivery, tmp_path):
    log_dir, json_paths, catalog_dir = delivery
    with pytest.raises(ValueError, match="mode"):
        etl.run_etl(loaded, *delivery, mode="merge")
    with pytest.raises(ValueError, match="mapping"):
        etl.run_etl(loaded, log_dir, json_paths[1:], catalog_dir)
    with pytest.raises(FileNotFoundError):
        etl.run_etl(loaded, log_dir, json_paths, str(tmp_path / "mistyped"))
    assert_rows_equal(etl.load_summary(loaded), EXPECTED_SUMMARY)


def test_reset_creates_seven_empty_tables_with_expected_schemas(spark, small_dir):
    expected = [
        (spec.name, position, field.name, field.data_type, 0)
        for spec in WAREHOUSE_TABLES
        for position, field in enumerate(spec.fields, 1)
    ]
    assert len(expected) == 59
    assert_rows_equal(queries.reset_warehouse(spark, small_dir), expected)


def test_empty_input_produces_empty_tables(spark, empty_dir):
    assert_rows_equal(
        queries.run_etl(spark, empty_dir),
        [(table, 0, 0) for table, _, _ in EXPECTED_SUMMARY],
    )


def test_audit_rerun_overwrites_report(warehouse, delivery):
    for _ in range(2):
        sections = audit.run_source_audit(warehouse, *delivery)
    assert_rows_equal(sections["page_counts"], [("NextSong", 6), ("Home", 1)])
    assert ("most_repeated_songplays", 6, 30) in collect_rows(
        audit.audit_summary(sections)
    )
