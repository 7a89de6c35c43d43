"""Tests for repairs, retractions, compaction and schema evolution. Malformed lines are synthetic."""

import json
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from playmart.plans import corrections, etl, incremental
from playmart.plans.compaction import compact_table, partition_file_stats
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, TIME, USERS
from playmart.sources.evolution import add_new_staging_columns
from playmart.sources.json_records import RecordFormat
from playmart.sources.staging import QUARANTINE, Source, load_source
from playmart.sources.warehouse import Warehouse
from playmart.streaming import loading, queries
from playmart.streaming.runner import event_stream
from tests.samples import (
    LOG_PATHS,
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
    SimulatedCrash,
    assert_rows_equal,
    run_sql_definition,
    collect_rows,
    stored_files,
)

MINUTES_PER_WEEK = 7 * 24 * 60


def test_repair_loads_exactly_once_when_job_crashes_after_staging(
    spark, warehouse, tmp_path
):
    log_dir = write_files(tmp_path / "log", {"day.json": ["cut", "also cut"]})
    catalog_dir = write_files(tmp_path / "songs", {"a.json": [song_line()]})
    etl.run_etl(warehouse, log_dir, LOG_PATHS, catalog_dir)
    lines = ["", log_line(userId="7"), log_line(userId="8")]
    repairs_df = spark.createDataFrame(
        [
            (repair_id, "log", "day.json", 1, line)
            for repair_id, line in enumerate(lines)
        ],
        "repair_id bigint, source string, file_path string, line_no bigint, line string",
    )
    formats = {"log": RecordFormat.by_paths(STAGING_EVENTS, LOG_PATHS)}
    with patch.object(warehouse, "swap_in", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        corrections.reload_quarantined_records(warehouse, repairs_df, formats)
    corrections.reload_quarantined_records(warehouse, repairs_df, formats)
    assert_rows_equal(warehouse.read(STAGING_EVENTS).select("userid"), [(7,)])
    assert_rows_equal(warehouse.read(SONGPLAYS).select("user_id"), [(7,)])
    assert_rows_equal(warehouse.read(QUARANTINE).select("line"), [("also cut",)])


def test_retraction_preserves_unaffected_facts_ids_and_partitions(spark, warehouse):
    retracted_date = date(2025, 2, 1)
    valid_events = [event(), event(ts=timestamp_at_minute(-MINUTES_PER_WEEK))]
    events = [
        *valid_events,
        event(file_date=retracted_date),
        event(userid=2, ts=timestamp_at_minute(1), file_date=retracted_date),
    ]
    warehouse.overwrite(corrections.DATED_EVENTS, events_frame(spark, events))
    warehouse.overwrite(corrections.DATED_SONGS, catalog_frame(spark, [song()]))
    etl.insert_star(warehouse)
    expected_rows = collect_rows(warehouse.read(SONGPLAYS).filter("user_id = 1"))
    unaffected_files = stored_files(warehouse.read(SONGPLAYS, ["2024-12-30"]))

    for _ in range(2):
        corrections.retract_deliveries(warehouse, log_date=retracted_date)
    assert_rows_equal(warehouse.read(SONGPLAYS), expected_rows)
    assert unaffected_files < stored_files(warehouse.read(SONGPLAYS))
    assert [warehouse.read(spec).count() for spec in (STAGING_EVENTS, TIME, USERS)] == [
        2,
        2,
        1,
    ]


def test_stream_resumes_after_compaction(spark, warehouse, tmp_path):
    start_stream = partial(
        loading.stream_events_and_songplays, catalog=catalog_frame(spark, [song()])
    )
    tables = (loading.DAILY_EVENTS, incremental.DAILY_SONGPLAYS)

    def ingest_events(*events):
        events_frame(spark, events).write.mode("append").parquet(str(tmp_path))
        start_stream(event_stream(spark, str(tmp_path)), warehouse).awaitTermination()

    ingest_events(
        event(), event(ts=None), event(ts=timestamp_at_minute(MINUTES_PER_WEEK))
    )
    ingest_events(event(), event(userid=2), event(userid=2, ts=None))
    for spec in tables:
        expected_rows = collect_rows(warehouse.read(spec))
        assert set(compact_table(warehouse, spec)) == {"2025-01-06", None}
        assert_rows_equal(warehouse.read(spec), expected_rows)
        assert_rows_equal(
            partition_file_stats(warehouse, spec).select("files"), [(1,)] * 3
        )
        assert compact_table(warehouse, spec) == []
    ingest_events(event(), event(userid=3))
    assert [warehouse.read(spec).count() for spec in tables] == [8, 6]


def test_compaction_preserves_all_streamed_rows(spark, awkward_dir):
    daily_stats = queries.compact_streamed_tables(spark, awkward_dir).collect()
    assert_rows_equal(
        [row[:6] for row in daily_stats],
        run_sql_definition(awkward_dir, "rows_per_event_date"),
    )
    assert {row.files_after for row in daily_stats} == {1} and max(
        row.files_before for row in daily_stats
    ) > 1


def test_added_columns_are_populated_by_later_loads_across_warehouse_instances(
    spark, warehouse, tmp_path
):
    original_files = stored_files(
        warehouse.store(STAGING_EVENTS, events_frame(spark, [event()]))
    )
    lines = [log_line(Page={"a": [1]}, device=None), log_line(status="bad", unseen=1)]
    first_source = Source.log(write_files(tmp_path / "1", {"a.json": lines}), LOG_PATHS)
    with pytest.raises(ValueError, match="new keys"):
        add_new_staging_columns(warehouse, first_source, max_new_keys=1)
    assert add_new_staging_columns(warehouse, first_source) == ["Page", "device"]
    load_source(warehouse, first_source)

    reopened_warehouse = Warehouse(spark, warehouse.location, "after_widening")
    second_source = Source.log(
        write_files(tmp_path / "2", {"b.json": [log_line(device="tv")]}), LOG_PATHS
    )
    assert add_new_staging_columns(reopened_warehouse, second_source) == []
    load_source(reopened_warehouse, second_source)
    reopened_warehouse.append(STAGING_EVENTS, events_frame(spark, [event()]))
    staging_df = reopened_warehouse.read(
        reopened_warehouse.definition(STAGING_EVENTS.name)
    )
    expected = [(None, None), ({"a": [1]}, None), (None, "tv"), (None, None)]
    actual = [
        (page and json.loads(page), device) for *_, page, device in staging_df.collect()
    ]
    assert_rows_equal(actual, expected)
    assert original_files < stored_files(staging_df)
