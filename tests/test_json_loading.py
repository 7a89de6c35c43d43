"""Tests for reading JSON directory trees. The malformed records are synthetic."""

import json
from pathlib import Path

import pytest

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.session import settings
from playmart.sources import json_files, queries
from playmart.sources.json_records import (
    RecordFormat,
    parse_valid_records,
    parse_records,
)
from playmart.sources.line_archive import restore_files, with_archived_paths
from playmart.sources.staging import QUARANTINE, Source, load_files_strict, load_source
from playmart.tables import TableSpec, fields
from tests.samples import (
    LOG_PATHS,
    event,
    line_table,
    log_line,
    song_line,
    write_dataset,
    write_files,
)
from tests.support import assert_rows_equal, get_executed_plan

PAIR_SPEC = TableSpec("pair", fields(name="string", size="int"))


def lines_frame(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_parse_records_requires_exactly_one_valid_object_per_line(spark):
    lines_by_status = {
        "good": [
            "{}",
            ' {"size": 1} ',
            '{"size": " "}',
            '{"Size": "x"}',
            '{"size": 1}\r',
        ],
        "blank": ["", "   "],
        "bad_value": [
            '{"size": 1.0}',
            '{"size": [1]}',
            '{"size": true}',
            '{"size": "1 1"}',
        ],
        "malformed": [
            "null",
            "7",
            "\t",
            '""',
            '[{"size": 1}]',
            '{"size": 1',
            '{"size": 1}}',
            '{"size": 1} trailing',
            '{"size": 1}{"size": 2}',
            '{"size": 1},{"size": 2}',
            '{"size": 1}],"other":[2',
            '{"size": 1}]}',
            '{"size": 1,}',
            "{'size': 1}",
            '{"size": NaN}',
            '{"size": 01}',
            r'{"other": "\x"}',
        ],
    }
    expected = [
        (line, status) for status, lines in lines_by_status.items() for line in lines
    ]
    lines = lines_frame(spark, [line for line, _ in expected])
    parsed_df = parse_records(lines, RecordFormat.by_name(PAIR_SPEC))
    assert_rows_equal(parsed_df.select("line", "verdict"), expected)


def test_string_columns_preserve_non_string_values_as_json_text(spark):
    values = [r'" é😀 "', '""', "1979", "true", '{"a":[1]}', "null"]
    lines = lines_frame(spark, [f'{{"name": {value}}}' for value in values])
    names_df = parse_valid_records(lines, RecordFormat.by_name(PAIR_SPEC)).select(
        "name"
    )
    assert_rows_equal(
        names_df, [(" é😀 ",), ("",), ("1979",), ("true",), ('{"a":[1]}',), (None,)]
    )


def test_json_paths_map_by_position_and_are_case_sensitive(spark):
    lines = lines_frame(spark, ['{"a.b": "1", "A.B": 2, "name": "unused", "size": 3}'])
    for paths, expected in (
        (["$['a.b']", '$["A.B"]'], ("1", 2)),
        (["$.size", "$['size']"], ("3", 3)),
    ):
        assert_rows_equal(
            parse_valid_records(lines, RecordFormat.by_paths(PAIR_SPEC, paths)),
            [expected],
        )


@pytest.mark.parametrize(
    "paths", [["$.name"], ["$.name", "size"], ["$.name", "$['a']['b']"]]
)
def test_invalid_json_path_mappings_are_rejected(paths):
    with pytest.raises(ValueError):
        RecordFormat.by_paths(PAIR_SPEC, paths)


def test_read_json_paths_parses_mapping_file(spark, tmp_path):
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": LOG_PATHS}, indent=2))
    assert json_files.read_json_paths(spark, str(tmp_path / "paths.json")) == LOG_PATHS


def test_events_round_trip_through_json(spark, tmp_path):
    events = [
        event(),
        event(userid=None, ts=None, song='"é" \\ 😀'),
        event(userid=2**40),
    ]
    root = write_files(
        tmp_path, {"deep/er/day.json": [log_line(row) for row in events]}
    )
    loaded_df = json_files.load_json_paths(spark, root, STAGING_EVENTS, LOG_PATHS)
    assert_rows_equal(
        loaded_df,
        [tuple(row[name] for name in STAGING_EVENTS.columns) for row in events],
    )
    assert get_executed_plan(loaded_df).count("from_json") == 1


def test_strict_load_fails_on_a_bad_record(spark, tmp_path):
    root = write_files(
        tmp_path, {"songs.json": [song_line(), song_line(year="unknown")]}
    )
    assert (
        json_files.load_json_auto(spark, root, STAGING_SONGS, strict=False).count() == 1
    )
    with pytest.raises(Exception, match="bad record: bad_value year"):
        json_files.load_json_auto(spark, root, STAGING_SONGS).count()


def test_scan_infers_one_schema_for_all_files(spark, tmp_path):
    files = {
        "a.json": ['{"x": 1}', "cut"],
        "b/c.json": ['{"y": "z"}'],
        "d.txt": ['{"w": 1}'],
    }
    scanned_df = json_files.scan_json_tree(
        spark, write_files(tmp_path / "tree", files), strict=False
    )
    assert scanned_df.dtypes == [("x", "bigint"), ("y", "string")]
    assert_rows_equal(scanned_df, [(1, None), (None, "z")])
    assert (
        json_files.scan_json_tree(spark, write_files(tmp_path / "none", {})).columns
        == []
    )


def test_quarantine_line_numbers_are_correct_across_file_splits(
    spark, warehouse, tmp_path
):
    lines = [["cut {", "", song_line(), song_line()][i % 7 % 4] for i in range(500)]
    root = write_files(
        tmp_path / "root 1%", {"big+file é.json": lines, "small.json": lines[2:4]}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert json_files.read_lines(spark, root).rdd.getNumPartitions() > 10
        load_source(warehouse, Source.catalog(root))
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("file_path", "line_no"),
        [("big+file é.json", i) for i, line in enumerate(lines, 1) if line == "cut {"],
    )
    assert warehouse.read(STAGING_SONGS).count() == lines.count(song_line()) + 2


def test_bad_record_rejects_all_splits_of_its_own_file_only(spark, warehouse, tmp_path):
    files = {
        "bad.json": [song_line()] * 100 + ["", song_line(year=1.5), "cut"],
        "good.json": [song_line(song_id="kept")] * 2,
        "blank.json": [" "],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        report_df = load_files_strict(
            warehouse, Source.catalog(write_files(tmp_path, files))
        )
    assert_rows_equal(
        report_df,
        [
            ("bad.json", 102, 2, 102, 0),
            ("good.json", 2, 0, None, 2),
            ("blank.json", 0, 0, None, 0),
        ],
    )
    assert_rows_equal(warehouse.read(STAGING_SONGS).select("song_id"), [("kept",)] * 2)


def test_restored_files_are_byte_identical(spark, tmp_path):
    files = {"a/b.json": [f"line é {i}" for i in range(25_000)], "c.txt": ["", " "]}
    output_dir = restore_files(
        spark.createDataFrame(line_table(files)), str(tmp_path / "new folder")
    )
    for name, lines in files.items():
        assert (
            Path(output_dir, name).read_bytes()
            == "".join(f"{line}\n" for line in lines).encode()
        )


def test_restore_files_prevents_hidden_files_and_path_traversal(spark, tmp_path):
    names = [
        "../up.json",
        "/abs.json",
        "a//b.json",
        "_x/.y.json",
        "k=v/a:b*[c].json",
        "%41 +.json",
    ]
    archive_df = spark.createDataFrame(line_table({name: ["{}"] for name in names}))
    output_dir = restore_files(archive_df, str(tmp_path / "inner"))
    manifest_df = with_archived_paths(json_files.source_manifest(spark, output_dir))
    assert_rows_equal(manifest_df, [(name, 3) for name in names])
    assert [path.name for path in tmp_path.iterdir()] == ["inner"]


def test_hidden_files_are_listed_and_loaded(spark, warehouse, tmp_path):
    names = [
        "a.json",
        "_b.json",
        "_late/c.json",
        ".d.json",
        "x/.y/é +%.json",
        "_k=v/e.json",
    ]
    files = {name: [song_line(song_id=name), "cut"] for name in names}
    root = write_files(tmp_path, files | {"_f.json.tmp": [song_line()], "_SUCCESS": []})
    file_sizes = [(name, (tmp_path / name).stat().st_size) for name in names]
    assert_rows_equal(json_files.source_manifest(spark, root), file_sizes)

    load_source(warehouse, Source.catalog(root))
    for songs_df in (
        warehouse.read(STAGING_SONGS),
        json_files.load_json_auto(spark, root, STAGING_SONGS, strict=False),
        json_files.scan_json_tree(spark, root, strict=False),
    ):
        assert_rows_equal(songs_df.select("song_id"), [(name,) for name in names])
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("file_path", "line_no"),
        [(n, 2) for n in names],
    )


def test_distributed_file_listing_handles_many_subdirectories(spark, tmp_path):
    names = ["_top.json", *(f"top/{i}/deep/_{i}.json" for i in range(70))]
    root = write_files(tmp_path, {name: ["{}"] for name in names})
    assert_rows_equal(
        json_files.source_manifest(spark, root), [(name, 3) for name in names]
    )


@pytest.mark.parametrize("split_bytes", [5, 12, 10_000])
def test_hidden_and_visible_files_yield_identical_lines(spark, tmp_path, split_bytes):
    for name in ("a.json", "_a.json"):
        content = "\ufeffone\n\né\r\n\ufeffa much longer line\nfour\nend"
        (tmp_path / name).write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        lines = json_files.read_lines(spark, str(tmp_path)).collect()
    hidden_file_lines = [
        (row.line,) for row in lines if row.file_uri.endswith("/_a.json")
    ]
    assert_rows_equal(
        hidden_file_lines,
        [(row.line,) for row in lines if row.file_uri.endswith("/a.json")],
    )
    assert len(hidden_file_lines) == 6


def test_line_with_byte_order_mark_is_either_loaded_or_quarantined(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, log_files={"day.json": ["\ufeff" + log_line()] * 2}
    )
    assert queries.load_event_log(spark, data_dir).count() == 1
    assert_rows_equal(
        queries.quarantine_bad_records(spark, data_dir).select("line_no"), [(2,)]
    )
