"""Tests for raw JSON profiling and schema drift detection. Malformed lines are synthetic."""

from playmart.quality.raw_fields import detect_schema_drift, profile_sources
from tests.samples import line_table
from tests.support import assert_rows_equal


def test_profile_distinguishes_json_types_and_reports_absent_fields(spark):
    log_lines = [
        r'{"page": "NextSong", "x": "é😀", "X": 1, "a.b": null}',
        '{"page": "Home", "x": [1], "userId": "12345"}',
        '{"x": {"y": 1}}',
        '{"x": true, "X": 1e999}',
        '{"x": "overridden", "x": 2.5}',
        "{}",
        "[1]",
    ]
    profile = profile_sources(
        spark.createDataFrame(line_table({"log.json": log_lines})),
        spark.createDataFrame(line_table({})),
    )
    assert_rows_equal(
        profile.filter("frame IN ('log', 'catalog') OR field IN ('userId', 'title')"),
        [
            ("log", "page", 6, 4, "string", 8),
            ("log", "x", 6, 1, "array,boolean,number,object,string", 2),
            ("log", "X", 6, 4, "number", None),
            ("log", "a.b", 6, 6, "", None),
            ("log", "userId", 6, 5, "string", 5),
            ("users", "userId", 1, 1, "", None),
            ("songs", "title", 0, 0, "", None),
        ],
    )


def test_schema_drift_counts_records_and_treats_null_as_present(spark):
    files = {
        "drifted.json": [
            '{"a": 1, "B": 2, "B": 3}',
            '{"B": {"b": 1}}',
            '{"a": 1, "b": 1}',
            "cut",
        ],
        "fine.json": ['{"b": null, "a": "x"}'],
    }
    assert_rows_equal(
        detect_schema_drift(spark.createDataFrame(line_table(files)), ["a", "b"]),
        [
            ("drifted.json", "B", "unmapped", 2, 3),
            ("drifted.json", "a", "absent", 1, 3),
            ("drifted.json", "b", "absent", 2, 3),
        ],
    )
