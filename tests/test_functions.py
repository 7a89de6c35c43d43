from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playmart.functions import text, times
from playmart.functions.conversion import try_convert


def applied(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


CONVERSIONS = {
    "int": {
        "7": 7,
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
        "1e2": None,
        "\t7": None,
        "7\n": None,
        "٧": None,
        "true": None,
        "": None,
    },
    "bigint": {str(2**63 - 1): 2**63 - 1, str(2**63): None, "7L": None},
    "double": {
        " -1.5e2 ": -150.0,
        ".5": 0.5,
        "5.": 5.0,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        "1.5d": None,
        "0x1p3": None,
        "12,5": None,
    },
    "timestamp_ntz": {
        "1741487400123": datetime(2025, 3, 9, 2, 30, 0, 123000),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
        "253402300800000": None,
        "-62135596800001": None,
        str(2**63 - 1): None,
        "2025-01-01": None,
    },
    "string": {" kept ": " kept ", "": ""},
}


@pytest.mark.parametrize("data_type", CONVERSIONS)
def test_try_convert(spark, data_type):
    expected = CONVERSIONS[data_type]
    assert (
        applied(spark, lambda col: try_convert(col, data_type), "string", expected)
        == expected
    )


def test_try_convert_rejects_unsupported_target_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        try_convert(F.lit("true"), "boolean")


def test_calendar_uses_iso_weeks_calendar_years_and_sunday_as_zero(spark):
    expected = {
        datetime(2018, 12, 31, 23, 59, 59, 999000): (23, 31, 1, 12, 2018, 1),
        datetime(2021, 1, 3): (0, 3, 53, 1, 2021, 0),
        None: (None,) * 6,
    }

    def to_calendar_struct(ts):
        return F.struct(*times.calendar_parts(ts).values())

    assert applied(spark, to_calendar_struct, "timestamp_ntz", expected) == expected


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 123999)
    for column_fn, expected in (
        (times.hour_start, datetime(2025, 3, 9, 2)),
        (times.week_start, date(2025, 3, 3)),
        (times.ts_to_epoch_millis, 1741487400123),
    ):
        assert applied(spark, column_fn, "timestamp_ntz", [dst_gap_ts]) == {
            dst_gap_ts: expected
        }


def test_epoch_millis_are_floored_before_1970(spark):
    expected = {datetime(1969, 12, 31, 23, 59, 59, 999500): -1}
    assert (
        applied(spark, times.ts_to_epoch_millis, "timestamp_ntz", expected) == expected
    )


def test_normal_form_normalizes_only_case_spaces_and_unicode_composition(spark):
    expected = {
        "  CAFÉ   Noir ": "café noir",
        "Café Noir": "café noir",
        "Cafe\tNoir!": "cafe\tnoir!",
        "": "",
        None: None,
    }
    assert applied(spark, text.normal_form, "string", expected) == expected


def test_length_counts_code_points(spark):
    expected = {"a😀 ": 3, "é": 2, None: None}
    assert applied(spark, text.string_length, "string", expected) == expected


def test_row_key_preserves_null_positions(spark):
    df = spark.createDataFrame([(None, 7, None)], "a string, b int, c double")
    assert df.select(text.row_key(df.columns)).first()[0] == "-7-"
