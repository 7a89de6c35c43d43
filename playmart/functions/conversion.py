"""Conversion of raw text to column types, stricter than Spark's casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.times import (
    MIN_EPOCH_MILLIS,
    MAX_EPOCH_MILLIS,
    epoch_millis_to_ts,
)

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_NUMBER = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def try_convert(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null for invalid values.

    Strings are unchanged. Numbers may have leading or trailing spaces; doubles must be finite,
    integers must be plain digits within the type's range, and timestamps are epoch milliseconds.
    """
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if data_type == "double":
        number = text.try_cast("double")
        return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)
    if data_type == "timestamp_ntz":
        millis = text.try_cast("bigint")
        is_valid = text.rlike(_INTEGER) & millis.between(
            MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS
        )
        return F.when(is_valid, epoch_millis_to_ts(millis))
    raise ValueError(f"raw values cannot be loaded as {data_type}")
