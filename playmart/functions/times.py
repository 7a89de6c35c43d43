"""Arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

Spark's `date_trunc`, `timestamp_millis` and `timestampdiff` convert through the session time zone
and shift values that fall into its daylight-saving gaps, so none of them is used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Supported range in epoch milliseconds: the start of year 1 to the end of year 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds."""
    return F.expr(f"INTERVAL {count} SECONDS")


def epoch_millis_to_ts(millis: Column | str) -> Column:
    return F.timestamp_add("MILLISECOND", millis, F.expr(_EPOCH))


def ts_to_epoch_millis(ts: Column) -> Column:
    """Convert `ts` to epoch milliseconds, rounding down."""
    return F.floor((ts - F.expr(_EPOCH)).cast("decimal(20, 6)") * 1000).cast("bigint")


def weekday(ts: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(ts) - 1


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before the date of `ts`."""
    return F.date_sub(F.to_date(ts), F.weekday(ts))


def hour_start(ts: Column | str) -> Column:
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. `week` is the ISO week; `year` is the calendar year."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": weekday(ts),
    }
