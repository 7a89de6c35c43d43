"""Literal column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_array(values: Iterable[int]) -> Column:
    """Build a non-empty array literal, sent as one string to avoid a JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
