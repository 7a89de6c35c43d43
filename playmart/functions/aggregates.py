"""Aggregate expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def latest(column: str, by: str) -> Column:
    """Return the non-null `column` value with the greatest `by`; ties go to the greatest value."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct(by, column)))[column]


def argmax(metric: str, *columns: str) -> Column:
    """Return a struct of `columns` for the row with the max `metric`; ties go to the smallest."""
    return F.min(F.struct((-F.col(metric)).alias("_negated"), *columns))
