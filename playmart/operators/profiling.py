"""Data profiling: missing values, string lengths, cardinality, duplicates and skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.text import row_key, string_length
from playmart.operators.relational import (
    count_by,
    is_missing,
    not_null,
    sort_by_count,
    top_k,
    union_labelled,
)

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def profile_columns(
    rows: DataFrame, columns: Sequence[str], **metrics: Callable[[str], Column]
) -> DataFrame:
    """Compute `metrics` in a single pass over the table and return one row per column."""
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(metric(column).alias(name) for name, metric in metrics.items()),
        )
        for column in columns
    ]
    return rows.agg(F.array(*profiles).alias("reports")).select(F.inline("reports"))


def _weight(column: str | None) -> Column:
    return F.col(column) if column else F.lit(1)


def null_counts(rows: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    return profile_columns(
        rows, rows.columns, missing=lambda name: F.count_if(is_missing(rows, name))
    )


def max_string_lengths(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the maximum length in code points of `columns` (default: all string columns)."""
    columns = columns or [
        name for name, data_type in rows.dtypes if data_type == "string"
    ]
    if not columns:
        raise ValueError("the table has no string column to measure")
    return profile_columns(
        rows, columns, max_length=lambda name: F.max(string_length(name))
    )


def schema_profile(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Profile each column's position, type, missing and present counts, and maximum string length.

    If `weight` is given, each row is weighted by the value of that column.
    """
    dtypes = {name: data_type for name, data_type in rows.dtypes if name != weight}
    columns = list(dtypes)
    row_weight = _weight(weight)
    return profile_columns(
        rows,
        columns,
        column_no=lambda name: F.lit(columns.index(name) + 1),
        data_type=lambda name: F.lit(dtypes[name]),
        total_rows=lambda name: total(row_weight),
        missing=lambda name: total(row_weight, is_missing(rows, name)),
        present=lambda name: total(row_weight, ~is_missing(rows, name)),
        max_length=lambda name: (
            F.max(string_length(name))
            if dtypes[name] == "string"
            else F.lit(None).cast("int")
        ),
    )


def approx_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def estimate_distinct(name: str) -> Column:
        value_hash = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, SKETCH_PRECISION))

    return profile_columns(
        rows, rows.columns, non_null=F.count, distinct_values=estimate_distinct
    )


def value_counts(
    rows: DataFrame, column: str, count_column: str = "row_count"
) -> DataFrame:
    """Count the rows for each non-null value of `column`."""
    return count_by(not_null(rows, column), [column], count_column)


def key_frequencies(
    rows: DataFrame, keys: Sequence[str], count_column: str = "row_count"
) -> DataFrame:
    """Count the rows per candidate key value, most frequent first. Null keys are excluded."""
    return sort_by_count(
        count_by(not_null(rows, *keys), keys, count_column), count_column, keys
    )


def duplicate_rows(
    rows: DataFrame, columns: Sequence[str], k: int = 10, weight: str | None = None
) -> DataFrame:
    """Return the `k` most frequent combinations of `columns`, each serialized as a `row_key`."""
    counts = rows.groupBy(row_key(columns).alias("row_key")).agg(
        F.sum(_weight(weight)).alias("copies")
    )
    return top_k(counts, "copies", k, ["row_key"])


def key_skew(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure each column's skew as a partition key: cardinality, nulls and top value's share."""

    def compute_skew_stats(name: str) -> DataFrame:
        row_count = F.col("_rows")
        return count_by(rows, [name], "_rows").agg(
            total(row_count).alias("total_rows"),
            total(row_count, F.isnull(name)).alias("null_rows"),
            F.count(name).alias("distinct_values"),
            F.zeroifnull(F.max(F.when(F.isnotnull(name), row_count))).alias("top_rows"),
        )

    stats = union_labelled(
        {name: compute_skew_stats(name) for name in columns}, "column_name"
    )
    return stats.withColumn("top_share", F.try_divide("top_rows", "total_rows"))
