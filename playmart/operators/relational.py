"""Projections, counts, orderings and unions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the source columns of `mapping` in order and rename them to their targets."""
    return df.select(
        *(F.col(source).alias(target) for source, target in mapping.items())
    )


def distinct_rows(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Return the distinct combinations of `columns`; null equals null and NaN equals NaN."""
    return df.select(*columns).distinct()


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Test membership like `isin`, except that None in `values` matches null."""
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a condition that is true where the column is null or NaN."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.isnull(name) | F.isnan(name)
    return F.isnull(name)


def fill_missing(df: DataFrame, value: str = "") -> DataFrame:
    """Cast every column to string, replacing null and NaN with `value`."""
    return df.withColumns(
        {
            name: F.when(is_missing(df, name), value).otherwise(
                F.col(name).cast("string")
            )
            for name in df.columns
        }
    )


def count_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    count_column: str = "row_count",
    counted: str = "*",
) -> DataFrame:
    """Count the rows, or the non-null values of `counted`, per group. Null keys form a group."""
    return df.groupBy(*keys).agg(F.count(counted).alias(count_column))


def sum_by(df: DataFrame, keys: Sequence[Column | str], *measures: str) -> DataFrame:
    """Sum `measures` per group, keeping their column names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def sort_by_count(
    df: DataFrame, count_column: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort descending by `count_column`, then ascending by `tiebreakers`."""
    return df.orderBy(F.desc(count_column), *tiebreakers)


def top_k(
    df: DataFrame, count_column: str, k: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `count_column`. Each task keeps `k` rows, avoiding a full sort."""
    return sort_by_count(df, count_column, tiebreakers).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    k: int,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top `k` rows by `count_column`, with their 1-based rank in `place`.

    Spark applies the limit before the shuffle as well, so even a very large group shuffles at most
    `k` rows from each task.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(count_column), *tiebreakers)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return `n` arbitrary rows or, for repeatable results, the first `n` by `order_by` (nulls last)."""
    return (df.orderBy(*map(F.asc_nulls_last, order_by)) if order_by else df).limit(n)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Keep all rows for about `fraction` of the non-null keys, sampled by a hash of key and seed."""
    uniform = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    return not_null(df, key).filter(uniform < fraction)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def union_labelled(batches: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending a `label_column` that holds each one's name."""
    return union_batches(
        df.select(F.lit(name).alias(label_column), "*") for name, df in batches.items()
    )
