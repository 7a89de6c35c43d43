"""Order-dependent operators for groups that may be far too large for one task.

A window partitioned by user or session sends the whole group to one task. These operators
range-partition the rows by sort order instead. Each partition is processed independently and
then combined with a summary that has at most two rows per partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.functions.literals import integer_array
from playmart.operators.joins import join_on
from playmart.scratch import materialize
from playmart.session import TABLE_COMPRESSION

_RANGE_ID_COLUMN = "_range"

# monotonically_increasing_id stores the row number in these low bits, below the partition ID.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that supports partial aggregation: `merge` combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> RunningAggregate:
        """Create a running sum that is 0 for an empty window frame."""
        return cls(value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b))

    @classmethod
    def count(cls) -> RunningAggregate:
        return cls.sum(F.lit(1))

    @classmethod
    def min(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly `before` and `after` each row in its group.

    Groups are sorted ascending by `order_by`, which should be unique within a group. Without
    `keys`, the whole table is one group. This can express running totals, row numbers, lag (the
    maximum of the preceding rows) and lead (the minimum of the following rows).
    """
    aggregates = {**(before or {}), **(after or {})}
    direction = {
        name: F.asc if name in (before or {}) else F.desc for name in aggregates
    }

    def build_window(
        name: str, partition_by: Sequence[str], sort_by: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(direction[name], sort_by)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )
    local_aggregates = partitioned.withColumns(
        {
            name: agg.aggregate(agg.value).over(
                build_window(name, [_RANGE_ID_COLUMN, *keys], order_by)
            )
            for name, agg in aggregates.items()
        }
    )
    carryover = _aggregate_boundary_groups(partitioned, keys, aggregates).select(
        _RANGE_ID_COLUMN,
        *keys,
        F.struct(
            *(
                agg.aggregate(name)
                .over(build_window(name, keys, [_RANGE_ID_COLUMN]))
                .alias(name)
                for name, agg in aggregates.items()
            )
        ).alias("_carried"),
    )
    joined = join_on(
        local_aggregates,
        F.broadcast(carryover),
        [_RANGE_ID_COLUMN, *keys],
        "left",
        null_safe=True,
    )
    return joined.select(
        *df.columns,
        *(
            agg.merge(F.col(name), F.col("_carried")[name]).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _aggregate_boundary_groups(
    partitioned: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate each partition's first and last group, the only ones that can span partitions."""
    partials = partitioned.groupBy(_RANGE_ID_COLUMN, *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    if not keys:
        return partials
    group_struct = F.struct(*keys, *aggregates)
    boundaries = F.array_distinct(F.array(F.min(group_struct), F.max(group_struct)))
    return (
        partials.groupBy(_RANGE_ID_COLUMN)
        .agg(boundaries.alias("_ends"))
        .select(_RANGE_ID_COLUMN, F.inline("_ends"))
    )


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `next`, a struct of the next row's `order_by` columns, or null for a group's last row."""
    return with_running_aggregates(
        df, keys, order_by, after={"next": RunningAggregate.min(F.struct(*order_by))}
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    *,
    below: str | None = None,
    above: str | None = None,
    equal_is_above: bool = True,
) -> DataFrame:
    """As-of join each `left` row to its group's nearest preceding and following `right` rows.

    `below` and `above` name the output columns for the backward and forward match along `on`. Each
    is a struct of `on` and the other non-key columns of `right`, or null if there is no match.
    `right` must be unique on `keys` and `on`. The inputs are unioned and sorted to avoid a range join.
    """
    right_columns = [name for name in right.columns if name not in (*keys, on)]
    left_columns = [name for name in left.columns if name not in (*keys, on)]
    combined = left.withColumn("_turn", F.lit(0)).unionByName(
        right.select(
            *keys,
            on,
            F.lit(1 if equal_is_above else -1).alias("_turn"),
            F.struct(on, *right_columns).alias("_mark"),
        ),
        allowMissingColumns=True,
    )
    with_matches = with_running_aggregates(
        combined,
        keys,
        [on, "_turn", *left_columns],
        before={below: RunningAggregate.max("_mark")} if below else None,
        after={above: RunningAggregate.min("_mark")} if above else None,
    )
    return with_matches.filter(F.col("_turn") == 0).drop("_turn", "_mark")


def surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Prepend a gapless surrogate key column `name` that increments from `start` by `step`.

    Without `order_by`, no shuffle is needed and keys are assigned in arbitrary order. Rows are
    numbered within their partition and materialized once, so recomputing a lost task cannot
    produce duplicate keys. Only the row count of each partition is collected.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return add_surrogate_key(df, name, start, step)[0]


def add_surrogate_key(
    df: DataFrame, name: str, start: int = 1, step: int = 1
) -> tuple[DataFrame, int]:
    """Add a `surrogate_key` in the current row order and return the result with its row count."""
    row_id = F.monotonically_increasing_id()
    indexed = materialize(df.withColumn("_place", row_id), TABLE_COMPRESSION)
    partition_id = F.shiftright("_place", _ROW_NUMBER_BITS).cast("int")
    row_counts = Counter(dict(indexed.groupBy(partition_id).count().collect()))
    offsets = accumulate(
        (row_counts[i] for i in range(max(row_counts, default=0))), initial=0
    )
    row_index = (
        integer_array(offsets)[partition_id] + F.col("_place") % 2**_ROW_NUMBER_BITS
    )
    return (
        indexed.select((start + row_index * step).alias(name), *df.columns),
        row_counts.total(),
    )
