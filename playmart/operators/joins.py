"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.literals import integer_array
from playmart.operators.text_codes import DictionaryEncoder
from playmart.scratch import materialize
from playmart.session import fits_broadcast, shuffle_partitions

# Keys are counted in hash bins. A skewed bin is split into pieces well below one task's share.
_BINS_PER_TASK = 16
_PIECES_PER_TASK = 4

# Right and full joins are unsupported because replicated lookup rows would appear in the result.
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on `keys`, keeping the left key columns. With `null_safe`, null keys match."""
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"`{key}` {operator} `{aliases[key]}`" for key in keys)
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    costly: bool = False,
) -> DataFrame:
    """Join skewed `rows` to a `lookup` that has few rows per key.

    A lookup within the broadcast threshold is joined directly, without shuffling `rows`. Otherwise,
    an extra pass detects hot keys. Their rows are salted across as many tasks as needed, and only
    their lookup rows are replicated. Set `costly` if `rows` is expensive to recompute, so that it
    is materialized before the extra pass.
    """
    if costly and not fits_broadcast(lookup):
        rows = materialize(rows)
    return KeyDistribution(rows, keys).join(lookup, how, null_safe)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the `rows` that match `keys_df` on its columns (null-safe).

    If the key hashes can be broadcast, a semi join drops most non-matching rows. Otherwise `rows`
    is returned unfiltered. It is never shuffled.
    """
    key_hash = F.hash(_key_hash(rows, keys_df.columns))
    hashes = materialize(keys_df.select(key_hash.alias("_hash")).distinct())
    if not fits_broadcast(hashes):
        return rows
    return rows.join(hashes, key_hash == F.col("_hash"), "left_semi")


def exclude_rows(
    rows: DataFrame, excluded: DataFrame, codes: DictionaryEncoder | None = None
) -> DataFrame:
    """Anti-join `rows` to `excluded` on all columns of `excluded` (null-safe).

    Both inputs are scanned several times and should be materialized. If `excluded` is too large to
    broadcast, key hashes are compared first. When few overlap, only the rows with those hashes are
    shuffled for a full comparison. Otherwise all rows are, dictionary-encoded by `codes` if given.
    """
    keys = excluded.columns
    if not fits_broadcast(excluded):
        key_hash = _key_hash(rows, keys)
        common_hashes = rows.select(key_hash.alias("_hash")).intersect(
            excluded.select(key_hash)
        )
        if fits_broadcast(common_hashes := materialize(common_hashes)):
            hash_matches = key_hash == F.col("_hash")
            candidates = (
                df.join(common_hashes, hash_matches, "left_semi")
                for df in (rows, excluded)
            )
            false_positives = join_on(*candidates, keys, "left_anti", null_safe=True)
            return rows.join(common_hashes, hash_matches, "left_anti").union(
                false_positives
            )
    if codes is None:
        return join_on(rows, excluded, keys, "left_anti", null_safe=True)
    encoded = map(codes.shorten, (rows, excluded))
    return codes.restore(
        join_on(*encoded, keys + codes.added, "left_anti", null_safe=True)
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash `keys` after casting to their types in `rows`, as another table's types may differ."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def lookup_dimension(
    fact: DataFrame, dimension: DataFrame, key: str, costly: bool = False
) -> DataFrame:
    """Left-join `fact` to `dimension`. Duplicate dimension keys produce duplicate fact rows."""
    return star_join(fact, [(dimension, [key], "left")], costly)


def star_join(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, Sequence[str], str]],
    costly: bool = False,
) -> DataFrame:
    """Skew-join `fact` to each (dimension, keys, join type), keeping fact columns on name clashes."""
    if costly and not all(fits_broadcast(dimension) for dimension, _, _ in dimensions):
        fact = materialize(fact)
    joined = fact
    for dimension, keys, how in dimensions:
        new_columns = [name for name in dimension.columns if name not in joined.columns]
        joined = KeyDistribution(fact, keys).join(
            dimension.select(*keys, *new_columns), how, derived=joined
        )
    return joined


class KeyDistribution:
    """The distribution of a table's rows over its join keys. It is computed lazily and cached,
    so repeated joins of the same table need only one extra scan."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], num_tasks: int | None = None
    ):
        self.rows = rows
        self._keys = list(keys)
        self._tasks = num_tasks or shuffle_partitions(rows.sparkSession)
        self._bins = self._tasks * _BINS_PER_TASK

    def join(
        self,
        lookup: DataFrame,
        how: str = "inner",
        null_safe: bool = False,
        derived: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table, or a DataFrame `derived` from it, to `lookup`. See `balanced_join`."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"join type must be one of {_JOIN_TYPES}, not {how!r}")
        needs_salting = not fits_broadcast(lookup) and max(self._salts_per_bin) > 1
        rows = self.rows if derived is None else derived
        if not needs_salting:
            return join_on(rows, lookup, self._keys, how, null_safe)

        num_salts = integer_array(self._salts_per_bin)[self._bin]
        # Salting by input partition spreads even identical rows and is stable across task retries.
        salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_on(salted, replicated, [*self._keys, "_salt"], how, null_safe).drop(
            "_salt"
        )

    def gather(
        self,
        lookup: DataFrame,
        salt_by: Sequence[str],
        salt: str,
        derived: DataFrame | None = None,
    ) -> DataFrame:
        """Inner-join to `lookup`, co-locating rows with the same join keys and `salt_by` values.

        A later grouping that includes the keys and the added `salt` column needs no shuffle.
        `lookup` is deduplicated. A DataFrame `derived` from the table can be joined in its place.
        """
        num_salts = integer_array(self._salts_per_bin)[self._bin]
        salted_keys = [*self._keys, salt]
        rows = self.rows if derived is None else derived
        salted = rows.withColumn(salt, F.pmod(F.xxhash64(*salt_by), num_salts))
        replicated = lookup.withColumn(
            salt, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted, replicated = (
            df.repartition(self._tasks, *salted_keys) for df in (salted, replicated)
        )
        return salted.join(replicated.distinct().hint("shuffle_hash"), salted_keys)

    @cached_property
    def _bin(self) -> Column:
        return F.pmod(_key_hash(self.rows, self._keys), F.lit(self._bins)).cast("int")

    @cached_property
    def _salts_per_bin(self) -> list[int]:
        """The number of salts per bin. The session, not the data, bounds the histogram's size."""
        bin_counts = dict(self.rows.groupBy(self._bin).count().collect())
        rows_per_salt = max(
            1, sum(bin_counts.values()) / self._tasks / _PIECES_PER_TASK
        )
        return [
            math.ceil(bin_counts.get(bin_id, 1) / rows_per_salt)
            for bin_id in range(self._bins)
        ]
