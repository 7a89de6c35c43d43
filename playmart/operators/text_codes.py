"""Dictionary encoding of frequent strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import materialize
from playmart.session import is_simple_scan, scanned_bytes

# Below this size, shuffling the raw strings is cheaper than a pass to build the dictionary.
_WORTH_CODING_BYTES = 8 << 20

# These limit the size of the broadcast dictionary. Other strings are shuffled unencoded.
_CODE_BITS = 15
_MAX_ENCODED_BYTES = 512

_CODES_COLUMN = "_codes"


class DictionaryEncoder:
    """Dictionary encoder for the most frequent strings in up to four `columns` of a stored table.

    A shuffle writes a string once for every row that contains it. Encoded rows are equal on
    `columns` and `added` if and only if the originals were equal on `columns`, so they can be merged
    and compared without decoding. Encoding is skipped if the table is small or expensive to compute.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        if len(columns) * _CODE_BITS > 63:
            raise ValueError(
                f"at most {63 // _CODE_BITS} columns can be coded, not {len(columns)}"
            )
        self.added: list[str] = []
        self._shifts: dict[str, int] = {}
        if is_simple_scan(rows) and scanned_bytes(rows) >= _WORTH_CODING_BYTES:
            self.added = [_CODES_COLUMN]
            self._shifts = {name: i * _CODE_BITS for i, name in enumerate(columns)}
            self._texts = materialize(_collect_frequent_strings(rows, columns))

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Encode any DataFrame with these columns, nulling strings whose code is stored in `added`."""
        if not self.added:
            return rows
        entries = self._texts.select(
            F.posexplode("texts").alias("at", "_text")
        ).coalesce(1)
        # Grouping tells Spark the strings are unique, so it can eliminate joins for unused codes.
        dictionary = F.broadcast(
            entries.groupBy("_text").agg((F.min("at") + 1).alias("_code"))
        )
        rows = rows.withColumn(_CODES_COLUMN, F.lit(0).cast("bigint"))
        for name, shift in self._shifts.items():
            code = F.shiftleft(F.zeroifnull("_code").cast("bigint"), shift)
            encoded = {
                name: F.when(F.isnull("_code"), F.col(name)),
                _CODES_COLUMN: F.col(_CODES_COLUMN) + code,
            }
            rows = rows.join(dictionary, F.col(name) == F.col("_text"), "left")
            rows = rows.withColumns(encoded).drop("_text", "_code")
        return rows

    def restore(self, rows: DataFrame) -> DataFrame:
        """Decode rows encoded by `shorten`, preserving partitioning and row order."""
        for name, shift in self._shifts.items():
            code = (F.shiftright(_CODES_COLUMN, shift) % 2**_CODE_BITS).cast("int")
            rows = rows.withColumn(
                name, F.coalesce(name, F.get(self._texts.scalar(), code - 1))
            )
        return rows.drop(*self.added)


def _collect_frequent_strings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row whose `texts` array holds the most frequent repeated strings."""
    strings = rows.select(F.explode(F.array(*columns)).alias("text"))
    counts = (
        strings.filter(F.octet_length("text") <= _MAX_ENCODED_BYTES)
        .groupBy("text")
        .count()
    )
    frequent = (
        counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .limit(2**_CODE_BITS - 1)
    )
    return frequent.agg(F.collect_list("text").alias("texts"))
