"""Column expressions and conventions shared by the corpus operators.

Operators add their output columns to the input DataFrame. An existing column with the same name as
an output is replaced, and all other columns pass through unchanged, regardless of name. Every
operator reads invalid UTF-8 bytes, which Parquet does not reject, as U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(sanitize_text(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates expressions inside an array function's lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_fields_computed_once(df: DataFrame, fields: Column) -> DataFrame:
    """Add the `fields` of an expensive struct so that downstream filters cannot recompute it."""
    return df.select("*", F.inline(F.array(fields)))


def stash_columns(table: DataFrame, **inputs: Column | str) -> DataFrame:
    """Give the columns of `table` temporary names and append the operator's `inputs`."""
    names = [*_get_stashed_names(table), *inputs]
    return table.select("*", *inputs.values()).toDF(*names)


def restore(
    stashed_df: DataFrame, table: DataFrame, *kept: str, **results: Column
) -> DataFrame:
    """Select the stashed columns of `table` under their original names, plus `kept` and `results`."""
    results = {name: F.col(name) for name in kept} | results
    original_cols = (
        F.col(stashed_name).alias(name)
        for stashed_name, name in zip(_get_stashed_names(table), table.columns)
        if name.lower() not in results
    )
    return stashed_df.select(
        *original_cols, *(col.alias(name) for name, col in results.items())
    )


def replace_text(stashed_df: DataFrame, table: DataFrame, text: Column) -> DataFrame:
    """Restore the stashed columns of `table`, replacing its text column with `text`.

    If the table has an `n_chars` column, it is recomputed for rows whose text changed.
    """
    text_col = get_stashed_name(table, "text")
    updates = {text_col: text}
    if length_col := get_stashed_name(table, "n_chars"):
        new_length = F.length(text).cast(stashed_df.schema[length_col].dataType)
        unchanged = text.eqNullSafe(F.col(text_col))
        updates[length_col] = F.when(unchanged, F.col(length_col)).otherwise(new_length)
    return restore(stashed_df.withColumns(updates), table)


def get_stashed_name(table: DataFrame, name: str) -> str | None:
    """Return the temporary name `stash_columns` gives column `name`, or None if it is missing."""
    return dict(zip(map(str.lower, table.columns), _get_stashed_names(table))).get(name)


def _get_stashed_names(table: DataFrame) -> list[str]:
    return [f"_stowed_{position}" for position in range(len(table.columns))]
