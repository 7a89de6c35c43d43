"""Text expressions."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_label(label: Column | str, default: str = "") -> Column:
    """Replace null labels with `default`, so that unlabelled rows form an ordinary group."""
    return F.coalesce(label, F.lit(default))


def string_length(text: Column | str) -> Column:
    """Return the length in code points, the unit of declared column widths. Null stays null."""
    return F.length(text)


def row_key(columns: Iterable[str], separator: str = "-") -> Column:
    """Concatenate the columns into a string key. Nulls become '', so no separator is skipped."""
    return F.concat_ws(
        separator, *(coalesce_label(F.col(name).cast("string")) for name in columns)
    )


def normal_form(text: Column) -> Column:
    """Normalize to Unicode NFC, lowercase, trim, and collapse repeated spaces."""

    @F.pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    # Spark has no NFC function. ASCII is already NFC, so only non-ASCII text is sent to the UDF.
    non_ascii = F.when(F.octet_length(text) > F.length(text), text)
    return F.regexp_replace(
        F.trim(F.lower(F.coalesce(to_nfc(non_ascii), text))), " {2,}", " "
    )
