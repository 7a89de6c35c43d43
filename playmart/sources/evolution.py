"""Schema evolution for staging tables when new keys appear in the source."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from playmart.sources.json_files import read_lines
from playmart.sources.json_records import is_valid_record, parse_records
from playmart.sources.staging import Source
from playmart.sources.warehouse import Warehouse
from playmart.tables import Field


def add_new_staging_columns(
    warehouse: Warehouse, source: Source, max_new_keys: int = 500
) -> list[str]:
    """Add a string column for each unmapped top-level JSON key in the valid records.

    Returns the new keys. Existing rows are not rewritten. Each column is registered with its JSON
    key, so later loads of the source populate it. Raises ValueError if there are more than
    `max_new_keys` new keys, which suggests that the source is using data values as keys.
    """
    current_format = source.format_in(warehouse)
    lines = read_lines(warehouse.spark, source.root).select("line")
    records = parse_records(lines, source.record_format).filter(is_valid_record())
    keys = records.select(F.explode(F.json_object_keys("line")).alias("key"))
    new_key_rows = (
        keys.filter(~F.col("key").isin(*current_format.keys))
        .distinct()
        .take(max_new_keys + 1)
    )
    if len(new_key_rows) > max_new_keys:
        raise ValueError(f"{source.root} has more than {max_new_keys} new keys")

    new_keys = sorted(key for (key,) in new_key_rows)
    new_fields = (
        Field(
            f"extra_{ordinal}_{re.sub('[^a-z0-9]+', '_', key.lower())}",
            "string",
            json_key=key,
        )
        for ordinal, key in enumerate(new_keys, len(current_format.keys) + 1)
    )
    warehouse.add_columns(source.spec, *new_fields)
    return new_keys
