"""Profile the keys, value types and string lengths of raw JSON without a predefined schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from playmart.functions.aggregates import total
from playmart.functions.text import string_length
from playmart.operators.joins import balanced_join
from playmart.operators.relational import (
    count_by,
    sum_by,
    union_batches,
    union_labelled,
)
from playmart.plans.star import ARTIST_COLUMNS
from playmart.plays import PLAY_PAGE
from playmart.schemas import SONGS
from playmart.scratch import materialize
from playmart.sources.json_records import json_objects

JSON_KINDS = ("array", "boolean", "number", "object", "string")

# Source JSON keys for each candidate dimension.
_PLAY_DIMENSIONS = {
    "users": ["userId", "firstName", "lastName", "gender", "level"],
    "time": ["ts"],
}
_CATALOG_DIMENSIONS = {"songs": SONGS.columns, "artists": list(ARTIST_COLUMNS)}


def profile_sources(log_lines: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Profile missing values, types and max lengths per field of both sources and four dimensions.

    Each dataset is parsed once; the candidate dimension profiles reuse the same counts.
    """
    datasets = {
        "log": _field_counts(log_lines),
        "catalog": _field_counts(catalog_lines),
    }
    counts = materialize(union_labelled(datasets, "frame"))
    play_counts = counts.filter((F.col("frame") == "log") & F.col("is_play"))
    catalog_counts = counts.filter(F.col("frame") == "catalog")
    all_counts = union_batches(
        [
            counts,
            *(
                _dimension_field_counts(play_counts, *entry)
                for entry in _PLAY_DIMENSIONS.items()
            ),
            *(
                _dimension_field_counts(catalog_counts, *entry)
                for entry in _CATALOG_DIMENSIONS.items()
            ),
        ]
    )

    row_counts = all_counts.groupBy("frame").agg(
        total("records", F.isnull("field")).alias("total_rows")
    )
    json_types = (
        F.when(F.bool_or(F.col("kind") == json_type), json_type)
        for json_type in JSON_KINDS
    )
    per_field = (
        all_counts.filter(F.isnotnull("field"))
        .groupBy("frame", "field")
        .agg(
            total("records", F.isnotnull("kind")).alias("present"),
            F.concat_ws(",", *json_types).alias("json_types"),
            F.max("max_length").alias("max_length"),
        )
    )
    # Safe to broadcast: `row_counts` has one row for each of the six frames.
    return per_field.join(F.broadcast(row_counts), "frame").select(
        "frame",
        "field",
        "total_rows",
        (F.col("total_rows") - F.col("present")).alias("missing"),
        "json_types",
        "max_length",
    )


def _field_counts(lines: DataFrame) -> DataFrame:
    """Count records per field and value type. Rows with a null `field` hold the record totals."""
    entries = F.map_entries("record")
    record_sentinel = F.array(F.lit(None).cast("struct<key: string, value: variant>"))
    page = F.try_element_at("record", F.lit("page")).try_cast("string")
    values = (
        json_objects(lines, VariantType())
        .select(
            (page == PLAY_PAGE).alias("is_play"),
            _deduplicate_keys(entries).alias("entries"),
        )
        .select("is_play", F.inline(F.concat("entries", record_sentinel)))
        .withColumn(
            "data_type", F.substring_index(F.schema_of_variant("value"), "<", 1)
        )
    )
    length = F.when(
        F.col("data_type") == "STRING", string_length(F.col("value").cast("string"))
    )
    json_type = F.when(
        F.lower("data_type").isin(*JSON_KINDS), F.lower("data_type")
    ).when(F.col("data_type") != "VOID", "number")
    return (
        values.groupBy("is_play", F.col("key").alias("field"), "data_type")
        .agg(F.count("*").alias("records"), F.max(length).alias("max_length"))
        .withColumn("kind", json_type)
    )


def _deduplicate_keys(entries: Column) -> Column:
    """Keep only the last entry for each key in a record, matching the loader's behavior."""
    keys = entries["key"]
    deduped = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry.key)
        == F.size(keys) - index,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduped
    )


def _dimension_field_counts(
    counts: DataFrame, dimension: str, keys: Sequence[str]
) -> DataFrame:
    """Return the counts for `keys`, labelled with `dimension`, including keys that never occur."""
    expected_fields = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(keys))).alias("field")
    )
    observed_counts = counts.filter(F.isnull("field") | F.col("field").isin(*keys))
    return union_batches([observed_counts, expected_fields]).withColumn(
        "frame", F.lit(dimension)
    )


def detect_schema_drift(lines: DataFrame, mapped_keys: Sequence[str]) -> DataFrame:
    """Report keys missing from the mapping ('unmapped') or from records ('absent'), per file.

    A file has few distinct key lists, so records are aggregated by key list before exploding.
    """
    keys = F.map_keys("record").alias("keys")
    records = json_objects(lines, StringType())
    key_list_counts = materialize(count_by(records, ["file_path", keys], "records"))
    expected_keys = F.lit(list(mapped_keys))
    differences = {
        "unmapped": F.array_except("keys", expected_keys),
        "absent": F.array_except(expected_keys, "keys"),
    }
    findings = union_labelled(
        {
            finding: key_list_counts.select(
                "file_path", F.explode(diff).alias("json_key"), "records"
            )
            for finding, diff in differences.items()
        },
        "finding",
    )
    per_key = sum_by(findings, ["file_path", "json_key", "finding"], "records")
    per_file = key_list_counts.groupBy("file_path").agg(
        F.sum("records").alias("file_records")
    )
    return balanced_join(per_key, per_file, ["file_path"], costly=True)
