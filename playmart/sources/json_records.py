"""Parse JSON lines into typed records and classify them as valid or invalid.

The parsing functions take a DataFrame with a `line` column and pass its other columns through.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from playmart.functions.conversion import try_convert
from playmart.tables import TableSpec

# Possible values of the `verdict` column.
GOOD = "good"
BLANK = "blank"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

_TOP_LEVEL_PATH = re.compile(r"""\$(?:\['(.*)'\]|\["(.*)"\]|\.(\w+))""", re.DOTALL)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


@dataclass(frozen=True)
class RecordFormat:
    """A target table and the top-level JSON key that maps to each of its columns."""

    spec: TableSpec
    keys: tuple[str, ...]

    def __post_init__(self):
        if len(self.keys) != len(self.spec.fields):
            raise ValueError(
                f"{self.spec.name} has {len(self.spec.fields)} columns,"
                f" but the mapping has {len(self.keys)}"
            )

    @classmethod
    def by_name(cls, spec: TableSpec) -> RecordFormat:
        """Map each column to the JSON key with the same name."""
        return cls(spec, tuple(spec.columns))

    @classmethod
    def by_paths(cls, spec: TableSpec, json_paths: Sequence[str]) -> RecordFormat:
        """Map columns by position to JSON paths of the form `$['key']` or `$.key`."""
        return cls(spec, tuple(map(_parse_top_level_key, json_paths)))


def _parse_top_level_key(path: str) -> str:
    match = _TOP_LEVEL_PATH.fullmatch(path)
    if not match or "][" in path:
        raise ValueError(f"{path!r} is not the path of a top-level JSON key")
    return match[match.lastindex]


def _expand_without_pushdown(struct: Column) -> Column:
    """Expand a struct into columns using a generator, which blocks predicate pushdown. With a
    plain projection, each pushed-down filter would parse and convert the line again."""
    return F.inline(F.array(struct))


def _with_record(lines_df: DataFrame, record_type: DataType) -> DataFrame:
    """Add `record`, which is null unless the line is exactly one valid JSON object."""
    # Spark's parser ignores trailing content after the first value. Wrap the line in an envelope
    # with two random keys, so the parser must consume the whole line to reach the second key.
    envelope_keys = [token_hex(6), token_hex(6)]
    prefix = f'{{"_envelope":{{"{envelope_keys[0]}":'
    suffix = f',"{envelope_keys[1]}":null}}}}'
    schema = StructType().add("_envelope", MapType(StringType(), record_type))
    parsed = F.from_json(
        F.concat(F.lit(prefix), "line", F.lit(suffix)),
        schema.add("_corrupt", StringType()),
        _STRICT_JSON_OPTIONS,
    )
    expanded_df = lines_df.select("*", _expand_without_pushdown(parsed))
    is_valid = F.isnull("_corrupt") & (F.map_keys("_envelope") == F.lit(envelope_keys))
    record = F.when(is_valid, F.col("_envelope")[envelope_keys[0]])
    return expanded_df.withColumn("record", record).drop("_envelope", "_corrupt")


def json_objects(lines_df: DataFrame, value_type: DataType) -> DataFrame:
    """Keep lines that are a single JSON object, adding its top-level entries as a `record` map."""
    return _with_record(lines_df, MapType(StringType(), value_type)).filter(
        F.isnotnull("record")
    )


def coerce_types(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert string columns to the types declared in `spec`.

    Empty strings become null in non-string columns. Other values that fail conversion also
    become null, and `column_name` identifies the first such column in the row.
    """
    non_string_fields = [field for field in spec.fields if field.data_type != "string"]
    raw_aliases = {field.name: f"_raw_{field.name}" for field in non_string_fields}
    converted_df = raw_df.withColumns(
        {
            field.name: try_convert(raw_df[field.name], field.data_type)
            for field in non_string_fields
        }
        | {alias: raw_df[name] for name, alias in raw_aliases.items()}
    )
    failures = (
        F.when(F.isnull(name) & (F.trim(alias) != ""), name)
        for name, alias in raw_aliases.items()
    )
    first_failure = F.coalesce(*failures, F.lit(None).cast("string"))
    return converted_df.withColumn("column_name", first_failure).drop(
        *raw_aliases.values()
    )


def extract_raw_values(lines_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Add `is_object` and each column's raw text: strings unescaped, other values as JSON."""
    keys = list(dict.fromkeys(record_format.keys))
    parsed_df = _with_record(
        lines_df, StructType([StructField(key, StringType()) for key in keys])
    )
    # JSON keys are case-sensitive but Spark field names are not, so access fields by position.
    positional_schema = ", ".join(
        f"key{position}: string" for position in range(len(keys))
    )
    value_exprs = (
        f"record.key{keys.index(key)} AS `{column}`"
        for column, key in zip(record_format.spec.columns, record_format.keys)
    )
    return (
        parsed_df.withColumn(
            "record", F.col("record").cast(f"struct<{positional_schema}>")
        )
        .selectExpr("*", "record IS NOT NULL AS is_object", *value_exprs)
        .drop("record")
    )


def parse_records(lines_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Add the typed columns, a `verdict` and the `column_name` of the first failed conversion."""
    typed_df = coerce_types(
        extract_raw_values(lines_df, record_format), record_format.spec
    )
    verdict = (
        F.when(F.isnotnull("column_name"), BAD_VALUE)
        .when(F.col("is_object"), GOOD)
        .when(F.col("line").rlike(r"\A *\r?\z"), BLANK)
        .otherwise(MALFORMED)
    )
    classified_df = typed_df.withColumn("verdict", verdict).drop("is_object")
    return classified_df.select(_expand_without_pushdown(F.struct("*")))


def is_valid_record() -> Column:
    return F.col("verdict") == GOOD


def is_invalid_record() -> Column:
    return F.col("verdict").isin(MALFORMED, BAD_VALUE)


def parse_valid_records(
    lines_df: DataFrame, record_format: RecordFormat, strict: bool = False
) -> DataFrame:
    """Return the valid typed records. Invalid records are dropped, or fail the job if `strict`."""
    predicate = is_valid_record()
    if strict:
        error_message = F.concat_ws(
            " ", F.lit("bad record:"), "verdict", "column_name", "line"
        )
        predicate = F.when(is_invalid_record(), F.raise_error(error_message)).otherwise(
            predicate
        )
    return (
        parse_records(lines_df, record_format)
        .filter(predicate)
        .drop("line", "verdict", "column_name")
    )


def bad_records(lines_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return the invalid lines with a `reason` and, for conversion failures, the `column_name`."""
    invalid_df = parse_records(lines_df, record_format).filter(is_invalid_record())
    return invalid_df.select(
        *lines_df.columns, F.col("verdict").alias("reason"), "column_name"
    )
