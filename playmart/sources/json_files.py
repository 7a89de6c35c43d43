"""Read directory trees of JSON Lines files directly on the executors.

All '.json' files are included. The `hidden_files` module handles those that Spark's readers skip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.paths import hadoop_path
from playmart.sources.hidden_files import list_hidden_files, read_hidden_files
from playmart.sources.json_records import (
    RecordFormat,
    parse_valid_records,
    is_invalid_record,
    is_valid_record,
    parse_records,
)
from playmart.tables import TableSpec

_JSON_TREE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}

# By default, streams ignore files over a week older than the newest, which can skip moved files.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def _relative_path(spark: SparkSession, root: str, uri_column: str) -> Column:
    """Convert a column of file URIs to paths relative to `root`."""
    depth = hadoop_path(spark, root)[1].depth()
    encoded_path = F.regexp_replace(
        uri_column, f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_path"
    )


def source_manifest(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """List the relative path and size of each input file without opening it."""
    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob
    )
    visible_df = files_df.select(
        _relative_path(spark, root, "_metadata.file_path"),
        F.col("length").alias("size_bytes"),
    )
    return visible_df.union(list_hidden_files(spark, root, glob))


def scan_json_tree(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Read all files into one DataFrame using schema inference, which requires an extra pass.

    Malformed lines fail the job if `strict` is set and are dropped otherwise. If there are no
    files, the result has no columns.
    """
    lines_df = read_lines(spark, root).select("line").filter(F.col("line").rlike(r"\S"))
    # PySpark only accepts JSON strings as an RDD, which would serialize every line through Python.
    json_dataset = getattr(lines_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.option("mode", "FAILFAST" if strict else "DROPMALFORMED")
    return DataFrame(reader._jreader.json(json_dataset), spark)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read each `line` of the '.json' files under `root`, with its file URI and split offset."""
    visible_df = _with_file_metadata(
        spark.read.options(**_JSON_TREE_OPTIONS).text(root, lineSep="\n")
    )
    return visible_df.union(read_hidden_files(list_hidden_files(spark, root), root))


def stream_lines(
    spark: SparkSession, root: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream lines from new files, excluding hidden files, at about `max_bytes` per micro-batch."""
    rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    reader = spark.readStream.options(
        **_JSON_TREE_OPTIONS, **_NO_FILE_AGE_LIMIT_OPTIONS, **rate_limit
    )
    return _with_file_metadata(reader.text(root, lineSep="\n"))


def load_json_paths(
    spark: SparkSession,
    root: str,
    spec: TableSpec,
    json_paths: Sequence[str],
    strict: bool = True,
) -> DataFrame:
    """Load typed records, mapping JSON paths to columns by position."""
    records_df = parse_valid_records(
        read_lines(spark, root), RecordFormat.by_paths(spec, json_paths), strict
    )
    return records_df.select(*spec.columns)


def load_json_auto(
    spark: SparkSession, root: str, spec: TableSpec, strict: bool = True
) -> DataFrame:
    """Load typed records, mapping JSON keys to columns by name."""
    records_df = parse_valid_records(
        read_lines(spark, root), RecordFormat.by_name(spec), strict
    )
    return records_df.select(*spec.columns)


def read_json_paths(spark: SparkSession, mapping_file: str) -> list[str]:
    """Read one JSON path per target column from a mapping file, in column order.

    The file is either JSON, `{"jsonpaths": [...]}`, or Parquet with `column_no` and `json_path`.
    """
    if mapping_file.endswith(".json"):
        mapping = spark.read.json(
            mapping_file, "jsonpaths array<string>", multiLine=True
        ).first()
        if mapping is None or not mapping.jsonpaths:
            raise ValueError(f"{mapping_file} has no 'jsonpaths' list")
        return mapping.jsonpaths
    rows = (
        spark.read.schema("column_no bigint, json_path string")
        .parquet(mapping_file)
        .collect()
    )
    return [row.json_path for row in sorted(rows)]


class ParsedFiles:
    """Parses input files once and persists both valid and invalid records to `folder`.

    Valid records are written to their own partition, `good_folder`, ready to be added to a table.

    Large files are read in multiple splits, so a task does not know its starting line number. Tasks
    record only the line order; line numbers are computed later, and only for invalid lines.
    `compact` adds a shuffle to avoid writing many small files when the input files are small.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        root: str,
        record_format: RecordFormat,
        folder: str,
        compact: bool = False,
    ):
        spark = lines_df.sparkSession
        indexed_df = lines_df.withColumn("line_id", F.monotonically_increasing_id())
        parsed_df = parse_records(
            indexed_df.hint("rebalance") if compact else indexed_df, record_format
        )
        parsed_df = parsed_df.withColumns(
            {
                "line": F.when(is_invalid_record(), F.col("line")),
                "loads": is_valid_record().cast("int"),
            }
        )
        parsed_df.write.partitionBy("loads").parquet(folder)
        self.good_folder = f"{folder}/loads=1"
        self._lines = spark.read.schema(parsed_df.schema).parquet(folder)
        self._file_path = _relative_path(spark, root, "file_uri")
        self._columns = record_format.spec.columns

    def good(self, skipped_df: DataFrame | None = None) -> DataFrame:
        """Return the valid records, excluding files whose `file_path` is in `skipped_df`."""
        valid_df = self._lines.filter("loads = 1")
        if skipped_df is not None:
            skipped_splits_df = (
                self._splits()
                .select("*", self._file_path)
                .join(skipped_df, "file_path", "semi")
            )
            valid_df = valid_df.join(
                skipped_splits_df, ["file_uri", "split_start"], "left_anti"
            )
        return valid_df.select(*self._columns)

    def bad(self) -> DataFrame:
        """Return invalid records as `file_path`, `line_no`, `reason`, `column_name` and `line`."""
        invalid_df = self._lines.filter("loads = 0").filter(is_invalid_record())
        return invalid_df.join(self._splits(), ["file_uri", "split_start"]).select(
            self._file_path,
            (F.col("line_id") + F.col("id_to_line_no")).alias("line_no"),
            F.col("verdict").alias("reason"),
            "column_name",
            "line",
        )

    def per_file(self) -> DataFrame:
        """Return `records`, `bad_records`, `first_bad_line` and a content `digest` per file."""
        return (
            self._splits()
            .groupBy(self._file_path)
            .agg(
                F.sum("records").alias("records"),
                F.sum("bad_records").alias("bad_records"),
                F.min(F.col("first_bad_id") + F.col("id_to_line_no")).alias(
                    "first_bad_line"
                ),
                F.sum("digest").cast("string").alias("digest"),
            )
        )

    def _splits(self) -> DataFrame:
        # xxhash64 ignores nulls, so include a null indicator for each column.
        hash_args = ", ".join(
            f"`{name}`, `{name}` IS NULL" for name in ("line", *self._columns)
        )
        splits_df = self._lines.groupBy("file_uri", "split_start").agg(
            F.count("*").alias("lines"),
            F.min("line_id").alias("first_id"),
            F.count_if(is_valid_record() | is_invalid_record()).alias("records"),
            F.count_if(is_invalid_record()).alias("bad_records"),
            F.min(F.when(is_invalid_record(), F.col("line_id"))).alias("first_bad_id"),
            F.sum(F.expr(f"xxhash64({hash_args})").cast("decimal(20)")).alias("digest"),
        )
        file_window = Window.partitionBy("file_uri").orderBy("split_start")
        line_offset = F.sum("lines").over(file_window) - F.col("lines")
        return splits_df.withColumn(
            "id_to_line_no", line_offset + 1 - F.col("first_id")
        )
