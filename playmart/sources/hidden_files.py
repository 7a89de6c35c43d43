"""Read files that Spark skips because a file or directory name starts with '_' or '.'.

In a delivery these are regular data files. Executors list and read them through Arrow.
"""

from __future__ import annotations

import codecs
import io
import logging
import math
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.paths import arrow_uri
from playmart.scratch import materialize

logger = logging.getLogger(__name__)

# Spark treats "_x=1" as a partition directory, so it is not hidden.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_(/|$)")

_FILE_LIST_SCHEMA = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
_FOLDERS_PER_TASK = 32
_LINES_PER_BATCH = 10_000


def list_hidden_files(
    spark: SparkSession, root: str, glob: str = "*.json"
) -> DataFrame:
    """Return the relative `file_path` and `size_bytes` of hidden files whose names match `glob`.

    As in Spark, listing moves from the driver to executors once a level has many directories.
    """
    empty_df = spark.sql("SELECT '' AS file_path, 0L AS size_bytes WHERE false")
    try:
        fs, base_path = FileSystem.from_uri(arrow_uri(spark, root))
    except (pa.ArrowException, OSError) as error:
        logger.warning(
            "names that start with '_' or '.' cannot be seen in %s: %s", root, error
        )
        return empty_df

    def filter_hidden(entries: list[FileInfo]) -> pa.RecordBatch:
        sizes = {
            file.path[len(base_path) :].lstrip("/"): file.size
            for file in entries
            if file.is_file and fnmatchcase(file.base_name, glob)
        }
        paths = list(filter(_HIDDEN_PATH_PATTERN.search, sizes))
        return pa.record_batch(
            [paths, [sizes[path] for path in paths]], schema=_FILE_LIST_SCHEMA
        )

    def scan_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            yield filter_hidden(fs.get_file_info(FileSelector(folder, recursive=True)))

    listings = [empty_df]
    folders = (
        [base_path] if fs.get_file_info(base_path).type == FileType.Directory else []
    )
    while 0 < len(folders) <= _FOLDERS_PER_TASK:
        entries = [
            entry
            for folder in folders
            for entry in fs.get_file_info(FileSelector(folder))
        ]
        if hidden := filter_hidden(entries):
            listings.append(spark.createDataFrame(pa.table(hidden)))
        folders = [entry.path for entry in entries if entry.type == FileType.Directory]
    if folders:
        subtrees = spark.createDataFrame(pa.table({"folder": folders}))
        num_tasks = len(folders) // _FOLDERS_PER_TASK
        listings.append(
            subtrees.coalesce(num_tasks).mapInArrow(scan_subtrees, empty_df.schema)
        )
    return reduce(DataFrame.union, listings)


def read_hidden_files(files: DataFrame, root: str) -> DataFrame:
    """Read files from `list_hidden_files` into `file_uri`, `split_start` and `line` columns.

    As in Spark, large files are divided into splits, and a line belongs to the split it starts in.
    """
    spark = files.sparkSession
    uri = arrow_uri(spark, root).rstrip("/")
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def read_split_lines(path: str, start: int) -> Iterator[bytes]:
        fs, base_path = FileSystem.from_uri(uri)
        with io.BufferedReader(
            fs.open_input_file(f"{base_path}/{path}"), 1 << 20
        ) as file:
            offset = file.seek(start - 1) + len(file.readline()) if start else 0
            while offset < start + split_bytes and (line := file.readline()):
                yield (
                    line if offset else line.removeprefix(codecs.BOM_UTF8)
                ).removesuffix(b"\n")
                offset += len(line)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            path, start = split.values()
            lines = read_split_lines(path, start)
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                columns = [
                    [f"{uri}/{quote(path)}"] * len(chunk),
                    [start] * len(chunk),
                    chunk,
                ]
                yield pa.record_batch(
                    columns, names=["file_uri", "split_start", "line"]
                )

    files = files.filter("size_bytes > 0")
    total_bytes = files.agg(F.sum("size_bytes")).first()[0]
    if not total_bytes:
        return spark.sql(
            "SELECT '' AS file_uri, 0L AS split_start, '' AS line WHERE false"
        )
    split_offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    splits = materialize(
        files.select("file_path", F.explode(split_offsets).alias("start"))
    )
    lines = splits.repartition(math.ceil(total_bytes / split_bytes)).mapInArrow(
        read_splits, "file_uri string, split_start bigint, line binary"
    )
    return lines.withColumn("line", F.col("line").cast("string"))
