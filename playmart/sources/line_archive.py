"""Read deliveries archived as a table (`file_path`, `line_no`, `line`) and restore their files."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.paths import arrow_uri, hadoop_path
from playmart.scratch import new_folder


def json_lines(archive_df: DataFrame) -> DataFrame:
    """Return the lines of the archive's '.json' files.

    Strips a leading byte-order mark from each file's first line, matching a direct file read.
    """
    line_without_bom = F.when(
        F.col("line_no") == 1, F.regexp_replace("line", "\\A\ufeff", "")
    )
    lines_df = archive_df.filter(F.col("file_path").endswith(".json"))
    return lines_df.withColumn("line", line_without_bom.otherwise(F.col("line")))


def with_restored_paths(rows: DataFrame) -> DataFrame:
    """Percent-encode `file_path` to prevent invalid file names and path traversal."""
    path = F.url_encode("file_path")
    for search, replacement in (("+", "%20"), ("*", "%2A"), ("%2F", "/")):
        path = F.replace(path, F.lit(search), F.lit(replacement))
    path = F.regexp_replace(path, "(?<![^/])/|/$", "%2F")
    return rows.withColumn(
        "file_path", F.regexp_replace(path, r"(?<![^/])\.(?=\.?(/|$))", "%2E")
    )


def with_archived_paths(report_df: DataFrame) -> DataFrame:
    """Decode `file_path` in a report on restored files back to the original archive paths."""
    return report_df.withColumn("file_path", F.url_decode("file_path"))


def restore_files(archive_df: DataFrame, output_dir: str | None = None) -> str:
    """Write the archive's files to `output_dir` (default: a new scratch directory) and return it.

    Executors stream the lines to avoid holding whole files in memory. Each file is written under
    a temporary name and renamed once complete, which makes task retries and streaming reads safe.
    """
    spark = archive_df.sparkSession
    output_dir = output_dir or new_folder(spark, "files")
    hadoop_fs, qualified_path = hadoop_path(spark, output_dir)
    hadoop_fs.mkdirs(qualified_path)
    uri = arrow_uri(spark, output_dir)

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            path_runs = pc.run_end_encode(batch["file_path"])
            lines = pa.ListArray.from_arrays(
                [0, *path_runs.run_ends.to_pylist()], batch["text"]
            )
            joined = pc.binary_join(lines, pa.scalar("", batch["text"].type))
            yield from zip(
                path_runs.values.to_pylist(), (text.as_buffer() for text in joined)
            )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for path, chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            target_path = posixpath.join(root, path)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid4().hex}"
            )
            arrow_fs.create_dir(posixpath.dirname(target_path))
            with arrow_fs.open_output_stream(temp_path) as stream:
                stream.writelines(map(itemgetter(1), chunks))
            arrow_fs.move(temp_path, target_path)
            yield pa.record_batch({"file_path": [path]})

    (
        archive_df.repartition("file_path")
        .sortWithinPartitions("file_path", "line_no")
        .transform(with_restored_paths)
        .select("file_path", F.concat("line", F.lit("\n")).alias("text"))
        .mapInArrow(write_files, "file_path string")
        .write.save(format="noop", mode="append")
    )
    return output_dir
