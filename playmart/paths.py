"""Path helpers that use Spark's Hadoop FileSystem API."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Path for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(jvm_path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, qualified_path = hadoop_path(spark, path)
    return filesystem.exists(qualified_path)


def has_content(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` exists and is not empty."""
    filesystem, path = hadoop_path(spark, directory)
    return filesystem.exists(path) and filesystem.listStatusIterator(path).hasNext()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI that Arrow's file systems accept."""
    return (
        hadoop_path(spark, path)[1]
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
