"""Persistent key-value metadata, stored as files alongside the data."""

from __future__ import annotations

import json
from bisect import bisect_left
from contextlib import suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from playmart.paths import hadoop_path


class MetadataStore:
    """Stores one JSON value per key. Each write creates a new version file and reads use the latest
    complete version, so partial writes have no effect on any file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self._filesystem, self._folder = hadoop_path(spark, folder)

    def get(self, key: str) -> object:
        """Return the latest value for `key`, or None if it is not set."""
        for version in reversed(range(self._changes(key))):
            stream = self._filesystem.open(self._path(key, version))
            content = stream.readAllBytes()
            stream.close()
            with suppress(ValueError):
                return json.loads(content)["value"]
        return None

    def put(self, key: str, value: object) -> None:
        stream = self._filesystem.create(self._path(key, self._changes(key)), False)
        stream.write(json.dumps({"value": value}).encode())
        stream.close()

    def keys(self) -> list[str]:
        if not self._filesystem.exists(self._folder):
            return []
        statuses = self._filesystem.listStatus(self._folder)
        return sorted(status.getPath().getName() for status in statuses)

    def _path(self, key: str, version: int) -> JavaObject:
        return self._folder.suffix(f"/{key}/{version}.json")

    def _changes(self, key: str) -> int:
        """Find the next unused version without listing files, since streams add more each batch."""

        def is_unused(version: int) -> bool:
            return not self._filesystem.exists(self._path(key, version))

        low, high = 0, 0
        while not is_unused(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, low, key=is_unused)
