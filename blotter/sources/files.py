"""Small-file access on any file system that Spark is configured for (HDFS, object stores, local)."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and path. Python workers can't use Spark's Hadoop file system."""
    if path.startswith("file:") or not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


class SharedPath:
    """A file or directory path, resolved through Hadoop as in Spark's own readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the names of this directory's immediate children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def files_and_bytes(self) -> tuple[int, int]:
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories that the caller created."""
        self._fs.delete(self._path, True)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self.uri} could not be moved to {target.uri}")

    def read(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri} was written by another job")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` itself if it doesn't exist yet.

    Nothing is deleted. Existing output stays readable during the write, and stays in place if the write fails.
    On success it is renamed to ``_superseded_<name>_<id>`` in the same parent directory, a name Spark's readers ignore.
    """
    target = SharedPath(spark, path)
    if not target.exists():
        yield path
        return
    parent, _, name = target.uri.rpartition("/")
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    staging, backup = (
        SharedPath(spark, f"{parent}/_{state}_{version}")
        for state in ("draft", "superseded")
    )
    yield staging.uri
    target.move_to(backup)
    try:
        staging.move_to(target)
    except Exception:
        backup.move_to(target)
        raise


class Journal:
    """A commit log of numbered JSON files in one directory. The latest entry holds the current state.

    The log is append-only, so a crash leaves the previous entry in effect. Concurrency is optimistic:
    if two writers start from the same version, the second fails instead of overwriting the first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        names = SharedPath(spark, folder).children()
        self._number = max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )
        self.latest: dict[str, Any] = (
            json.loads(self._entry(self._number).read()) if self._number else {}
        )

    def append(self, entry: dict[str, Any]) -> None:
        self._entry(self._number + 1).create(json.dumps(entry, indent=1).encode())
        self._number += 1
        self.latest = entry

    def _entry(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{version:010d}.json")
