"""Distributed listing of a directory tree.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. This module distributes
subtrees across executors and accounts for every entry. The root is a path or any URI that Arrow can open.
"""

from __future__ import annotations

import logging
import os
import posixpath
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.session import ship_package
from blotter.sources.files import resolve_arrow_path
from blotter.workspace import materialize, store

logger = logging.getLogger(__name__)

ENTRIES_PER_WALK = 1000
FILE, _FOLDER = "file", "folder"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "raw_path": pa.binary(),
        "kind": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


class FileTree:
    """Access to the files under a root. Paths are relative and in bytes, since local filenames may not be UTF-8."""

    def __init__(self, root: str):
        self._system, self._base = resolve_arrow_path(root)
        self._is_local = isinstance(self._system, fs.LocalFileSystem)
        root_info = self._system.get_file_info(self._base)
        if root_info.type == fs.FileType.NotFound:
            raise FileNotFoundError(root)
        # If the root is a file, treat it as a folder containing only that file.
        self._only = [_describe_entry(root_info)] if root_info.is_file else None
        self._base = posixpath.dirname(self._base) if root_info.is_file else self._base

    def open(self, path: bytes) -> BinaryIO:
        return (
            open(self._full(path), "rb")
            if self._is_local
            else self._system.open_input_file(self._full(path))
        )

    def entries(self, folder: bytes) -> Iterator[tuple]:
        """Yield each entry's name, kind, size and mtime in microseconds. Local folders are scanned lazily."""
        if self._only:
            yield from self._only
        elif self._is_local:
            with os.scandir(self._full(folder)) as entries:
                yield from map(_describe_local_entry, entries)
        else:
            yield from map(
                _describe_entry,
                self._system.get_file_info(fs.FileSelector(self._full(folder))),
            )

    def _full(self, path: bytes) -> bytes | str:
        full_path = posixpath.join(self._base.encode(), path)
        return full_path if self._is_local else full_path.decode()


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List ``root`` recursively, returning ``path``, ``raw_path``, ``kind``, ``n_bytes`` and ``modified_at``.

    ``kind`` is ``file``, ``unlisted_folder``, or ``special`` for pipes, devices and symlinks that don't resolve to a
    file. Symlinks to folders are not followed. In ``path``, invalid UTF-8 bytes are escaped, e.g. ``\\xe9``.
    """
    ship_package(spark)
    list_folders = partial(_list_folders, FileTree(root))
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    folders = spark.range(1).select(lit(b"").alias("raw_path"))
    listings = []
    while not folders.isEmpty():
        repartitioned = folders.repartition(
            spark.sparkContext.defaultParallelism, "raw_path"
        )
        listings.append(
            materialize(repartitioned.mapInArrow(list_folders, schema), "listing")
        )
        folders = listings[-1].where(col("kind") == _FOLDER).select("raw_path")
    return reduce(DataFrame.unionByName, listings).where(col("kind") != _FOLDER)


def filter_regular_files(
    entries: DataFrame, skipped_path: str | None = None
) -> DataFrame:
    """Keep entries of kind ``file``. Log counts of the others and write them to ``skipped_path`` if given."""
    skipped = entries.where(col("kind") != FILE).select(
        "path", col("kind").alias("reason")
    )
    for reason, count, example in (
        skipped.groupBy("reason").agg(F.count("*"), F.min("path")).collect()
    ):
        logger.warning(
            "Skipped %d entries as %s, among them %s", count, reason, example
        )
    if skipped_path:
        store(skipped, skipped_path)
    return entries.where(col("kind") == FILE).drop("kind")


def _describe_entry(entry: fs.FileInfo) -> tuple:
    return (
        entry.base_name.encode(),
        FILE if entry.is_file else _FOLDER,
        entry.size,
        (entry.mtime_ns or 0) // 1000,
    )


def _describe_local_entry(entry: os.DirEntry) -> tuple:
    try:
        if entry.is_dir(follow_symlinks=False):
            return entry.name, _FOLDER, None, None
        file_stat = entry.stat()
        return (
            entry.name,
            FILE if entry.is_file() else "special",
            file_stat.st_size,
            file_stat.st_mtime_ns // 1000,
        )
    except OSError:
        return entry.name, "special" if entry.is_symlink() else FILE, None, 0


def _list_folders(
    tree: FileTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entry_iter = chain.from_iterable(
        _walk(tree, root) for batch in batches for root in batch["raw_path"].to_pylist()
    )
    while entries := list(islice(entry_iter, ENTRIES_PER_WALK)):
        rows = (
            (path.decode(errors="backslashreplace"), path, *metadata)
            for path, *metadata in entries
        )
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_ENTRY_SCHEMA)


def _walk(tree: FileTree, root: bytes) -> Iterator[tuple]:
    """Yield entries breadth-first. After ``ENTRIES_PER_WALK`` entries, yield unvisited folders for the next pass."""
    queue, n_seen = deque([root]), 0
    while queue and n_seen < ENTRIES_PER_WALK:
        folder = queue.popleft()
        try:
            for name, kind, *metadata in tree.entries(folder):
                n_seen += 1
                if kind == _FOLDER and n_seen < ENTRIES_PER_WALK:
                    queue.append(posixpath.join(folder, name))
                else:
                    yield posixpath.join(folder, name), kind, *metadata
        except OSError:
            yield folder, "unlisted_folder", None, None
    yield from ((folder, _FOLDER, None, None) for folder in queue)
