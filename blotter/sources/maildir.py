"""Read every file in a mail directory into a DataFrame with the ``mail_files`` schema.

Files are distributed evenly across executors, regardless of mailbox size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import SharedPath
from blotter.sources.tables import SCHEMAS
from blotter.sources.trees import FileTree, filter_regular_files, list_tree

_FILES_PER_TASK = 20_000
_FILES_PER_BATCH = 128


def list_files(
    spark: SparkSession, root: str, skipped_to: str | None = None
) -> DataFrame:
    """List files for ``read_files``, recording directory symlinks and unreadable directories in ``skipped_to``."""
    return filter_regular_files(list_tree(spark, root), skipped_to).select(
        "path", "raw_path", "modified_at"
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Return the ``path``, ``content`` and ``modified_at`` of each listed file. Unreadable files have null content."""
    n_tasks = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        listing.count() // _FILES_PER_TASK,
    )
    return listing.repartition(n_tasks, "path").mapInArrow(
        partial(_read_files, FileTree(root)), SCHEMAS["mail_files"]
    )


def read_maildir(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``path``, ``content`` and ``modified_at`` of every file under ``root``."""
    return read_files(list_files(spark, root), root)


def land_new_files(spark: SparkSession, root: str, table_path: str) -> None:
    """Append files not yet in the Parquet table at ``table_path``, for a streaming query to consume."""
    listing = list_files(spark, root)
    if SharedPath(spark, table_path).exists():
        listing = listing.join(
            spark.read.schema("path string").parquet(table_path), "path", "left_anti"
        )
    read_files(listing, root).write.parquet(table_path, mode="append")


def _read_files(
    tree: FileTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_or_none(path: bytes) -> bytes | None:
        try:
            with tree.open(path) as file:
                return file.read()
        except OSError:
            return None

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH)
            contents = pa.array(
                [read_or_none(path) for path in files["raw_path"].to_pylist()],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "path": files["path"],
                    "content": contents,
                    "modified_at": files["modified_at"],
                }
            )
