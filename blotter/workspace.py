"""Scratch storage shared by all executors, with helpers to materialize or cache intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import replacing

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session gets one made for it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, grouped by application ID to simplify cleanup."""
    return f"{shared_folder(spark)}/blotter/{spark.sparkContext.applicationId}/{unique_name(label)}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting ``path`` via ``replacing``, and return a DataFrame that reads it back."""
    with replacing(rows.sparkSession, path) as output_dir:
        rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics: in a join with a large table, the result is broadcast only if its files are smaller than
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it is shuffled, and AQE splits any skewed partitions.
    """
    return store(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
