"""Session defaults, tuning settings, concurrent actions and distribution of this package to Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from blotter.sources.files import SharedPath
from blotter.workspace import scratch_folder

DEFAULTS = {
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

INITIAL_PARTITION_NUM = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
PYTHON_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BYTES_PER_PARTITION = 32 << 20
_PARTITIONS_PER_CORE = 4
_MAX_PARTITIONS = 1 << 17

_shipped_app_ids: set[str] = set()


def build_session(
    name: str = "blotter", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with AQE enabled. Master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def configure_shuffle_partitions(spark: SparkSession, *inputs: str) -> SparkSession:
    """Scale the initial shuffle partition count to the core count and input size, and return the session.

    AQE coalesces small partitions, but never splits the default 200 partitions of an aggregation or window.
    A user-configured count is preserved. Paths that don't exist, such as glob patterns, count as empty.
    """
    if not any(
        spark.conf.get(name, None)
        for name in (SHUFFLE_PARTITIONS, INITIAL_PARTITION_NUM)
    ):
        paths = (SharedPath(spark, path) for path in inputs)
        n_bytes = sum(path.files_and_bytes()[1] for path in paths if path.exists())
        target_partitions = estimate_partition_count(
            n_bytes, spark.sparkContext.defaultParallelism
        )
        if target_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS)):
            spark.conf.set(INITIAL_PARTITION_NUM, target_partitions)
    return spark


def estimate_partition_count(n_bytes: int, n_cores: int) -> int:
    return min(
        max(n_bytes // _INPUT_BYTES_PER_PARTITION, n_cores * _PARTITIONS_PER_CORE),
        _MAX_PARTITIONS,
    )


@contextmanager
def shuffling_in(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count to ``n_partitions`` if the session's is lower.

    AQE still coalesces small partitions. An existing ``initialPartitionNum`` setting is preserved.
    """
    target_partitions = min(n_partitions, _MAX_PARTITIONS)
    if spark.conf.get(INITIAL_PARTITION_NUM, None) or target_partitions <= int(
        spark.conf.get(SHUFFLE_PARTITIONS)
    ):
        yield
        return
    spark.conf.set(INITIAL_PARTITION_NUM, target_partitions)
    try:
        yield
    finally:
        spark.conf.unset(INITIAL_PARTITION_NUM)


@contextmanager
def small_python_batches(spark: SparkSession, n_bytes: int = 4 << 20) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to ``n_bytes`` plus one row.

    Spark's default batches reach 64 MB, and for each Python operator in each task both the JVM and the worker
    hold several off-heap copies. A user-configured size is preserved.
    """
    if spark.conf.get(PYTHON_BATCH_BYTES, None):
        yield
        return
    spark.conf.set(PYTHON_BATCH_BYTES, n_bytes)
    try:
        yield
    finally:
        spark.conf.unset(PYTHON_BATCH_BYTES)


def get_tuning_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return the value of ``spark.blotter.<name>``. Tuning settings affect query plans, never results."""
    return int(spark.conf.get(f"spark.blotter.{name}", str(default)))


def run_concurrently(
    spark: SparkSession, /, **actions: Callable[[], Any]
) -> dict[str, Any]:
    """Run independent actions concurrently, so that small stages don't leave the cluster idle.

    Returns their results by name. If one fails, its error is raised after the others have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    if (
        package_dir.is_dir()
    ):  # Otherwise it was imported from an archive already distributed with --py-files.
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                name = module.relative_to(package_dir.parent).as_posix()
                zip_file.writestr(name, module.read_bytes())
        target = SharedPath(spark, scratch_folder(spark, "package") + ".zip")
        target.create(archive.getvalue())
        sc.addPyFile(target.uri)
    _shipped_app_ids.add(sc.applicationId)
