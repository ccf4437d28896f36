"""Parquet tables under one folder that incremental jobs update in a single atomic commit.

A table consists of named partitions. An update writes new folders for only the changed partitions,
then records the current folder of every partition in one journal entry. Until that entry exists,
readers see the previous snapshot. A job can ``expire`` the obsolete folders it wrote itself, and
``superseded_folders`` lets a retention job find those left by earlier runs.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.session import run_concurrently, get_tuning_setting
from blotter.sources.files import Journal, SharedPath
from blotter.sources.tables import empty_table
from blotter.workspace import store, unique_name

Partitions = dict[str, str]

DEFAULT_MAX_BATCH_PARTITIONS = 16
DEFAULT_GRACE_SECONDS = 3600
_SCRATCH = "scratch"


class TableSet:
    """The tables of one job, defined by a mapping from table name to schema."""

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]):
        self.spark = spark
        self._folder = folder
        self._schemas = schemas
        self._journal = Journal(spark, f"{folder}/_journal")
        # Maps each folder written by this instance to the time it was last in use.
        self._written: dict[str, float] = {}

    @property
    def max_batch_parts(self) -> int:
        """Maximum number of batch partitions a table can accumulate before compaction."""
        return max(
            get_tuning_setting(
                self.spark, "maxBatchParts", DEFAULT_MAX_BATCH_PARTITIONS
            ),
            1,
        )

    def has(self, table: str) -> bool:
        return table in self._journal.latest

    def parts(self, table: str) -> Partitions:
        return self._journal.latest.get(table, {})

    def part_bytes(self, table: str, partition: str) -> int:
        folder = self.parts(table).get(partition)
        return (
            SharedPath(self.spark, f"{self._folder}/{folder}").files_and_bytes()[1]
            if folder
            else 0
        )

    def read(self, table: str, subset: Iterable[str] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally from a ``subset`` of its partitions."""
        paths = self.parts(table)
        folders = [
            f"{self._folder}/{paths[name]}"
            for name in (paths if subset is None else subset)
            if name in paths
        ]
        if not folders:
            return empty_table(self.spark, self._schemas[table])
        return self.spark.read.schema(self._schemas[table]).parquet(*folders)

    def write_part(
        self,
        table: str,
        df: DataFrame,
        name: str = "all",
        replacing: Iterable[str] = (),
    ) -> Partitions:
        """Write ``df`` as one partition that supersedes ``replacing``, and return the table's partitions to publish."""
        folder = self._new_folder(table)
        df.write.parquet(f"{self._folder}/{folder}")
        return self._without(table, replacing) | {name: folder}

    def append_part(self, table: str, df: DataFrame, partition: str) -> Partitions:
        """Append ``df`` as a partition. At the limit, compact it with the smaller half under the last-sorting name."""
        existing = list(self.parts(table))
        if len(existing) < self.max_batch_parts:
            return self.write_part(table, df, partition)
        smallest = sorted(existing, key=lambda name: self.part_bytes(table, name))[
            : (len(existing) + 1) // 2
        ]
        return self.write_part(
            table,
            self.read(table, smallest).unionByName(df),
            max(partition, *smallest),
            smallest,
        )

    def append_once(self, table: str, df: DataFrame, load_id: str) -> Partitions:
        """Idempotently append ``df`` to a table with a ``load_id`` column, skipping a load that already exists."""
        if (
            load_id in self.parts(table)
            or not self.read(table).filter(col("load_id") == load_id).isEmpty()
        ):
            return self.parts(table)
        return self.append_part(table, df.withColumn("load_id", lit(load_id)), load_id)

    def write_scratch(self, df: DataFrame) -> DataFrame:
        """Write an intermediate result to a scratch folder that ``expire`` cleans up, and read it back."""
        return store(df, f"{self._folder}/{self._new_folder(_SCRATCH)}")

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        replacing: Iterable[str],
        regroup: bool = True,
    ) -> Partitions:
        """Write ``df`` partitioned by the integer ``partition_expr``, superseding the partitions in ``replacing``.

        ``regroup`` rebalances the data, so tasks don't each write a small file per partition, and splits large
        partitions. Data that is already clustered by partition, such as ``read`` output, can skip that shuffle.
        """
        folder = self._new_folder(table)
        path = f"{self._folder}/{folder}"
        df = df.withColumn("part", partition_expr)
        (df.hint("rebalance", "part") if regroup else df).write.partitionBy(
            "part"
        ).parquet(path)
        written = [
            name
            for name in SharedPath(self.spark, path).children()
            if name.startswith("part=")
        ]
        return self._without(table, replacing) | {
            name.removeprefix("part="): f"{folder}/{name}" for name in written
        }

    def publish(self, **writes: Callable[[], Partitions]) -> None:
        """Run the writes concurrently, one per table, then commit all the new partitions atomically."""
        previous_folders = self._in_use()
        self._journal.append(
            {**self._journal.latest, **run_concurrently(self.spark, **writes)}
        )
        self._written.update(
            dict.fromkeys(previous_folders & self._written.keys(), time.monotonic())
        )

    def expire(self) -> None:
        """Delete the superseded and scratch folders written by this instance.

        A folder is retained for ``spark.blotter.graceSeconds`` after its last use, so in-flight reads can finish.
        """
        cutoff = time.monotonic() - get_tuning_setting(
            self.spark, "graceSeconds", DEFAULT_GRACE_SECONDS
        )
        for folder in self._written.keys() - self._in_use():
            if self._written[folder] <= cutoff:
                SharedPath(self.spark, f"{self._folder}/{folder}").remove()
                del self._written[folder]

    def superseded_folders(self) -> list[str]:
        """List folders that no current partition references. They are safe to delete while no job is using the set."""
        in_use = self._in_use()
        return [
            f"{self._folder}/{table}/{name}"
            for table in (*self._schemas, _SCRATCH)
            for name in SharedPath(self.spark, f"{self._folder}/{table}").children()
            if f"{table}/{name}" not in in_use
        ]

    def _new_folder(self, table: str) -> str:
        folder = f"{table}/{unique_name('write')}"
        self._written[folder] = time.monotonic()
        return folder

    def _without(self, table: str, partitions: Iterable[str]) -> Partitions:
        excluded = set(partitions)
        return {
            name: folder
            for name, folder in self.parts(table).items()
            if name not in excluded
        }

    def _in_use(self) -> set[str]:
        return {
            folder.partition("/part=")[0]
            for table in self._schemas
            for folder in self.parts(table).values()
        }


def get_affected_partitions(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the names of the partitions ``df`` touches. ``partition_expr`` must have low, bounded cardinality."""
    return [str(row[0]) for row in df.select(partition_expr).distinct().collect()]
