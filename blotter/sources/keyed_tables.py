"""A large merge-on-read table, keyed by id, that supports frequent small upserts.

To avoid rewriting the whole table, each batch writes only its changed rows, as a delta that overrides
older rows at read time. When there are too many deltas, they are compacted into one. Only when their
total size exceeds ``spark.blotter.recentBytes`` are they merged into the base partitions, by
rewriting the affected id ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    expr,
    lit,
    size,
    spark_partition_id,
)

from blotter.operators.dedupe import first_per_key
from blotter.session import get_tuning_setting
from blotter.sources.table_sets import Partitions, TableSet, get_affected_partitions

DEFAULT_RECENT_BYTES = 1 << 30
_DELTA = "delta "
# A small table with sparse ids is stored in this single partition, to avoid a thousand tiny ones.
_BASE_PART = "whole"
_MAX_FILES_PER_TASK = 32
_MIN_ROWS_PER_PARTITION = 20_000

# These define the storage layout. Changing them requires reloading existing tables.
_IDS_PER_RANGE = 1 << 20
_NUM_ID_PARTITIONS = 1024


def _id_partition() -> Column:
    """Map ids to partitions by range, so that a load of recent incidents affects few partitions."""
    return expr(f"int(pmod(id div {_IDS_PER_RANGE}, {_NUM_ID_PARTITIONS}))")


@dataclass(frozen=True)
class KeyedTable:
    """A table in a ``TableSet``, keyed by id. Run the ``write_*`` methods through ``TableSet.publish``."""

    tables: TableSet
    name: str

    def read(self) -> DataFrame:
        return self._read(self._settled_parts())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose id is in ``keys_df``, pruning partitions that can't contain them."""
        partitions = self._settled_parts()
        if len(partitions) > 1:
            partitions = get_affected_partitions(keys_df, _id_partition())
        return self._read(partitions).join(
            keys_df.select("id").distinct(), "id", "left_semi"
        )

    def write_all(self, df: DataFrame) -> Partitions:
        """Replace all rows. Input that is roughly sorted by id (the usual case) is written without a shuffle."""
        task_stats = df.groupBy(spark_partition_id()).agg(
            count("*").alias("n_rows"),
            size(collect_set(_id_partition())).alias("n_parts"),
        )
        n_rows, shuffle = task_stats.agg(
            F.sum("n_rows"), F.max("n_parts") > _MAX_FILES_PER_TASK
        ).first()
        if shuffle and n_rows < _NUM_ID_PARTITIONS * _MIN_ROWS_PER_PARTITION:
            return {
                _BASE_PART: self.tables.write_part(self.name, df, _BASE_PART)[
                    _BASE_PART
                ]
            }
        return self.tables.write_parts(
            self.name,
            df,
            _id_partition(),
            self.tables.parts(self.name),
            regroup=shuffle,
        )

    def write_changes(self, changes_df: DataFrame) -> Partitions:
        """Upsert rows by id as a new delta. The ids in ``changes_df`` must be unique."""
        return self.tables.write_part(
            self.name, changes_df, f"{_DELTA}{len(self._deltas()):06}"
        )

    def update(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite partitions that have matching rows with ``transform``, which must preserve ids and other rows."""
        if affected := get_affected_partitions(
            self.read().filter(condition), _id_partition()
        ):
            self._rewrite(affected, transform)

    def settle_if_due(self) -> None:
        """Compact the deltas if they have hit the size or count limit. Call this before an upsert."""
        tables, deltas = self.tables, self._deltas()
        max_delta_bytes = get_tuning_setting(
            tables.spark, "recentBytes", DEFAULT_RECENT_BYTES
        )
        if (
            sum(tables.part_bytes(self.name, delta) for delta in deltas)
            > max_delta_bytes
        ):
            self._rewrite([], lambda df: df)
        elif len(deltas) >= tables.max_batch_parts:
            tables.publish(
                **{
                    self.name: lambda: tables.write_part(
                        self.name, self._recent(), deltas[0], deltas
                    )
                }
            )

    def _rewrite(
        self, partitions: Iterable[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if _BASE_PART in self._settled_parts():
            self.tables.publish(
                **{self.name: lambda: self.write_all(transform(self.read()))}
            )
            return
        deltas = self._deltas()
        affected = {
            *partitions,
            *(
                get_affected_partitions(self._recent(), _id_partition())
                if deltas
                else ()
            ),
        }
        df = transform(self._read(affected))

        def write() -> Partitions:
            return self.tables.write_parts(
                self.name,
                df,
                _id_partition(),
                [*affected, *deltas],
                regroup=bool(deltas),
            )

        self.tables.publish(**{self.name: write})

    def _read(self, base_partitions: Iterable[str]) -> DataFrame:
        base_df = self.tables.read(self.name, base_partitions)
        if not self._deltas():
            return base_df
        changed_ids = self.tables.read(self.name, self._deltas()).select("id")
        return base_df.join(changed_ids, "id", "left_anti").unionByName(self._recent())

    def _settled_parts(self) -> list[str]:
        return [
            partition
            for partition in self.tables.parts(self.name)
            if not partition.startswith(_DELTA)
        ]

    def _deltas(self) -> list[str]:
        """Return the delta partition names, oldest first."""
        return sorted(
            partition
            for partition in self.tables.parts(self.name)
            if partition.startswith(_DELTA)
        )

    def _recent(self) -> DataFrame:
        """Return the latest row for each id across all deltas."""
        delta_dfs = [
            self.tables.read(self.name, [name]).withColumn("_delta", lit(name))
            for name in self._deltas()
        ]
        df = reduce(DataFrame.union, delta_dfs)
        return (
            first_per_key(df, ["id"], [desc("_delta")]) if len(delta_dfs) > 1 else df
        ).drop("_delta")
