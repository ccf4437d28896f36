"""Window aggregations and joins for skewed keys.

A window function processes all rows of a key in one task. Here, heavy keys are split into consecutive
slices of bounded size, which are processed independently and then combined using one summary row per
slice. Other keys, and tables without skew, use a regular window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    spark_partition_id,
)

from blotter.session import get_tuning_setting
from blotter.workspace import materialize

SLICE = "_slice"
DEFAULT_SLICE_ROWS = 100_000
MAX_BROADCAST_KEYS = 10_000
_SAMPLES_PER_SLICE = 64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that was aggregated by the join keys.

    The planner broadcasts ``lookup_df`` if it is small enough. Otherwise AQE splits the skewed
    partitions, but only when both sides come directly from a shuffle, so the rebalance hint
    discards the partitioning left by the aggregation.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def split_heavy_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with heavy keys (None if there are no heavy keys).

    A key is heavy if its row count, estimated from a sample, exceeds ``spark.blotter.sliceRows``.
    Keys must not be null.
    """
    spark = df.sparkSession
    slice_rows = rows_per_slice(df)
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    sample_counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    heavy_keys_df = sample_counts_df.filter(
        col("count") > slice_rows * fraction
    ).select(*keys)
    collected_keys = heavy_keys_df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if not collected_keys.num_rows:
        return df, None
    # Freeze the key set: a sample can differ between evaluations, and both joins must see the same keys.
    if collected_keys.num_rows <= MAX_BROADCAST_KEYS:
        heavy_keys_df = broadcast(spark.createDataFrame(collected_keys))
    else:
        heavy_keys_df = materialize(heavy_keys_df, "heavy_keys")
    return df.join(heavy_keys_df, list(keys), "left_anti"), df.join(
        heavy_keys_df, list(keys), "left_semi"
    )


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally and add a ``SLICE`` id that increases, with gaps, in ``order_by`` order within each key.

    A slice has at most ``spark.blotter.sliceRows`` rows. The result is materialized because range
    boundaries are sampled and could change on recomputation.
    """
    # Range partitioning keeps equal rows together, so use the source partition id as a tiebreaker.
    partitioned_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_source"
    )
    sorted_df = partitioned_df.drop("_source").sortWithinPartitions(*keys, *order_by)
    slice_id = expr(f"monotonically_increasing_id() div {rows_per_slice(df)}")
    return materialize(sorted_df.withColumn(SLICE, slice_id), "slices")


def rows_per_slice(df: DataFrame) -> int:
    return get_tuning_setting(df.sparkSession, "sliceRows", DEFAULT_SLICE_ROWS)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over a key's rows preceding (or following) the current row; null if there are none."""

    how: Literal["sum", "min", "max"]
    value: Column
    side: Literal["before", "after"] = "before"

    def of(self, value: Column) -> Column:
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.how](value)

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
        direction = asc if self.side == "before" else desc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.of(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, a: Column, b: Column) -> Column:
        if self.how == "sum":
            return coalesce(a + b, a, b)
        return least(a, b) if self.how == "min" else greatest(a, b)


@dataclass(frozen=True, eq=False)
class SlicedWindow:
    """A skew-aware window over ``keys`` in ascending ``order``. Call ``slice`` once, then ``running`` as needed."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add a ``SLICE`` column if any key is heavy. The column is null for regular keys."""
        regular_df, heavy_df = split_heavy_keys(df, self.keys)
        if heavy_df is None:
            return regular_df
        return regular_df.unionByName(
            assign_slices(heavy_df, self.keys, self.order), allowMissingColumns=True
        )

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. ``df`` must be the output of ``slice``, optionally filtered."""
        if SLICE not in df.columns:
            return df.withColumns(
                {
                    name: agg.over(agg.value, self.keys, self.order)
                    for name, agg in aggregates.items()
                }
            )
        slice_keys = [*self.keys, SLICE]
        carryover_df = (
            df.filter(isnotnull(SLICE))
            .groupBy(*slice_keys)
            .agg(*(agg.of(agg.value).alias(name) for name, agg in aggregates.items()))
            .withColumns(
                {
                    f"_carried_{name}": agg.over(col(name), self.keys, [SLICE])
                    for name, agg in aggregates.items()
                }
            )
            .drop(*aggregates)
        )
        return (
            df.withColumns(
                {
                    name: agg.over(agg.value, slice_keys, self.order)
                    for name, agg in aggregates.items()
                }
            )
            .join(carryover_df, slice_keys, "left")
            .withColumns(
                {
                    name: agg.combine(col(name), col(f"_carried_{name}"))
                    for name, agg in aggregates.items()
                }
            )
            .drop(*(f"_carried_{name}" for name in aggregates))
        )
