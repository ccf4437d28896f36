"""Top-k selection, global or per group, with 1-based row numbers."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    row_number,
    spark_partition_id,
)

_SAMPLED_KEYS = 64


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, globally or per ``within`` group, numbered in ``rank_column``."""
    if not within:
        # The limit leaves a single partition of at most k rows, so numbering it gives the global rank.
        window = Window.partitionBy(spark_partition_id()).orderBy(*order_by)
        return (
            df.orderBy(*order_by)
            .limit(k)
            .withColumn(rank_column, row_number().over(window))
        )
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= k)


def take_first_rows(
    df: DataFrame,
    order_by: Sequence[str],
    n: int,
    accept: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the first ``n`` rows of ``accept(df)`` by ``order_by``, nulls last, numbered in ``row_no``.

    A plain top-k sends ``n`` rows from every partition to one task and runs ``accept``, a potentially
    expensive row-level filter, on the whole input. Instead, a cutoff key well beyond rank ``n`` is
    estimated and pushed down to the scan. The cutoff is extended until it covers enough accepted
    rows, so the result is exact.
    """
    sort_order = [asc_nulls_last(name) for name in order_by]
    target_rank = 2 * n
    while (
        cutoff := _estimate_cutoff_key(df.select(*order_by), sort_order, target_rank)
    ) is not None:
        candidates = accept(df.filter(_build_cutoff_predicate(order_by, cutoff)))
        if candidates.count() >= n:
            return top_k(candidates, sort_order, n, "row_no")
        target_rank *= 8
    return top_k(accept(df), sort_order, n, "row_no")


def _estimate_cutoff_key(
    keys_df: DataFrame, sort_order: Sequence[Column], target_rank: int
) -> Sequence | None:
    """Estimate the sort key at ``target_rank`` from a small sample. Return None if there are too few rows."""
    fraction = _SAMPLED_KEYS / max(target_rank, _SAMPLED_KEYS)
    sample_rank = max(math.ceil(target_rank * fraction), 1)
    cutoff_df = top_k(
        keys_df.sample(fraction, seed=0), sort_order, sample_rank, "_place"
    ).filter(col("_place") == sample_rank)
    return next(iter(cutoff_df.drop("_place").collect()), None)


def _build_cutoff_predicate(order_by: Sequence[str], cutoff: Sequence) -> Column:
    """Match rows that sort at or before ``cutoff``, using comparisons that support Parquet predicate pushdown."""
    predicate = lit(True)
    for name, value in reversed(list(zip(order_by, cutoff))):
        column = col(name)
        predicate = (
            column.isNotNull() | predicate
            if value is None
            else (column < value) | ((column == value) & predicate)
        )
    return predicate
