"""Approximate profiling with known error bounds, for tables where exact results would require a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

# A single task merges one sketch per input partition, so the partition count must be capped.
MAX_PARTIAL_SKETCHES = 8192

_HLL_BITS = 14


def distinct_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (``n_values``) and ``approx_distinct`` (0.8% standard error)."""

    def profile_column(name: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _HLL_BITS)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles_df = df.coalesce(MAX_PARTIAL_SKETCHES).agg(
        array(*map(profile_column, columns)).alias("profiles")
    )
    return profiles_df.select(inline_outer("profiles"))


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the most frequent keys with their estimated row counts (``approx_rows``).

    Includes every key with at least ``min_share`` of the non-null rows and none with less than half
    that share. A frequent-items sketch of this size has an error below a quarter of ``min_share``,
    so the threshold is set at three quarters of it.
    """
    max_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(12 / min_share)
    return (
        df.coalesce(MAX_PARTIAL_SKETCHES)
        .agg(
            count(key).alias("n"),
            expr(
                f"approx_top_k({key}, {max_candidates + 1}, {max_items_tracked})"
            ).alias("top"),
        )
        .select("n", inline("top"))
        .filter(isnotnull("item") & (col("count") >= col("n") * (0.75 * min_share)))
        .select(col("item").alias(key), col("count").alias("approx_rows"))
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return each key's exact ``n_values`` and an array of approximate ``quantiles``, all values from the input."""
    approx_quantiles = percentile_approx(
        value_col, list(probabilities), math.ceil(2 / rank_error)
    )
    return (
        df.coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy(*keys)
        .agg(count(value_col).alias("n_values"), approx_quantiles.alias("quantiles"))
    )
