"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    log2,
    row_number,
    signum,
    when,
    xxhash64,
)

from blotter.workspace import materialize


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a uniform value between 0 and 1 that is stable across task retries."""
    return xxhash64(lit(seed), key) / 2.0**64 + 0.5


def stratified_sample(
    df: DataFrame, stratum: str, key: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample exactly ``round(n * fraction)`` of each stratum's n rows, taking those with the lowest hash values.

    To avoid sorting a whole stratum, hashes are counted in buckets that narrow towards ``fraction``,
    where the cutoff is expected. Buckets below the cutoff are kept in full, and only the cutoff
    bucket, of about sqrt(n) rows, is ranked. ``key`` must be unique.
    """
    offset = col("_draw") - fraction
    bucketed = df.withColumn("_draw", uniform_hash(key, seed)).withColumn(
        "_band", (signum(offset) * ceil(log2(F.abs(offset) * 2.0**40 + 1))).cast("int")
    )
    stratum_window = Window.partitionBy(stratum)
    sample_size = F.round(F.sum("count").over(stratum_window) * fraction)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - col(
        "count"
    )
    cutoff_buckets = (
        bucketed.groupBy(stratum, "_band")
        .count()
        .withColumn("_places", sample_size - preceding_count)
        .filter("_places BETWEEN 1 AND count")
        .select(
            col(stratum).alias("_stratum"), col("_band").alias("_last_band"), "_places"
        )
    )
    join_condition = col(stratum).eqNullSafe(col("_stratum")) & expr(
        "_band <= _last_band"
    )
    # Each row below the cutoff bucket gets its own window partition, so it ranks first and is always kept.
    rank_window = Window.partitionBy(
        stratum, when(expr("_band < _last_band"), col(key))
    ).orderBy("_draw", key)
    return (
        bucketed.join(materialize(cutoff_buckets, "last_bands"), join_condition)
        .withColumn("_place", row_number().over(rank_window))
        .filter("_place <= _places")
        .select(*df.columns)
    )
