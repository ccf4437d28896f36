"""Exact per-group medians with skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, median, row_number

from blotter.operators.skew import SLICE, assign_slices, split_heavy_keys
from blotter.workspace import materialize


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_values`` and the median of each value column per key. The columns must not contain nulls.

    Spark's ``median`` buffers a whole group in one task's memory, so it is only used for
    non-skewed keys. Skewed keys are sorted across the cluster, and only the slices that contain
    the median are processed further.
    """
    regular_df, skewed_df = split_heavy_keys(df, keys)
    medians = regular_df.groupBy(*keys).agg(
        count("*").alias("n_values"),
        *(median(name).alias(name) for name in value_columns),
    )
    if skewed_df is None:
        return medians
    series_keys = [*keys, "_name"]
    sliced_df = assign_slices(
        skewed_df.unpivot(list(keys), list(value_columns), "_name", "_value"),
        series_keys,
        ["_value"],
    )
    skewed_medians = _compute_skewed_medians(sliced_df, series_keys, "_value")
    return medians.unionByName(
        skewed_medians.groupBy(*keys, "n_values")
        .pivot("_name", list(value_columns))
        .max("median")
    )


def _compute_skewed_medians(
    sliced_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    lower_rank = expr("(n_values + 1) div 2")
    upper_rank = expr("n_values div 2 + 1")
    median_slices = (
        sliced_df.groupBy(*keys, SLICE)
        .count()
        .withColumn("n_values", F.sum("count").over(key_window))
        .withColumn(
            "n_before", F.sum("count").over(key_window.orderBy(SLICE)) - col("count")
        )
        .filter(
            (col("n_before") < upper_rank) & (expr("n_before + count") >= lower_rank)
        )
    )
    rank = col("n_before") + row_number().over(
        Window.partitionBy(*keys, SLICE).orderBy(value_column)
    )
    return (
        sliced_df.join(materialize(median_slices, "middle_slices"), [*keys, SLICE])
        .withColumn("place", rank)
        .filter(col("place").between(lower_rank, upper_rank))
        .groupBy(*keys, "n_values")
        .agg(avg(value_column).alias("median"))
    )
