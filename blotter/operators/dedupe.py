"""Deduplicate rows by key, count duplicates and detect conflicting values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark also applies the rank limit before the shuffle, so each input partition sends at most
    one row per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def audit_duplicates(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return a one-row summary of total rows, distinct keys (including null) and duplicates beyond a key's first."""
    return (
        df.groupBy(*keys)
        .count()
        .selectExpr("coalesce(sum(count), 0) AS total_rows", "count(*) AS distinct_ids")
        .selectExpr("*", "total_rows - distinct_ids AS duplicate_rows")
    )


def find_duplicate_conflicts(
    df: DataFrame, key: str, value_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return each duplicated key's row count, distinct ``value_cols`` count, and min and max ``order_col``."""
    first_col = f"first_{order_col}"
    last_col = f"last_{order_col}"
    return (
        df.filter(isnotnull(key))
        .groupBy(key, *value_cols)
        .agg(
            count("*").alias("n_rows"),
            F.min(order_col).alias(first_col),
            F.max(order_col).alias(last_col),
        )
        .groupBy(key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min(first_col).alias(first_col),
            F.max(last_col).alias(last_col),
        )
        .filter("n_rows > 1")
    )
