"""Exact data quality profiles. Each scans the table once and shuffles only counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    length,
    lit,
    struct,
    try_divide,
)

from blotter.functions.values import null_if_missing, percent
from blotter.workspace import materialize


def profile_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``total_rows``, ``missing_rows``, ``missing_pct`` and non-missing ``max_chars`` per string column."""
    lengths = rows.select(
        *(length(null_if_missing(col(name))).alias(name) for name in columns)
    )
    total = count("*")
    profiles = (
        struct(
            lit(name).alias("column_name"),
            (total - count(name)).alias("missing_rows"),
            F.max(name).alias("max_chars"),
        )
        for name in columns
    )
    return (
        lengths.agg(total.alias("total_rows"), array(*profiles).alias("profiles"))
        .select("total_rows", inline_outer("profiles"))
        .withColumn("missing_pct", percent(col("missing_rows"), col("total_rows")))
    )


def missing_rate_by_group(
    rows: DataFrame, group_column: Column, is_missing: Column
) -> DataFrame:
    """Compute each group's missing rate and its ratio to the overall rate."""
    counts = rows.groupBy(group_column).agg(
        count("*").alias("total_rows"), count_if(is_missing).alias("missing_rows")
    )
    overall_pct = counts.select(
        percent(F.sum("missing_rows"), F.sum("total_rows"))
    ).scalar()
    missing_pct = percent(col("missing_rows"), col("total_rows"))
    return counts.withColumns(
        {
            "missing_pct": missing_pct,
            "ratio_to_overall": try_divide(missing_pct, overall_pct),
        }
    )


def count_by_factor_level(
    rows: DataFrame, factors: Mapping[str, Column], **conditions: Column
) -> DataFrame:
    """Count the rows matching each condition per ``factor`` and ``factor_value``, including null values."""
    projected = rows.select(
        *(column.alias(name) for name, column in {**factors, **conditions}.items())
    )
    return (
        projected.unpivot(list(conditions), list(factors), "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )


def independence_test(
    rows: DataFrame, factors: Mapping[str, Column], outcome: Column
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each factor against a binary outcome.

    Both are null if the outcome is constant.
    """
    levels = materialize(
        count_by_factor_level(rows, factors, n=lit(True), hits=outcome), "levels"
    )
    positive_rate = levels.select(F.sum("hits") / F.sum("n")).scalar()
    # This term combines both contingency table cells for a level.
    chi_square_term = expr(
        "try_divide(pow(hits - n * share, 2), n * share * (1 - share))"
    )
    return (
        levels.withColumn("share", positive_rate)
        .groupBy("factor")
        .agg(
            count("*").alias("n_levels"),
            F.sum(chi_square_term).alias("chi_square"),
            F.sum("n").alias("n"),
        )
        .selectExpr(
            "factor",
            "n_levels",
            "chi_square",
            "n_levels - 1 AS degrees_of_freedom",
            "sqrt(chi_square / n) AS cramers_v",
        )
    )


def compare_distributions(
    original: DataFrame, curated: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Return the row count and share of each factor value in the original and curated tables."""
    versions = {"original": original, "curated": curated}
    tagged_original, tagged_curated = (
        df.select(*factors, lit(version).alias("side"))
        for version, df in versions.items()
    )
    levels = count_by_factor_level(
        tagged_original.unionByName(tagged_curated),
        {name: col(name) for name in factors},
        **{f"{version}_rows": col("side") == version for version in versions},
    )
    totals = {
        version: df.select(count("*")).scalar() for version, df in versions.items()
    }
    return levels.withColumns(
        {
            f"{version}_share": try_divide(f"{version}_rows", totals[version])
            for version in versions
        }
    )
