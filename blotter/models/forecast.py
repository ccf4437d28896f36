"""Forecast a week of daily counts per district as city level * weekday factor * district share.

Individual districts are too noisy to show weekly seasonality or level shifts, so both are estimated
from citywide totals, using trimmed means that are robust to spikes and outages. Weekday factors and
district shares use the full history, with exponential decay applied to the shares.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    expr,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from blotter.sources.tables import empty_table

WEEK = 7
_LEVEL_DAYS = 14
_SHARE_HALF_LIFE_DAYS = 90
_TRIM_FRACTION = 0.2
_MIN_FACTOR = 0.05
_SCHEMA = "crime_date date, district string, actual_count bigint, baseline double, forecast double"


def backtest_last_week(daily_counts: DataFrame) -> DataFrame:
    """Forecast the last seven days of ``(day, district, daily_count)`` from all earlier days.

    Each row contains the ``actual_count``, the ``forecast`` and a ``baseline`` for comparison: the
    rolling average at the end of the previous week.
    """
    first_day, last_day = daily_counts.agg(F.min("day"), F.max("day")).first()
    if last_day is None or (last_day - first_day).days < WEEK:
        return empty_table(daily_counts.sparkSession, _SCHEMA)
    test_start = last_day - timedelta(WEEK - 1)
    age, count = col("age"), col("daily_count")
    weight = when(age > 0, count * F.pow(0.5, age / _SHARE_HALF_LIFE_DAYS))
    weighted_df = daily_counts.withColumn(
        "age", datediff(lit(test_start), "day")
    ).withColumn("weight", weight)
    city_forecast = _forecast_city_counts(
        weighted_df.filter(age > 0), n_days=(test_start - first_day).days
    )
    share = coalesce(
        try_divide("weight", weighted_df.select(F.sum("weight")).scalar()), lit(0)
    )
    return (
        weighted_df.groupBy("district")
        .agg(
            F.sum("weight").alias("weight"),
            (F.sum(when(age.between(1, WEEK), count).otherwise(0)) / WEEK).alias(
                "baseline"
            ),
            map_from_entries(collect_list(when(age <= 0, struct(-age, count)))).alias(
                "test_week"
            ),
        )
        .filter("weight IS NOT NULL")
        .select("*", posexplode(lit(city_forecast)).alias("ahead", "city_count"))
        .select(
            date_add(lit(test_start), "ahead").alias("crime_date"),
            "district",
            expr("coalesce(test_week[ahead], 0) AS actual_count"),
            "baseline",
            (share * col("city_count")).alias("forecast"),
        )
    )


def _forecast_city_counts(history: DataFrame, n_days: int) -> list[float]:
    """Forecast citywide totals for the next seven days from counts with ``age`` between 1 and ``n_days``."""
    # Each week is an array of daily totals, latest first, so the array index identifies the weekday.
    day_totals = (
        expr(f"sum(if((age - 1) % {WEEK} = {index}, daily_count, 0))")
        for index in range(WEEK)
    )
    daily_df = (
        history.groupBy(expr(f"(age - 1) div {WEEK}").alias("week"))
        .agg(
            array(*day_totals).alias("totals"),
            (F.sum("daily_count") / WEEK).alias("mean"),
        )
        .select("week", "mean", posexplode("totals").alias("place", "total"))
    )
    ratios = daily_df.filter(f"week < {n_days // WEEK} AND mean > 0").selectExpr(
        "place", "total / mean AS shape"
    )
    # Add one uniform week as a prior to shrink the factors towards 1 when the history is short.
    prior = history.sparkSession.range(WEEK).selectExpr("int(id)", "1.0d")
    weekday_means = _trimmed_means(ratios.union(prior), col("place"), col("shape"))
    factors = [max(weekday_means[index], _MIN_FACTOR) for index in range(WEEK)]

    recent_df = history.sparkSession.range(min(n_days, _LEVEL_DAYS)).selectExpr(
        f"id div {WEEK}", f"int(id % {WEEK})"
    )
    recent_df = (
        recent_df.toDF("week", "place")
        .join(daily_df, ["week", "place"], "left")
        .fillna(0)
    )
    [level] = _trimmed_means(
        recent_df, col("week") >= 0, col("total") / lit(factors)[col("place")]
    ).values()
    return [level * factor for factor in reversed(factors)]


def _trimmed_means(df: DataFrame, key: Column, value: Column) -> dict:
    """Collect the trimmed mean of ``value`` per key. Intended for low-cardinality keys."""
    window = Window.partitionBy("key").orderBy("value")
    ranked_df = df.select(key.alias("key"), value.alias("value")).withColumns(
        {
            "rank": row_number().over(window),
            "n": F.count("*").over(Window.partitionBy("key")),
        }
    )
    trimmed_df = ranked_df.filter(
        f"least(rank, n + 1 - rank) > floor(n * {_TRIM_FRACTION})"
    )
    return dict(trimmed_df.groupBy("key").avg("value").collect())
