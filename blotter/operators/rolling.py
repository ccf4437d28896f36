"""Daily counts, zero filling and rolling means.

Events are first aggregated to one count per day and group, so later steps process at most one
row per day for each group. Zero filling attaches an array of days to each group and explodes it,
which avoids a cross join of days and groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    date_sub,
    datediff,
    desc,
    element_at,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    lead,
    map_from_entries,
    nvl2,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from blotter.operators.ranking import top_k


@dataclass(frozen=True)
class ReportWindow:
    """A reporting period of ``report_days`` days, each with a rolling mean over ``frame_days`` days."""

    report_days: int = 30
    frame_days: int = 7

    @property
    def lookback_days(self) -> int:
        """Days of history before the latest day needed to cover the earliest reported day's window frame."""
        return self.report_days + self.frame_days - 1


DEFAULT_REPORT_WINDOW = ReportWindow()


def daily_counts(events: DataFrame, time_column: str, *group_columns: str) -> DataFrame:
    """Compute ``daily_count`` for each observed combination of ``day`` and ``group_columns``, including nulls."""
    return events.groupBy(to_date(time_column).alias("day"), *group_columns).agg(
        F.count("*").alias("daily_count")
    )


def filter_trailing_days(events: DataFrame, time_column: str, days: int) -> DataFrame:
    """Keep events on or after the latest day minus ``days``.

    This costs a second scan, which pays off when group cardinality is too high for aggregation to shrink the data much.
    """
    start = date_sub(to_date(F.max(time_column)), days).cast(
        events.schema[time_column].dataType
    )
    return events.filter(col(time_column) >= events.select(start).scalar())


def date_bounds_subquery(counts: DataFrame) -> Column:
    """Return a scalar subquery for the ``first`` and ``last`` day with a count.

    Referencing ``daily_count`` lets the subquery reuse the aggregation's shuffle instead of rescanning the events.
    """
    bounds = struct(F.min("day").alias("first"), F.max("day").alias("last"))
    return counts.filter("daily_count > 0").select(bounds).scalar()


def rolling_mean(df: DataFrame, keys: Sequence[str], frame_days: int) -> DataFrame:
    """Add ``rolling_avg``, the mean count over the trailing ``frame_days`` rows, rounded to two decimals."""
    window = Window.partitionBy(*keys).orderBy("day").rowsBetween(1 - frame_days, 0)
    return df.withColumn("rolling_avg", F.round(avg("daily_count").over(window), 2))


def rolling_report(
    counts: DataFrame,
    group_column: str,
    within: Sequence[str] = (),
    span: ReportWindow = DEFAULT_REPORT_WINDOW,
) -> DataFrame:
    """Build a zero-filled report of the latest days, with ``rolling_avg`` and each group's ``total``.

    The report covers only days with events, not every calendar day, and ends on the latest one.
    A null group is included and contributes days, but has zero counts and a null total.
    Each combination of the ``within`` columns gets a report with its own days and groups.
    """
    return _build_report_rows(
        _build_recent_series(counts, group_column, within, span),
        [*within, group_column],
        span,
    )


def top_series(
    counts: DataFrame,
    group_column: str,
    k: int,
    within: Sequence[str] = (),
    span: ReportWindow = DEFAULT_REPORT_WINDOW,
) -> DataFrame:
    """Return the ``rolling_report`` rows for the top ``k`` non-null groups by total, with their ``rank``.

    Ties go to the lower group value. Groups are selected before zero filling.
    """
    series = _build_recent_series(counts, group_column, within, span).filter(
        isnotnull("total")
    )
    top_groups = top_k(series, [desc("total"), group_column], k, "rank", within)
    return _build_report_rows(top_groups, [*within, group_column], span)


def fill_calendar(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Zero-fill the counts so each key has a row for every calendar day in the whole table's date range."""
    window = Window.partitionBy(*keys).orderBy("day")
    # Each row fills the gap before it. A key's last row also fills the days after it.
    fill_start = coalesce(date_add(lag("day").over(window), 1), "calendar.first")
    fill_end = nvl2(lead("day").over(window), "day", "calendar.last")
    return (
        counts.withColumn("calendar", date_bounds_subquery(counts))
        .withColumns(
            {"since": fill_start, "until": fill_end, "counted_day": col("day")}
        )
        .withColumn("day", explode(sequence("since", "until")))
        .select(
            *keys, "day", expr("if(day = counted_day, daily_count, 0) AS daily_count")
        )
    )


def _in_report_window(span: ReportWindow) -> Column:
    return datediff(element_at("days", -1), "day") < span.report_days


def _build_recent_series(
    counts: DataFrame, group_column: str, within: Sequence[str], span: ReportWindow
) -> DataFrame:
    """Return one row per group in the lookback period, with the report's ``days``, daily ``counts`` and ``total``."""
    counts = counts.filter("day IS NOT NULL AND daily_count > 0")
    days_in_lookback = expr(
        f"filter(days, day -> datediff(element_at(days, -1), day) <= {span.lookback_days})"
    )
    # The collected set grows with the number of days of history, not with the number of rows or groups.
    distinct_days = counts.groupBy(*within).agg(
        sort_array(collect_set("day")).alias("days")
    )
    calendars = distinct_days.withColumn("days", days_in_lookback)
    counts_with_days = (
        counts.join(calendars, list(within))
        if within
        else counts.withColumn("days", calendars.scalar())
    )
    count = when(isnotnull(group_column), col("daily_count"))
    recent_entry = when(expr("day >= days[0]"), struct("day", count))
    return (
        counts_with_days.groupBy(*within, group_column)
        .agg(
            first("days").alias("days"),
            map_from_entries(collect_list(recent_entry)).alias("counts"),
            F.sum(count * _in_report_window(span).cast("int")).alias("total"),
        )
        .filter("size(counts) > 0")
    )


def _build_report_rows(
    series: DataFrame, keys: Sequence[str], span: ReportWindow
) -> DataFrame:
    zero_filled = (
        series.withColumn("day", explode("days"))
        .withColumns(
            {
                "daily_count": expr("coalesce(counts[day], 0)"),
                "reported": _in_report_window(span),
            }
        )
        .drop("days", "counts")
    )
    return (
        rolling_mean(zero_filled, keys, span.frame_days)
        .filter("reported")
        .drop("reported")
    )
