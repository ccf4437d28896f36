"""Daily reports on the typed incident table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    least,
    lit,
    max_by,
    sequence,
    to_date,
    trunc,
    unix_date,
    when,
)

from blotter.functions.values import block_key
from blotter.operators import rolling
from blotter.operators.curation import (
    get_first_valid_records,
    cast_and_validate_incidents,
)
from blotter.operators.ranking import top_k
from blotter.operators.rolling import DEFAULT_REPORT_WINDOW, ReportWindow
from blotter.sources.catalog import Database
from blotter.sources.clustered import MONTH
from blotter.sources.tables import read_table
from blotter.workspace import materialize

THEFT = "THEFT"
TOP_GROUPS = 5
REPORT_SCHEMA = (
    "crime_date date, district string, daily_count bigint, rolling_avg_7d double"
)


def _report_columns(group_col: str = "district") -> list[str]:
    return [
        "day AS crime_date",
        group_col,
        "daily_count",
        "rolling_avg AS rolling_avg_7d",
    ]


def filter_by_category(incidents: DataFrame, category: str) -> DataFrame:
    return incidents.filter(col("primary_type") == category)


def district_counts(incidents: DataFrame, category: str) -> DataFrame:
    """Return daily counts per district over the full history.

    Reports on recent days also use these counts. Finding the latest date first would add a second
    scan and save nothing, since Spark can't prune Parquet row groups on a ``timestamp_ntz`` column.
    """
    return rolling.daily_counts(
        filter_by_category(incidents, category), "occurrence_date", "district"
    )


def recent_district_counts(
    database: Database,
    table: str,
    category: str,
    report_window: ReportWindow = DEFAULT_REPORT_WINDOW,
) -> DataFrame:
    """Compute ``district_counts`` from a month-partitioned table, reading only the partitions a report needs.

    The category's latest date is found by scanning partitions newest first, doubling the batch size each time.
    """
    incidents = database.table(table)
    month_col = col(MONTH)
    months = sorted(map(date.fromisoformat, database.partition_values(table)))
    batch_size = 1
    last_day = None
    while months and last_day is None:
        batch = filter_by_category(incidents, category).filter(
            month_col.isin(months[-batch_size:])
        )
        [last_day] = batch.agg(to_date(F.max("occurrence_date"))).first()
        months = months[:-batch_size]
        batch_size = 2 * batch_size
    last_day = lit(last_day).cast("date")
    first_month = trunc(date_sub(last_day, report_window.lookback_days), "month")
    return district_counts(
        incidents.filter(month_col.between(first_month, last_day)), category
    )


def district_history(incidents: DataFrame, category: str) -> DataFrame:
    """Return ``district_counts``, excluding rows with a null date or district."""
    return district_counts(incidents, category).filter(
        "day IS NOT NULL AND district IS NOT NULL"
    )


def build_district_report(
    counts: DataFrame, report_window: ReportWindow = DEFAULT_REPORT_WINDOW
) -> DataFrame:
    """Build the rolling report from daily district counts."""
    return rolling.rolling_report(counts, "district", span=report_window).selectExpr(
        *_report_columns()
    )


def sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy(asc_nulls_first("district"), desc("crime_date"))


def busiest_district_series(
    counts: DataFrame,
    k: int = TOP_GROUPS,
    report_window: ReportWindow = DEFAULT_REPORT_WINDOW,
) -> DataFrame:
    """Return the report rows for the top ``k`` districts by incident count over the reporting period."""
    series = rolling.top_series(counts, "district", k, span=report_window)
    return series.selectExpr(
        *_report_columns(), "total AS district_total", "rank AS district_rank"
    )


def _category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.daily_counts(
        read_table(spark, data_dir, "incidents"),
        "occurrence_date",
        "primary_type",
        "district",
    )


def theft_rolling_report(
    spark: SparkSession, data_dir: str, category: str = THEFT
) -> DataFrame:
    """Return zero-filled daily theft counts and 7-day rolling averages per district for the latest 30 days."""
    counts = district_counts(read_table(spark, data_dir, "incidents"), category)
    return sort_report(build_district_report(counts))


def top_district_series(
    spark: SparkSession, data_dir: str, category: str = THEFT
) -> DataFrame:
    """Return the full rolling series for the top five districts by theft count, as input for a trend chart."""
    return busiest_district_series(
        district_counts(read_table(spark, data_dir, "incidents"), category)
    )


def daily_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a summary table of incident counts by day, category and district for downstream reports."""
    database = Database.scratch(spark)
    database.replace_table(
        "daily_counts",
        _category_counts(spark, data_dir).withColumnRenamed("day", "crime_date"),
    )
    return database.table("daily_counts")


def rolling_report_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rolling report for all categories, each ending on its own latest date."""
    report = rolling.rolling_report(
        _category_counts(spark, data_dir), "district", within=["primary_type"]
    )
    return report.selectExpr("primary_type", *_report_columns())


def top_districts_per_type(
    spark: SparkSession, data_dir: str, k: int = TOP_GROUPS
) -> DataFrame:
    """Return each category's top ``k`` districts over its latest 30 days, with latest and peak rolling averages."""
    return (
        rolling.top_series(
            _category_counts(spark, data_dir), "district", k, within=["primary_type"]
        )
        .withColumnsRenamed({"rank": "district_rank", "total": "district_total"})
        .groupBy("primary_type", "district_rank", "district", "district_total")
        .agg(
            max_by("rolling_avg", "day").alias("latest_avg"),
            F.max("rolling_avg").alias("peak_avg"),
        )
    )


def rolling_calendar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling average over seven calendar days per category and district, for the full history."""
    group_cols = ["primary_type", "district"]
    filled = rolling.fill_calendar(
        _category_counts(spark, data_dir).dropna(), group_cols
    )
    return rolling.rolling_mean(
        filled, group_cols, DEFAULT_REPORT_WINDOW.frame_days
    ).selectExpr("primary_type", *_report_columns())


def block_rolling_report(
    spark: SparkSession, data_dir: str, category: str = THEFT
) -> DataFrame:
    """Build the rolling theft report per street block directly from the raw extract."""
    # Other categories still take part in deduplication by id, but get a null block key to reduce shuffle size.
    block_key_col = when(col("primary_type") == category, block_key(col("block")))
    typed = cast_and_validate_incidents(
        read_table(spark, data_dir, "incident_rows")
    ).withColumn("block_key", block_key_col)
    deduplicated = get_first_valid_records(
        typed.selectExpr(
            "id", "src_order", "reason", "to_date(occurrence_date) AS date", "block_key"
        )
    )
    events = materialize(
        deduplicated.select("date", "block_key").dropna(), "block_events"
    )
    recent_events = rolling.filter_trailing_days(
        events, "date", DEFAULT_REPORT_WINDOW.lookback_days
    )
    counts = rolling.daily_counts(recent_events, "date", "block_key")
    return rolling.rolling_report(counts, "block_key").selectExpr(
        *_report_columns("block_key")
    )


def daily_top_districts(
    spark: SparkSession, data_dir: str, category: str = THEFT, k: int = TOP_GROUPS
) -> DataFrame:
    """Return the top ``k`` districts by trailing 30-day theft count, as of each date in the history."""
    counts = district_history(read_table(spark, data_dir, "incidents"), category)
    last_as_of_date = least(
        date_add("day", DEFAULT_REPORT_WINDOW.report_days - 1),
        rolling.date_bounds_subquery(counts)["last"],
    )
    totals = (
        counts.withColumn("until", last_as_of_date)
        .withColumn("as_of_date", explode(sequence("day", "until")))
        .groupBy("as_of_date", "district")
        .agg(F.sum("daily_count").alias("thefts_30d"))
    )
    ranked = top_k(
        totals,
        [desc("thefts_30d"), "district"],
        k,
        "district_rank",
        within=["as_of_date"],
    )
    return ranked.select("as_of_date", "district_rank", "district", "thefts_30d")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps with no incidents per category, where the rolling window frame spans more than a week."""
    previous_day = lag("day").over(Window.partitionBy("primary_type").orderBy("day"))
    return (
        rolling.daily_counts(
            read_table(spark, data_dir, "incidents"), "occurrence_date", "primary_type"
        )
        .filter("day IS NOT NULL AND primary_type IS NOT NULL")
        .withColumn("gap_start", date_add(previous_day, 1))
        .selectExpr(
            "primary_type",
            "gap_start",
            "date_sub(day, 1) AS gap_end",
            "datediff(day, gap_start) AS gap_days",
        )
        .filter("gap_days > 0")
    )


def theft_spike_days(
    spark: SparkSession, data_dir: str, category: str = THEFT, k: int = TOP_GROUPS
) -> DataFrame:
    """Return the ``k`` days per district on which the theft count most exceeded the prior 7-day average."""
    frame_days = DEFAULT_REPORT_WINDOW.frame_days
    counts = district_history(read_table(spark, data_dir, "incidents"), category)
    # Days with no incidents add nothing to the sum and are never spikes, so a range frame needs no zero-filling.
    prior_window = (
        Window.partitionBy("district")
        .orderBy(unix_date("day"))
        .rangeBetween(-frame_days, -1)
    )
    spikes = (
        counts.withColumn(
            "prior", coalesce(F.sum("daily_count").over(prior_window), lit(0))
        )
        .withColumn("excess", col("daily_count") * frame_days - col("prior"))
        .filter(
            (col("excess") > 0)
            & (
                datediff("day", rolling.date_bounds_subquery(counts)["first"])
                >= frame_days
            )
        )
    )
    ranked = top_k(
        spikes, [desc("excess"), "day"], k, "spike_rank", within=["district"]
    )
    return ranked.selectExpr(
        "district",
        "spike_rank",
        "day AS crime_date",
        "daily_count",
        f"prior / {frame_days} AS prior_avg_7d",
    )
