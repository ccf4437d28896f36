"""Streaming jobs that maintain two small reports: the rolling report and the feed quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.values import percent
from blotter.operators.rolling import DEFAULT_REPORT_WINDOW
from blotter.plans.reports import (
    REPORT_SCHEMA,
    THEFT,
    district_counts,
    build_district_report,
    sort_report,
)
from blotter.sources.table_sets import TableSet
from blotter.sources.tables import stream_table
from blotter.streaming.runner import state_partitions, stream_writer
from blotter.workspace import cached, scratch_folder

_REPORT_STATE_PARTITIONS = 4
_QUALITY_COUNTS = ("n_deliveries", "n_repeats", "n_missing_coordinates", "n_too_old")
_QUALITY_SCHEMA = "received_date date, " + ", ".join(
    f"{name} bigint" for name in _QUALITY_COUNTS
)


def _report_tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder, {"report": REPORT_SCHEMA})


def start_rolling_report(
    incidents: DataFrame,
    folder: str,
    interval: str | None = None,
    category: str = THEFT,
) -> StreamingQuery:
    """Overwrite the stored report after every batch. The streaming state holds one count per day and district."""
    tables = _report_tables(incidents.sparkSession, folder)

    def overwrite_report(counts: DataFrame, _batch_id: int) -> None:
        with cached(counts):
            tables.publish(
                report=lambda: tables.write_part(
                    "report", build_district_report(counts)
                )
            )
        tables.expire()

    counts = district_counts(incidents, category)
    with state_partitions(incidents.sparkSession, _REPORT_STATE_PARTITIONS):
        return (
            stream_writer(counts, folder, interval)
            .outputMode("complete")
            .foreachBatch(overwrite_report)
            .start()
        )


def read_rolling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report written by ``start_rolling_report``, as of its latest batch."""
    return sort_report(_report_tables(spark, folder).read("report"))


def _quality_tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(
        spark, folder, {"seen": "delivery_id bigint", "quality": _QUALITY_SCHEMA}
    )


def start_feed_quality(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the daily quality metrics with each batch. Duplicates are detected no matter how late they arrive."""
    tables = _quality_tables(feed.sparkSession, folder)

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        min_date, max_date = batch.selectExpr(
            "date(min(received_at))", "date(max(received_at))"
        ).first()
        partition = f"{max_date} batch {batch_id}"
        if max_date is None or partition in tables.parts("quality"):
            return
        # A duplicate keeps its original received_at, so partitions that end before min_date can be pruned.
        seen = tables.read(
            "seen", [name for name in tables.parts("seen") if name >= str(min_date)]
        )
        deliveries = tables.write_scratch(
            _flag_new_deliveries(_deduplicate_deliveries(batch), seen)
        )
        totals = _add_to_totals(tables.read("quality"), deliveries)
        tables.publish(
            quality=lambda: tables.write_part(
                "quality", totals, partition, replacing=tables.parts("quality")
            ),
            seen=lambda: tables.append_part(
                "seen", deliveries.filter("is_new").select("delivery_id"), partition
            ),
        )
        tables.expire()

    return stream_writer(feed, folder, interval).foreachBatch(update_metrics).start()


def _deduplicate_deliveries(batch: DataFrame) -> DataFrame:
    """Return one row per delivery, with its number of occurrences in ``count``."""
    return batch.groupBy(
        "delivery_id",
        to_date("received_at").alias("received_date"),
        expr("latitude IS NULL OR longitude IS NULL AS lacks_coordinates"),
        expr(
            f"(datediff(received_at, occurrence_date) > {DEFAULT_REPORT_WINDOW.lookback_days}) IS TRUE AS too_old"
        ),
    ).count()


def _flag_new_deliveries(deliveries: DataFrame, seen: DataFrame) -> DataFrame:
    flagged = deliveries.join(
        seen.select("delivery_id", lit(False).alias("is_new")), "delivery_id", "left"
    )
    return flagged.fillna(True, ["is_new"])


def _add_to_totals(totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    increments = deliveries.selectExpr(
        "received_date",
        "bigint(is_new) AS n_deliveries",
        "count - bigint(is_new) AS n_repeats",
        "bigint(is_new AND lacks_coordinates) AS n_missing_coordinates",
        "bigint(is_new AND too_old) AS n_too_old",
    )
    sums = (F.sum(name).alias(name) for name in _QUALITY_COUNTS)
    return totals.unionByName(increments).groupBy("received_date").agg(*sums)


def read_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics written by ``start_feed_quality``, as of its latest batch."""
    pct = percent(col("n_missing_coordinates"), col("n_deliveries")).alias(
        "missing_pct"
    )
    metrics = _quality_tables(spark, folder).read("quality")
    return metrics.select(
        "received_date",
        "n_deliveries",
        "n_repeats",
        "n_missing_coordinates",
        pct,
        "n_too_old",
    )


def stream_rolling_report(
    spark: SparkSession, data_dir: str, category: str = THEFT
) -> DataFrame:
    """Stream the incidents and return the stored rolling report for ``category`` (theft by default)."""
    folder = scratch_folder(spark, "report")
    start_rolling_report(
        stream_table(spark, data_dir, "incidents"), folder, category=category
    ).awaitTermination()
    return read_rolling_report(spark, folder)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, duplicates, missing coordinates and incidents too old for the report, per received date."""
    folder = scratch_folder(spark, "quality")
    start_feed_quality(
        stream_table(spark, data_dir, "incident_feed"), folder
    ).awaitTermination()
    return read_feed_quality(spark, folder)
