"""Streaming upserts that maintain one row per incident.

The target table is the only state: each micro-batch looks up its ids there and writes the changed rows.
The merge is idempotent, so replaying a batch after a failure is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from blotter.operators import curation
from blotter.plans.curation import with_wkt
from blotter.plans.updates import IncidentStore
from blotter.sources.keyed_tables import KeyedTable
from blotter.sources.table_sets import TableSet
from blotter.sources.tables import INCIDENT_VALUE_COLUMNS, SCHEMAS, stream_table
from blotter.streaming.runner import stream_writer
from blotter.workspace import scratch_folder


def _curated_tables(spark: SparkSession, folder: str) -> TableSet:
    schemas = {
        "incidents": f"{SCHEMAS['incidents']}, src_order bigint",
        "quarantine": f"{SCHEMAS['incident_rows']}, reason string, load_id string",
    }
    return TableSet(spark, folder, schemas)


def start_curation(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps the valid row with the lowest ``src_order`` per id, regardless of arrival order."""
    tables = _curated_tables(raw.sparkSession, folder)
    incidents = KeyedTable(tables, "incidents")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        incidents.settle_if_due()
        existing = incidents.lookup(batch).selectExpr("id", "src_order AS stored_order")
        joined = curation.curate(batch).drop("valid_rows").join(existing, "id", "left")
        upserts = joined.filter(
            "stored_order IS NULL OR src_order < stored_order"
        ).drop("stored_order")
        invalid = curation.with_rejection_reason(batch).filter(isnotnull("reason"))
        tables.publish(
            incidents=lambda: incidents.write_changes(upserts),
            quarantine=lambda: tables.append_once(
                "quarantine", invalid, f"batch_{batch_id}"
            ),
        )
        tables.expire()

    return stream_writer(raw, folder, interval).foreachBatch(merge_batch).start()


def read_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed incident table written by ``start_curation``, as of its latest batch."""
    return KeyedTable(_curated_tables(spark, folder), "incidents").read()


def read_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows quarantined by ``start_curation``, with their rejection reasons."""
    return _curated_tables(spark, folder).read("quarantine")


def start_feed_merge(
    feed: DataFrame, folder: str, interval: str | None = None, keep_counts: bool = False
) -> StreamingQuery:
    """Merge the feed into the ``IncidentStore`` at ``folder``, which may be empty or preloaded."""
    incident_store = IncidentStore(feed.sparkSession, folder, keep_counts)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        incident_store.merge(batch, load_id=f"batch_{batch_id}")
        incident_store.tables.expire()

    return stream_writer(feed, folder, interval).foreachBatch(merge_batch).start()


def stream_curate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the raw rows as a stream and return the typed incident table."""
    folder = scratch_folder(spark, "curated")
    start_curation(
        stream_table(spark, data_dir, "incident_rows"), folder
    ).awaitTermination()
    return with_wkt(read_curated(spark, folder))


def stream_latest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty table and return the latest version of each incident."""
    folder = scratch_folder(spark, "latest")
    start_feed_merge(
        stream_table(spark, data_dir, "incident_feed"), folder
    ).awaitTermination()
    return (
        IncidentStore(spark, folder)
        .incidents()
        .select("id", *INCIDENT_VALUE_COLUMNS, "delivery_id", "updated_on")
    )


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return counts per day, category and district. A correction retracts the previous version."""
    folder = scratch_folder(spark, "counts")
    start_feed_merge(
        stream_table(spark, data_dir, "incident_feed"), folder, keep_counts=True
    ).awaitTermination()
    return (
        IncidentStore(spark, folder)
        .daily_counts()
        .withColumnRenamed("day", "crime_date")
    )
