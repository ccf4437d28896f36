"""Incremental updates to stored incidents without a full reload: feed upserts and location backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, year

from blotter.operators import versions
from blotter.operators.curation import backfill_points, needs_point_backfill
from blotter.operators.rolling import daily_counts
from blotter.plans.reports import (
    REPORT_SCHEMA,
    THEFT,
    build_district_report,
    sort_report,
    filter_by_category,
)
from blotter.sources.catalog import Database
from blotter.sources.keyed_tables import KeyedTable
from blotter.sources.table_sets import Partitions, TableSet, get_affected_partitions
from blotter.sources.tables import INCIDENT_VALUE_COLUMNS, SCHEMAS, read_table
from blotter.workspace import scratch_folder

_SCHEMAS = {
    "incidents": f"{SCHEMAS['incidents']}, updated_on timestamp_ntz, delivery_id bigint, last_change string",
    "quarantine": f"{SCHEMAS['incident_feed']}, reason string, load_id string",
    "daily_counts": "day date, primary_type string, district string, daily_count bigint",
    "report": REPORT_SCHEMA,
}


class IncidentStore:
    """A persisted incident table with one row per id, plus a quarantine table and optional daily counts.

    A merge writes only changed rows and applies +1/-1 deltas to their counts. All tables are committed
    atomically, so an interrupted merge leaves the previous state intact and is safe to retry.
    ``last_change`` records whether a row was ``loaded``, ``inserted``, ``updated`` or ``backfilled``.
    """

    def __init__(self, spark: SparkSession, folder: str, keep_counts: bool = False):
        self.tables = TableSet(spark, folder, _SCHEMAS)
        self._incidents = KeyedTable(self.tables, "incidents")
        self._keep_counts = keep_counts or self.tables.has("daily_counts")
        if (
            self._keep_counts
            and self.tables.has("incidents")
            and not self.tables.has("daily_counts")
        ):
            self.tables.publish(daily_counts=lambda: self._recounted(self.incidents()))

    def incidents(self) -> DataFrame:
        return self._incidents.read()

    def quarantine(self) -> DataFrame:
        return self.tables.read("quarantine")

    def daily_counts(self) -> DataFrame:
        return self.tables.read("daily_counts")

    def report(self) -> DataFrame:
        return sort_report(self.tables.read("report"))

    def load(self, incidents: DataFrame) -> None:
        """Overwrite all rows. Loaded rows are unversioned, so any version from the feed supersedes them."""
        rows = incidents.select(
            "id",
            *INCIDENT_VALUE_COLUMNS,
            "location",
            lit("loaded").alias("last_change"),
        )
        writers = {"incidents": lambda: self._incidents.write_all(rows)}
        if self._keep_counts:
            writers["daily_counts"] = lambda: self._recounted(incidents)
        self.tables.publish(**writers)

    def merge(self, feed: DataFrame, load_id: str) -> None:
        """Upsert one feed batch. Merges are idempotent, and batches may arrive in any order."""
        self._incidents.settle_if_due()
        existing_rows = self._incidents.lookup(versions.filter_valid_rows(feed))
        newer_versions = versions.find_newer_versions(
            existing_rows, versions.get_latest_versions(feed)
        )
        rejected_rows = feed.withColumn("reason", versions.feed_reject_reason()).filter(
            isnotnull("reason")
        )
        writers = {
            "quarantine": lambda: self.tables.append_once(
                "quarantine", rejected_rows, load_id
            )
        }
        if self._keep_counts:
            newer_versions = self.tables.write_scratch(newer_versions)
            writers["daily_counts"] = lambda: self._adjusted_counts(
                versions.compute_count_deltas(newer_versions)
            )
        self.tables.publish(
            incidents=lambda: self._incidents.write_changes(
                versions.build_upsert_rows(newer_versions)
            ),
            **writers,
        )

    def backfill(self) -> None:
        """Backfill missing location points. Nothing is written if no rows need one."""
        last_change = when(needs_point_backfill(), "backfilled").otherwise(
            col("last_change")
        )
        self._incidents.update(
            needs_point_backfill(),
            lambda df: backfill_points(df.withColumn("last_change", last_change)),
        )

    def refresh_report(self, category: str = THEFT) -> None:
        """Rebuild and overwrite the stored rolling report using only the daily counts."""
        if not self._keep_counts:
            raise ValueError("A report needs a store that keeps daily counts")
        report = build_district_report(
            filter_by_category(self.daily_counts(), category)
        )
        self.tables.publish(report=lambda: self.tables.write_part("report", report))

    def _recounted(self, incidents: DataFrame) -> Partitions:
        counts = daily_counts(
            incidents, "occurrence_date", "primary_type", "district"
        ).filter(isnotnull("day"))
        return self.tables.write_parts(
            "daily_counts", counts, year("day"), self.tables.parts("daily_counts")
        )

    def _adjusted_counts(self, deltas: DataFrame) -> Partitions:
        affected_years = get_affected_partitions(deltas, year("day"))
        counts = (
            self.tables.read("daily_counts", affected_years)
            .unionByName(deltas)
            .groupBy("day", "primary_type", "district")
            .agg(F.sum("daily_count").alias("daily_count"))
            .filter("daily_count > 0")
        )
        return self.tables.write_parts(
            "daily_counts", counts, year("day"), replacing=affected_years
        )


def _create_incident_store(
    spark: SparkSession, data_dir: str, keep_counts: bool = False
) -> IncidentStore:
    store = IncidentStore(spark, scratch_folder(spark, "incidents"), keep_counts)
    store.load(read_table(spark, data_dir, "incidents"))
    return store


def backfill_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing points from coordinates in a scratch copy of the incidents, and return all locations."""
    store = _create_incident_store(spark, data_dir)
    store.backfill()
    return store.incidents().selectExpr(
        "id",
        "location.latitude AS location_latitude",
        "location.longitude AS location_longitude",
        "location.srid",
        "last_change = 'backfilled' AS backfilled",
    )


def upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a scratch copy of the incidents, and return every row with its merge action."""
    store = _create_incident_store(spark, data_dir)
    store.merge(read_table(spark, data_dir, "incident_feed"), load_id="feed")
    merge_action = (
        "if(last_change = 'loaded', 'unchanged', last_change) AS merge_action"
    )
    return store.incidents().selectExpr("id", *INCIDENT_VALUE_COLUMNS, merge_action)


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, category: str = THEFT
) -> DataFrame:
    """Merge the feed, update the affected daily counts incrementally, and return the refreshed rolling report."""
    store = _create_incident_store(spark, data_dir, keep_counts=True)
    store.merge(read_table(spark, data_dir, "incident_feed"), load_id="feed")
    store.refresh_report(category)
    return store.report()


def feed_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored incidents and columns would change if the feed were merged."""
    latest_versions = versions.get_latest_versions(
        read_table(spark, data_dir, "incident_feed")
    )
    return versions.find_changed_columns(
        read_table(spark, data_dir, "incidents"), latest_versions
    )


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each incident's version history, to explain differences from earlier reports."""
    database = Database.scratch(spark)
    database.replace_table(
        "history",
        versions.build_version_history(read_table(spark, data_dir, "incident_feed")),
    )
    return database.table("history")
