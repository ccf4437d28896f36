"""End-to-end incident pipeline: download, snapshot, raw load, audit, curation, rolling report and top districts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.values import to_integer
from blotter.operators.dedupe import audit_duplicates
from blotter.plans import reports
from blotter.plans.audits import coordinate_profile
from blotter.plans.curation import CURATED_TABLE, reload_curated
from blotter.plans.ingest import (
    RAW_TABLE,
    SNAPSHOT_ORDER,
    read_snapshot,
    write_snapshot,
)
from blotter.plans.progress import RunCheckpoint
from blotter.sources.catalog import Database
from blotter.sources.paged_api import PagedSource, download
from blotter.sources.tables import read_text_table
from blotter.workspace import materialize, scratch_folder, unique_name

REPORT_TABLE = "rolling_report"
TOP_SERIES_TABLE = "top_district_series"


@dataclass(frozen=True)
class IncidentRun:
    """The output tables and per-stage results (field names, audit metrics and rejects) of a completed run."""

    database: Database
    figures: dict[str, Any]


def run_incident_flow(
    spark: SparkSession,
    source: PagedSource | DataFrame,
    output: str,
    category: str = reports.THEFT,
    database_name: str = "incidents",
) -> IncidentRun:
    """Run all stages against a live API or a DataFrame of logged responses, writing under ``output``.

    If a stage fails, its exception propagates and the next call resumes after the last completed
    stage. After a successful run, the next call starts from scratch and overwrites the tables.
    """
    is_live = isinstance(source, PagedSource)
    source_identity = (
        (source.url, source.order, source.max_records) if is_live else source
    )
    checkpoint = RunCheckpoint(
        spark,
        output,
        {"source": source_identity, "category": category, "database": database_name},
    )
    database = Database(spark, database_name, f"{output}/tables")

    def snapshot() -> list[str]:
        if not is_live:
            return write_snapshot(source, output)
        landing_path = checkpoint.stage(
            "landing", lambda: f"{output}/pages/{unique_name('fetch')}"
        )
        return write_snapshot(download(spark, source, landing_path), output)

    def load_raw() -> None:
        raw_df = read_snapshot(spark, output, checkpoint.results["snapshot"])
        database.replace_table(
            RAW_TABLE, raw_df.withColumn("id", to_integer(col("id")))
        )

    def audit() -> dict[str, Any]:
        raw_df = database.table(RAW_TABLE)
        missing_rates = {
            f"{row.column_name}_missing_pct": row.missing_pct
            for row in coordinate_profile(raw_df).collect()
        }
        return {**audit_duplicates(raw_df).first().asDict(), **missing_rates}

    def curate() -> dict[str, int]:
        return reload_curated(
            database.table(RAW_TABLE), database, order=SNAPSHOT_ORDER, by_month=True
        )

    def report() -> None:
        daily_counts_df = materialize(
            reports.recent_district_counts(database, CURATED_TABLE, category),
            "daily_counts",
        )
        database.replace_table(
            REPORT_TABLE, reports.build_district_report(daily_counts_df)
        )
        database.replace_table(
            TOP_SERIES_TABLE, reports.busiest_district_series(daily_counts_df)
        )

    for stage_fn in (snapshot, load_raw, audit, curate, report):
        checkpoint.stage(stage_fn.__name__, stage_fn)
    checkpoint.finish()
    return IncidentRun(database, checkpoint.results)


def api_to_top_districts(
    spark: SparkSession, data_dir: str, category: str = reports.THEFT
) -> DataFrame:
    """Run the pipeline on logged API responses and return the rolling series for the five busiest districts."""
    responses_df = read_text_table(spark, data_dir, "api_pages")
    run = run_incident_flow(
        spark,
        responses_df,
        scratch_folder(spark, "incident_flow"),
        category,
        unique_name("blotter"),
    )
    return run.database.table(TOP_SERIES_TABLE)
