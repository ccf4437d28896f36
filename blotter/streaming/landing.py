"""Append-only streams that parse API pages into records and mail files into chunks.

Accepted and rejected rows are two partitions of one table, so Spark's file sink commits them
atomically and exactly once, and the input is parsed only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, posexplode_outer, when
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.tokens import (
    DEFAULT_VOCABULARY,
    DEFAULT_WINDOWS,
    Vocabulary,
    Windows,
)
from blotter.operators.columns import FieldLayout
from blotter.plans.ingest import CORE_FIELDS
from blotter.plans.mail_corpus import CHUNK_SCHEMA, build_chunks_and_rejects
from blotter.sources import pages
from blotter.sources.files import SharedPath
from blotter.sources.tables import empty_table, read_text_table
from blotter.streaming.runner import stream_writer
from blotter.workspace import scratch_folder


@dataclass(frozen=True)
class LandingTable:
    """A landing table, defined by the schemas of its accepted and rejected rows."""

    accepted_schema: str
    rejected_schema: str

    def start(self, df: DataFrame, folder: str, interval: str | None) -> StreamingQuery:
        """Append a stream to the table in ``folder``. Rows with a non-null ``reason`` go to the rejected partition."""
        outcome = when(isnull("reason"), "accepted").otherwise("rejected")
        writer = stream_writer(df.withColumn("outcome", outcome), folder, interval)
        return writer.partitionBy("outcome").format("parquet").start(f"{folder}/table")

    def accepted(self, spark: SparkSession, folder: str) -> DataFrame:
        return self._read(spark, folder, "accepted", self.accepted_schema)

    def rejected(self, spark: SparkSession, folder: str) -> DataFrame:
        return self._read(spark, folder, "rejected", self.rejected_schema)

    @staticmethod
    def _read(spark: SparkSession, folder: str, outcome: str, schema: str) -> DataFrame:
        if not SharedPath(spark, f"{folder}/table/outcome={outcome}").exists():
            return empty_table(spark, schema)
        table = spark.read.schema(f"{schema}, outcome string").parquet(
            f"{folder}/table"
        )
        return table.filter(col("outcome") == outcome).drop("outcome")


RECORD_LANDING = LandingTable(
    "response_id bigint, fetch_id bigint, record_offset bigint, "
    + ", ".join(f"{name} string" for name in CORE_FIELDS),
    "response_id bigint, fetch_id bigint, page_offset bigint, status int, body string, reason string",
)
CHUNK_LANDING = LandingTable(CHUNK_SCHEMA, "path string, reason string, n_bytes bigint")


def start_record_landing(
    responses: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append records from valid pages to ``RECORD_LANDING``. Store other responses as rejects, with their bodies."""
    records = (
        pages.parse_pages(responses)
        .withColumns(
            {
                "reason": pages.page_reject_reason(),
                "body": when(isnull("records"), col("body")),
            }
        )
        .select("*", posexplode_outer("records").alias("place", "record"))
        .filter("reason IS NOT NULL OR record IS NOT NULL")
        .withColumn("record_offset", expr("page_offset + place"))
        .select(
            "response_id",
            "fetch_id",
            "record_offset",
            "record",
            "page_offset",
            "status",
            "body",
            "reason",
        )
    )
    layout = FieldLayout({name: name for name in CORE_FIELDS})
    return RECORD_LANDING.start(
        pages.with_record_columns(records, layout), folder, interval
    )


def start_chunk_landing(
    files: DataFrame,
    folder: str,
    interval: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> StreamingQuery:
    """Append each incoming mail file's chunks to ``CHUNK_LANDING``, or record the file as rejected with a reason."""
    return CHUNK_LANDING.start(
        build_chunks_and_rejects(files, windows, vocabulary), folder, interval
    )


def stream_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API pages into the landing table and return the accepted incident records."""
    folder = scratch_folder(spark, "records")
    start_record_landing(
        read_text_table(spark, data_dir, "api_pages", streaming=True), folder
    ).awaitTermination()
    return RECORD_LANDING.accepted(spark, folder)


def stream_mail_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and chunk the mail files as a stream and return the chunk table."""
    folder = scratch_folder(spark, "chunks")
    start_chunk_landing(
        read_text_table(spark, data_dir, "mail_files", streaming=True), folder
    ).awaitTermination()
    return CHUNK_LANDING.accepted(spark, folder)
