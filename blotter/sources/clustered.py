"""An incident table partitioned by month and Z-ordered by location, in place of date and spatial indexes."""

from __future__ import annotations

import hashlib
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, trunc

from blotter.functions.geo import z_order
from blotter.sources.files import Journal, SharedPath, replacing
from blotter.sources.tables import SCHEMAS
from blotter.workspace import shared_folder, unique_name

MONTH = "month_start"


@dataclass(frozen=True)
class SearchBounds:
    """A time range (end exclusive) and a bounding box (edges inclusive)."""

    start: datetime
    end: datetime
    south: Decimal
    north: Decimal
    west: Decimal
    east: Decimal

    def matches(self) -> Column:
        start, end = (
            lit(bound.isoformat()).cast("timestamp_ntz")
            for bound in (self.start, self.end)
        )
        occurred_at = col("occurrence_date")
        in_bbox = col("latitude").between(self.south, self.north) & col(
            "longitude"
        ).between(self.west, self.east)
        return (occurred_at >= start) & (occurred_at < end) & in_bbox


def cluster_incidents(incidents: DataFrame) -> DataFrame:
    """Add the ``MONTH`` partition column and sort by month and Z-order value.

    Each file and row group then covers a compact area, which enables data skipping on Parquet statistics.
    Including the id in the range partitioning spreads a skewed month or location across many files.
    """
    return (
        incidents.withColumn(MONTH, trunc(to_date("occurrence_date"), "month"))
        .withColumn("_curve", z_order(col("latitude"), col("longitude")))
        .repartitionByRange(MONTH, "_curve", "id")
        .sortWithinPartitions(MONTH, "_curve")
        .drop("_curve")
    )


def write_clustered(incidents: DataFrame, path: str) -> None:
    """Write a clustered table partitioned by month, using ``replacing`` to swap out any output at ``path``."""
    with replacing(incidents.sparkSession, path) as output_dir:
        cluster_incidents(incidents).write.partitionBy(MONTH).parquet(output_dir)


def get_or_create_clustered_copy(spark: SparkSession, source: str) -> str:
    """Return the path of a clustered copy of the incident table at ``source``.

    The copy is cached in the shared directory, and written only if none exists for the current source files.
    """
    df = spark.read.schema(SCHEMAS["incidents"]).parquet(source)
    source_path = SharedPath(spark, source)
    fingerprint = repr(
        (
            sorted(df.inputFiles()),
            source_path.files_and_bytes(),
            source_path.modified_at(),
        )
    )
    cache_dir = f"{shared_folder(spark)}/blotter/clustered/{hashlib.sha256(fingerprint.encode()).hexdigest()}"
    journal = Journal(spark, f"{cache_dir}/_journal")
    copy_name = journal.latest.get("copy", unique_name("copy"))
    if not journal.latest:
        write_clustered(df, f"{cache_dir}/{copy_name}")
        with suppress(
            FileExistsError
        ):  # A concurrent job has already committed an equivalent copy.
            journal.append({"copy": copy_name})
    return f"{cache_dir}/{copy_name}"


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS['incidents']}, {MONTH} date").parquet(path)


def search_clustered(spark: SparkSession, path: str, search: SearchBounds) -> DataFrame:
    """Return the incidents within the search bounds, pruning month partitions outside the time range."""
    month_filter = col(MONTH).between(
        search.start.date().replace(day=1), (search.end - timedelta.resolution).date()
    )
    return (
        read_clustered(spark, path).filter(month_filter & search.matches()).drop(MONTH)
    )
