"""Incident samples for development and testing before a full run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.operators.ranking import take_first_rows
from blotter.operators.sampling import stratified_sample
from blotter.sources.tables import read_table


def first_incidents_by_id(
    spark: SparkSession, data_dir: str, n: int = 100_000
) -> DataFrame:
    """Return the first ``n`` raw rows ordered by id (nulls last), then by source order."""
    columns = ["src_order", "id", "case_number", "date", "primary_type"]
    first_rows = take_first_rows(
        read_table(spark, data_dir, "incident_rows").select(*columns),
        ["id", "src_order"],
        n,
    )
    return first_rows.select(col("row_no").cast("bigint"), *columns)


def stratified_incident_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample stratified by district, avoiding the bias of taking the lowest ids."""
    incidents = read_table(spark, data_dir, "incidents").drop("location")
    return stratified_sample(incidents, "district", "id", fraction, seed)
