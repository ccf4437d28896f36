"""Pre-load data quality checks on a raw extract: duplicate ids, missing values and their distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.values import (
    block_key,
    is_missing,
    normalize_code,
    null_if_missing,
)
from blotter.operators import dedupe, profiling, sketches
from blotter.operators.curation import RAW_VALUE_COLUMNS
from blotter.sources.tables import read_table


def lacks_coordinates() -> Column:
    """Return whether a raw row's latitude or longitude is marked as missing. Other malformed values don't count."""
    return is_missing(col("latitude")) | is_missing(col("longitude"))


def coordinate_profile(raw_df: DataFrame) -> DataFrame:
    profile_df = profiling.profile_missing_values(raw_df, ["latitude", "longitude"])
    return profile_df.select("column_name", "total_rows", "missing_rows", "missing_pct")


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a duplicate id."""
    return dedupe.audit_duplicates(read_table(spark, data_dir, "incident_rows"))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicate ids are exact copies and which would lose a revision if only the first row were kept."""
    return dedupe.find_duplicate_conflicts(
        read_table(spark, data_dir, "incident_rows"),
        "id",
        RAW_VALUE_COLUMNS,
        "src_order",
    )


def missing_coordinate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value rates of latitude and longitude."""
    return coordinate_profile(read_table(spark, data_dir, "incident_rows"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and maximum length for each string column, to help design a typed schema."""
    raw_df = read_table(spark, data_dir, "incident_rows")
    profile_df = profiling.profile_missing_values(
        raw_df, [name for name, dtype in raw_df.dtypes if dtype == "string"]
    )
    return profile_df.select("column_name", "missing_rows", "missing_pct", "max_chars")


def missing_coordinates_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's missing-coordinate rate and its ratio to the overall rate."""
    district = normalize_code(col("district")).alias("district")
    return profiling.missing_rate_by_group(
        read_table(spark, data_dir, "incident_rows"), district, lacks_coordinates()
    )


def missingness_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether coordinate missingness is independent of district, beat, category and place type."""
    factors = {
        name: null_if_missing(col(name))
        for name in ("district", "beat", "primary_type", "place_type")
    }
    return profiling.independence_test(
        read_table(spark, data_dir, "incident_rows"), factors, lacks_coordinates()
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ids, case numbers, dates and blocks."""
    raw_df = read_table(spark, data_dir, "incident_rows")
    return sketches.distinct_profile(raw_df, ["id", "case_number", "date", "block"])


def approx_busiest_blocks(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find street blocks with a large share of all rows, such as default addresses, and estimate their counts."""
    blocks_df = read_table(spark, data_dir, "incident_rows").select(
        block_key(col("block")).alias("block_key")
    )
    return sketches.find_heavy_hitters(blocks_df, "block_key", min_share)
