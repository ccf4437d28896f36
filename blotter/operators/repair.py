"""Impute missing or invalid coordinates of raw incidents from their street block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, expr, isnotnull, struct

from blotter.functions.geo import valid_coordinates
from blotter.functions.values import block_key, to_number
from blotter.operators.columns import with_columns_once
from blotter.operators.dedupe import first_per_key
from blotter.operators.medians import compute_exact_medians
from blotter.operators.skew import join_lookup

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def parse_locations(raw_df: DataFrame) -> DataFrame:
    """Parse coordinates as doubles and add a ``usable`` flag and a ``block_key``."""
    parsed = raw_df.withColumns(
        {axis: to_number(col(axis)) for axis in _COORDINATE_COLUMNS}
    )
    return with_columns_once(parsed, usable=valid_coordinates()).withColumn(
        "block_key", block_key(col("block"))
    )


def select_best_block_points(block_points: DataFrame) -> DataFrame:
    """Select the top-scoring valid geocoder candidate per ``block_key``; ties go to lowest latitude, then longitude."""
    candidates = (
        block_points.filter(valid_coordinates())
        .withColumn("block_key", block_key(col("block")))
        .filter(isnotnull("block_key"))
    )
    return first_per_key(
        candidates, ["block_key"], [desc_nulls_last("score"), *_COORDINATE_COLUMNS]
    ).select("block_key", *_COORDINATE_COLUMNS)


def compute_block_medians(locations: DataFrame) -> DataFrame:
    """Compute the exact median of each coordinate per ``block_key`` over its ``n_donors`` usable rows."""
    donors = locations.filter("usable AND block_key IS NOT NULL")
    return compute_exact_medians(
        donors, ["block_key"], _COORDINATE_COLUMNS
    ).withColumnRenamed("n_values", "n_donors")


def impute_from_blocks(locations: DataFrame, block_points: DataFrame) -> DataFrame:
    """Return the rows with unusable coordinates, replacing both with the block's point, or nulls if it has none."""
    return join_lookup(
        locations.filter("NOT usable").drop(*_COORDINATE_COLUMNS),
        block_points,
        "block_key",
    )


def geocode_raw(raw_df: DataFrame, block_points: DataFrame) -> DataFrame:
    """Return all raw rows as text, with unusable coordinates replaced where possible and flagged as ``geocoded``."""
    locations = parse_locations(
        raw_df.select("block", *_COORDINATE_COLUMNS, struct("*").alias("raw"))
    )
    best_points = select_best_block_points(block_points).select(
        "block_key", struct(*_COORDINATE_COLUMNS).alias("point")
    )
    invalid_df = join_lookup(
        locations.filter("NOT usable"), best_points, "block_key"
    ).selectExpr("raw.*", "point", "point IS NOT NULL AS geocoded")
    repaired_df = invalid_df.withColumns(
        {
            axis: expr(f"if(geocoded, string(point.{axis}), {axis})")
            for axis in _COORDINATE_COLUMNS
        }
    )
    return (
        locations.filter("usable")
        .selectExpr("raw.*", "false AS geocoded")
        .union(repaired_df.drop("point"))
    )
