"""Coordinate pipeline: validate against the city boundary, repair from street blocks and assign area ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from blotter.functions.values import block_key
from blotter.operators import curation, hexagons
from blotter.operators.polygons import AreaIndex
from blotter.operators.repair import select_best_block_points
from blotter.plans.curation import quarantine_rejects
from blotter.plans.places import HEX_RESOLUTION
from blotter.session import run_concurrently
from blotter.sources.catalog import Database
from blotter.sources.tables import read_table
from blotter.workspace import materialize

ORIGINAL_TABLE = "original_incidents"
REPAIRED_TABLE = "handled_incidents"
MISSING_RATES_TABLE = "unplaced_shares"
_NON_COORDINATE_REJECT_REASON = "record_fault"


def run_coordinate_repair(
    raw_df: DataFrame,
    block_points_df: DataFrame,
    district_shapes_df: DataFrame,
    database: Database,
) -> None:
    """Repair coordinates and atomically replace four tables. No incident is dropped for invalid coordinates.

    - ``original_incidents``: the first otherwise valid row per id, with its source coordinates and a
      ``finding`` of ``ok``, ``outside_city`` or ``unusable``.
    - ``original_incidents_quarantine``: all other rows.
    - ``handled_incidents``: every point is inside the city. Rows that are not ``ok`` are ``repaired``
      with their block's point or left with null coordinates.
    - ``unplaced_shares``: each district's share of incidents with no point in the city, before and after repair.
    """
    district_index = AreaIndex(district_shapes_df, "district")
    with database.loading() as load:
        original_df = load.replace(
            ORIGINAL_TABLE, _with_coordinate_status(raw_df, district_index)
        )

        def write_repaired() -> None:
            repaired_df = load.replace(
                REPAIRED_TABLE,
                _repair_coordinates(original_df, block_points_df, district_index),
            )
            load.replace(MISSING_RATES_TABLE, _missing_coordinate_rates(repaired_df))

        def write_quarantine() -> None:
            rejected_df = curation.rejects(
                raw_df, original_df, rules=_NON_COORDINATE_REJECT_REASON
            )
            quarantine_rejects(rejected_df, load, f"{ORIGINAL_TABLE}_quarantine")

        run_concurrently(
            raw_df.sparkSession, handle=write_repaired, quarantine=write_quarantine
        )


def _with_coordinate_status(raw_df: DataFrame, district_index: AreaIndex) -> DataFrame:
    source_coordinates = (
        col(axis).alias(f"sent_{axis}") for axis in ("latitude", "longitude")
    )
    typed_df = curation.cast_and_validate_incidents(
        raw_df.select(
            "id", "src_order", "block", *curation.RAW_VALUE_COLUMNS, *source_coordinates
        )
    )
    deduplicated_df = curation.get_first_valid_records(
        typed_df, rules=_NON_COORDINATE_REJECT_REASON
    )
    status = (
        when(isnotnull("reason"), "unusable")
        .when(isnull("area"), "outside_city")
        .otherwise("ok")
    )
    return (
        district_index.locate(deduplicated_df, "area")
        .withColumn("finding", status)
        .drop("area", "reason")
    )


def _repair_coordinates(
    original_df: DataFrame, block_points_df: DataFrame, district_index: AreaIndex
) -> DataFrame:
    """Replace invalid coordinates with block points. Only the few invalid rows are joined, to avoid skew on hot blocks."""
    located_df = district_index.locate(
        select_best_block_points(block_points_df), "area"
    )
    lookup_df = materialize(
        located_df.filter(isnotnull("area")).drop("area"), "block_points"
    )
    incidents_df = original_df.drop("sent_latitude", "sent_longitude", "valid_rows")
    invalid_df = incidents_df.filter("finding != 'ok'").drop("latitude", "longitude")
    invalid_df = invalid_df.withColumn("block_key", block_key(col("block")))
    matched_df = (
        invalid_df.join(lookup_df, "block_key")
        .drop("block_key")
        .withColumn("repaired", lit(True))
    )
    unmatched_df = (
        invalid_df.join(lookup_df, "block_key", "left_anti")
        .drop("block_key")
        .withColumn("repaired", lit(False))
    )

    valid_df = (
        incidents_df.filter("finding = 'ok'")
        .withColumn("repaired", lit(False))
        .unionByName(matched_df)
    )
    with_cells_df = hexagons.with_hex_id(
        hexagons.with_lattice_cell(valid_df, HEX_RESOLUTION), HEX_RESOLUTION
    )
    return with_cells_df.unionByName(unmatched_df, allowMissingColumns=True)


def _missing_coordinate_rates(repaired_df: DataFrame) -> DataFrame:
    return repaired_df.groupBy("district").agg(
        count("*").alias("n_incidents"),
        expr("avg(int(finding != 'ok')) AS share_before"),
        expr("avg(int(latitude IS NULL)) AS share_after"),
    )


def coordinate_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair and return each incident's coordinate status, point in the city (if any) and H3 cell."""
    database = Database.scratch(spark)
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("incident_rows", "block_points", "district_shapes")
    )
    run_coordinate_repair(*input_dfs, database)
    return database.table(REPAIRED_TABLE).select(
        "id",
        "src_order",
        "district",
        "finding",
        "repaired",
        "latitude",
        "longitude",
        "hex_id",
    )
