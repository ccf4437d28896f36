"""Geospatial incident queries: range searches, boundary checks, grid aggregations and proximity joins."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, min_by

from blotter.functions.geo import grid_centre, grid_index, valid_coordinates
from blotter.operators import hexagons, proximity, repair, sketches
from blotter.operators.components import connected_components
from blotter.operators.near_repeats import find_previous_nearby_events
from blotter.operators.polygons import AreaIndex
from blotter.operators.skew import join_lookup
from blotter.plans.reports import THEFT, filter_by_category
from blotter.sources import clustered
from blotter.sources.clustered import SearchBounds
from blotter.sources.tables import read_table
from blotter.workspace import materialize, scratch_folder

# H3 cells at this resolution have an edge length of about 200 m.
HEX_RESOLUTION = 9

DEFAULT_SEARCH = SearchBounds(
    start=datetime(2025, 3, 1),
    end=datetime(2025, 6, 1),
    south=Decimal("41.75"),
    north=Decimal("41.85"),
    west=Decimal("-57.76"),
    east=Decimal("-57.68"),
)


def _incident_count_aggs() -> list[Column]:
    return [
        count("*").alias("n_incidents"),
        count_if(col("primary_type") == THEFT).alias("n_thefts"),
    ]


def count_by_grid_cell(incidents: DataFrame, cell_size: Decimal) -> DataFrame:
    """Return ``n_incidents`` and ``n_thefts`` per ``cell_row`` and ``cell_col`` of a square grid in degrees."""
    cell_row, cell_col = (
        grid_index(col(axis), cell_size) for axis in ("latitude", "longitude")
    )
    cells = incidents.filter(valid_coordinates()).groupBy(
        cell_row.alias("cell_row"), cell_col.alias("cell_col")
    )
    return cells.agg(*_incident_count_aggs())


def find_dense_regions(cells: DataFrame, mean_multiplier: int = 2) -> DataFrame:
    """Group adjacent dense cells into regions, and return each dense cell with its region's first cell and size."""
    threshold = cells.selectExpr(
        f"({mean_multiplier} * sum(n_incidents) + count(*) - 1) div nullif(count(*), 0)"
    ).scalar()
    # Node ids are row-major, so neighbours are at fixed offsets and the minimum id is the first cell.
    row_stride = 1 << 32
    nodes = cells.selectExpr(
        f"cell_row * {row_stride} + cell_col AS node",
        "cell_row",
        "cell_col",
        "n_incidents",
    )
    dense_cells = materialize(
        nodes.filter(col("n_incidents") >= threshold), "dense_cells"
    )
    # Each cell gets a self-loop and edges to its four higher-id neighbours; the other four add their own edges to it.
    neighbours_sql = ", ".join(
        f"node + {offset}"
        for offset in (0, 1, row_stride - 1, row_stride, row_stride + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS cell", f"explode(array({neighbours_sql})) AS node"
    ).join(dense_cells, "node", "left_semi")
    members = materialize(
        dense_cells.join(connected_components(edges), "node"), "regions"
    )
    regions = members.groupBy("component").agg(
        F.min("cell_row").alias("region_row"),
        min_by("cell_col", "node").alias("region_col"),
        count("*").alias("region_cells"),
        F.sum("n_incidents").alias("region_incidents"),
    )
    return join_lookup(members, regions, "component").drop("component", "node")


def time_place_search(
    spark: SparkSession, data_dir: str, bounds: SearchBounds = DEFAULT_SEARCH
) -> DataFrame:
    """Return the incidents within a time range and bounding box."""
    return (
        read_table(spark, data_dir, "incidents")
        .filter(bounds.matches())
        .drop("location")
    )


def clustered_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents clustered for fast time and location searches, and return each month's row count and bounds."""
    path = scratch_folder(spark, "clustered")
    clustered.write_clustered(read_table(spark, data_dir, "incidents"), path)
    return (
        clustered.read_clustered(spark, path)
        .groupBy(clustered.MONTH)
        .agg(
            count("*").alias("n_incidents"),
            F.min("occurrence_date").alias("first_time"),
            F.max("occurrence_date").alias("last_time"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
        )
    )


def clustered_time_place_search(
    spark: SparkSession, data_dir: str, bounds: SearchBounds = DEFAULT_SEARCH
) -> DataFrame:
    """Return the ``time_place_search`` result from a clustered copy, which is created on first use and then reused."""
    path = clustered.get_or_create_clustered_copy(
        spark, f"{data_dir}/incidents.parquet"
    )
    return clustered.search_clustered(spark, path, bounds).drop("location")


def geocode_missing_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that lack usable coordinates, imputed with the best geocoded point for their street block."""
    locations = repair.parse_locations(read_table(spark, data_dir, "incident_rows"))
    block_points = repair.select_best_block_points(
        read_table(spark, data_dir, "block_points")
    )
    return repair.impute_from_blocks(locations, block_points).selectExpr(
        "src_order",
        "id",
        "block_key",
        "latitude",
        "longitude",
        "latitude IS NOT NULL AS recovered",
    )


def impute_block_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that lack usable coordinates, imputed with the median of other rows on their street block."""
    parsed = repair.parse_locations(read_table(spark, data_dir, "incident_rows"))
    locations = materialize(
        parsed.select("src_order", "block_key", "latitude", "longitude", "usable"),
        "places",
    )
    return repair.impute_from_blocks(
        locations, repair.compute_block_medians(locations)
    ).selectExpr(
        "src_order",
        "block_key",
        "coalesce(n_donors, 0) AS n_donors",
        "latitude",
        "longitude",
    )


def points_outside_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents outside all districts, flagging those that fall in one with latitude and longitude swapped."""
    districts = AreaIndex(read_table(spark, data_dir, "district_shapes"), "district")
    points = read_table(spark, data_dir, "incidents").select(
        "id", "latitude", "longitude"
    )
    located = districts.locate(
        points.filter("latitude IS NOT NULL AND longitude IS NOT NULL"), "area"
    )
    unmatched = located.filter(isnull("area"))
    swapped = districts.locate(
        unmatched, "swapped_area", latitude="longitude", longitude="latitude"
    )
    return swapped.select(
        *points.columns, isnotnull("swapped_area").alias("fits_if_swapped")
    )


def district_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incident's recorded district with the district that contains its coordinates."""
    districts = AreaIndex(read_table(spark, data_dir, "district_shapes"), "district")
    return districts.locate(
        read_table(spark, data_dir, "incidents"), "located_district"
    ).selectExpr(
        "id",
        "district AS recorded_district",
        "located_district",
        "district = located_district AS agrees",
    )


def approx_coordinate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p1, p50 and p99 of both coordinates per district, to detect outliers without boundary polygons."""
    coordinates = (
        read_table(spark, data_dir, "incidents")
        .filter(isnotnull("district") & valid_coordinates())
        .unpivot("district", ["latitude", "longitude"], "axis", "value")
    )
    return sketches.quantiles(
        coordinates, ["district", "axis"], "value", [0.01, 0.5, 0.99], rank_error=0.002
    ).selectExpr(
        "district",
        "axis",
        "n_values AS n_incidents",
        "quantiles[0] AS low_value",
        "quantiles[1] AS median_value",
        "quantiles[2] AS high_value",
    )


def grid_cell_counts(
    spark: SparkSession, data_dir: str, cell_size: Decimal = Decimal("0.005")
) -> DataFrame:
    """Count incidents per square grid cell, which smooths out small positional errors."""
    return count_by_grid_cell(
        read_table(spark, data_dir, "incidents"), cell_size
    ).select(
        "cell_row",
        "cell_col",
        grid_centre(col("cell_row"), cell_size).alias("centre_latitude"),
        grid_centre(col("cell_col"), cell_size).alias("centre_longitude"),
        "n_incidents",
        "n_thefts",
    )


def incident_hex_ids(
    spark: SparkSession, data_dir: str, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Return the H3 cell id of each incident with valid coordinates, for use with other geospatial tools."""
    incident_cells = hexagons.with_lattice_cell(
        read_table(spark, data_dir, "incidents"), resolution
    )
    return hexagons.with_hex_id(
        incident_cells.select("id", *hexagons.LATTICE_COLUMNS), resolution
    )


def hex_area_counts(
    spark: SparkSession, data_dir: str, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Count incidents and thefts per H3 cell. Ids are computed per cell after aggregation, not per incident."""
    incident_cells = hexagons.with_lattice_cell(
        read_table(spark, data_dir, "incidents"), resolution
    )
    cell_counts = hexagons.with_hex_id(
        incident_cells.groupBy(*hexagons.LATTICE_COLUMNS).agg(*_incident_count_aggs()),
        resolution,
    )
    return cell_counts.groupBy("hex_id").agg(
        *(F.sum(name).alias(name) for name in ("n_incidents", "n_thefts"))
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, cell_size: Decimal = Decimal("0.002")
) -> DataFrame:
    """Group adjacent grid cells with at least twice the mean incident count into hotspots of arbitrary shape."""
    return find_dense_regions(
        count_by_grid_cell(read_table(spark, data_dir, "incidents"), cell_size)
    )


def snap_to_nearest_block(
    spark: SparkSession, data_dir: str, radius_m: float = 100
) -> DataFrame:
    """Snap each incident to the nearest known street block to reduce positional noise."""
    incidents, blocks = (
        read_table(spark, data_dir, name) for name in ("incidents", "block_points")
    )
    return proximity.nearest_site(incidents, "id", blocks, "block", radius_m)


def incidents_near_stations(
    spark: SparkSession, data_dir: str, radius_m: float = 1000
) -> DataFrame:
    """Count incidents and thefts within ``radius_m`` of each district's station."""
    stations = read_table(spark, data_dir, "district_shapes").selectExpr(
        "district", "station_latitude AS latitude", "station_longitude AS longitude"
    )
    incidents = read_table(spark, data_dir, "incidents").select(
        "primary_type", "latitude", "longitude"
    )
    nearby = proximity.join_within(incidents, stations, "district", radius_m)
    counts = nearby.groupBy("district").agg(*_incident_count_aggs())
    return stations.select("district").join(counts, "district", "left").fillna(0)


def near_repeat_thefts(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 200,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """For each theft, find the most recent prior theft within ``radius_m`` and ``lookback``, if any."""
    thefts = filter_by_category(read_table(spark, data_dir, "incidents"), THEFT)
    return find_previous_nearby_events(thefts, "occurrence_date", radius_m, lookback)
