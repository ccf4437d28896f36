from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from blotter.operators.hexagons import with_hex_id, with_lattice_cell
from blotter.operators.near_repeats import find_previous_nearby_events
from blotter.operators.polygons import AreaIndex
from blotter.plans import coordinate_flow, places
from blotter.plans.places import DEFAULT_SEARCH, time_place_search
from blotter.sources import clustered
from blotter.sources.catalog import Database
from blotter.sources.tables import read_table
from tests.helpers import assert_same_rows, physical_plan, write_tables


def make_incident_points(table, positions):
    return table(
        "incidents",
        (
            {"id": n, "latitude": lat, "longitude": lon}
            for n, (lat, lon) in enumerate(positions)
        ),
    )


def test_point_in_polygon_includes_boundary_and_excludes_concavity(table):
    rings = {
        "b": [(0, 0), (0.3, 0.1), (0, 0.2), (0.1, 0.1)],
        "a": [(0, 0), (0.3, 0.1), (0.3, -0.1)],
    }
    shapes = [
        {
            "district": name,
            "boundary": [{"latitude": y, "longitude": x} for y, x in ring],
        }
        for name, ring in rings.items()
    ]
    cases = {
        (0.2, 0.1): "b",
        (0.05, 0.1): None,
        (0.21, 0.07): "a",
        (0.21, 0.13): "b",
        (0.210001, 0.13): None,
    }
    cases |= {
        (0.3, 0): "a",
        (0, 0.2): "b",
        (0.3, -0.2): None,
        (0, -0.1): None,
        (None, 0): None,
    }
    located_df = AreaIndex(table("district_shapes", shapes), "district").locate(
        make_incident_points(table, cases), "area"
    )
    assert_same_rows(located_df.select("id", "area"), enumerate(cases.values()))


def test_previous_nearby_event_is_strictly_earlier_and_within_lookback(table):
    start = datetime(2024, 3, 9)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    times = [
        start,
        start,
        start + week,
        start + 2 * week + microsecond,
        start + 2 * week + timedelta(seconds=2),
    ]
    events_df = table(
        "incidents",
        (
            {"id": n, "occurrence_date": t, "latitude": 1, "longitude": 1}
            for n, t in enumerate(times)
        ),
    )
    expected = [
        (0, None, None),
        (1, None, None),
        (2, 0, 7 * 86400),
        (3, None, None),
        (4, 3, 1),
    ]
    assert_same_rows(
        find_previous_nearby_events(events_df, "occurrence_date", 200, week), expected
    )


@pytest.mark.parametrize(
    ("latitude", "longitude", "resolution", "hex_id"),
    [
        (37.775938, -122.417951, 9, "8928308280fffff"),
        (37.361559, -122.055324, 7, "87283472bffffff"),
        (37.361559, -122.055324, 5, "85283473fffffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (0, 0, 0, "8075fffffffffff"),
        (64.7, 10.5362, 2, "820807fffffffff"),
    ],
)
def test_hex_ids_match_reference_values(table, latitude, longitude, resolution, hex_id):
    cells_df = with_lattice_cell(
        make_incident_points(table, [(latitude, longitude)]), resolution
    )
    assert with_hex_id(cells_df, resolution).first().hex_id == hex_id


def test_clustered_search_prunes_month_partitions(spark, data_dir, tmp_path):
    path = str(tmp_path / "table")
    incidents_df = read_table(spark, data_dir, "incidents")
    clustered.write_clustered(incidents_df.withColumn("id", -col("id")).limit(10), path)
    clustered.write_clustered(incidents_df, path)
    assert_same_rows(
        clustered.read_clustered(spark, path).drop(clustered.MONTH), incidents_df
    )

    result_df = clustered.search_clustered(spark, path, DEFAULT_SEARCH).drop("location")
    assert "PartitionFilters: [isnotnull(month_start" in physical_plan(result_df)
    assert_same_rows(result_df, time_place_search(spark, data_dir))


def test_clustering_allows_skipping_most_files_for_small_bounding_box(
    table, tmp_path, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": 100})
    rng = Random(0)
    points_df = make_incident_points(
        table, [(41 + rng.random(), -58 + rng.random()) for _ in range(4000)]
    )
    clustered.write_clustered(points_df, str(tmp_path))

    def overlaps_bounding_box(file) -> bool:
        pdf = pq.ParquetFile(file).read().to_pandas()
        axis_bounds = (
            (pdf.latitude, Decimal("41.4")),
            (pdf.longitude, Decimal("-57.6")),
        )
        return all(
            axis.min() <= low + Decimal("0.1") and axis.max() >= low
            for axis, low in axis_bounds
        )

    overlaps = [overlaps_bounding_box(file) for file in tmp_path.rglob("*.parquet")]
    assert 0 < sum(overlaps) <= len(overlaps) / 4


def test_search_reuses_clustered_table_until_source_changes(
    spark, tmp_path, monkeypatch
):
    original_write = clustered.write_clustered
    write_calls = []
    monkeypatch.setattr(
        clustered,
        "write_clustered",
        lambda df, path: write_calls.append(original_write(df, path)),
    )
    matching_row = {
        "occurrence_date": "2025-04-01",
        "latitude": 41.8,
        "longitude": -57.7,
    }
    for n_rows in (1, 2):
        folder = write_tables(
            tmp_path, incidents=[{"id": n, **matching_row} for n in range(n_rows)]
        )
        assert [
            places.clustered_time_place_search(spark, folder).count() for _ in range(2)
        ] == [n_rows] * 2
        assert len(write_calls) == n_rows


def test_hex_area_counts_match_grouped_incident_hex_ids(spark, data_dir):
    expected_df = places.incident_hex_ids(spark, data_dir).groupBy("hex_id").count()
    assert_same_rows(
        places.hex_area_counts(spark, data_dir).drop("n_thefts"), expected_df
    )


def test_coordinate_repair_reconciles_row_counts_and_is_atomic(spark, odd_dir):
    raw_df, *lookups = (
        read_table(spark, odd_dir, name)
        for name in ("incident_rows", "block_points", "district_shapes")
    )
    database = Database.scratch(spark)
    coordinate_flow.run_coordinate_repair(raw_df, *lookups, database)
    # Only the quarantine write reads this column, so the run fails after the other tables are written.
    failing_df = raw_df.where("src_order % 2 = 0").withColumn(
        "beat", raise_error(lit("disk failure")).cast("string")
    )
    with pytest.raises(Exception, match="disk failure"):
        coordinate_flow.run_coordinate_repair(failing_df, *lookups, database)

    table_names = (
        "original_incidents",
        "handled_incidents",
        "original_incidents_quarantine",
    )
    n_original, n_handled, n_quarantined = (
        database.table(name).count() for name in table_names
    )
    assert n_original == n_handled == raw_df.count() - n_quarantined
    shares = database.table("unplaced_shares").collect()
    assert sum(row.n_incidents for row in shares) == n_handled
    assert all(row.share_after <= row.share_before for row in shares)
