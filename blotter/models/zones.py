"""Cluster points into compact zones using k-means.

Each Lloyd iteration scans all points and aggregates them to one row per zone. To reduce the number
of iterations, the initial centres are fitted to point counts on a fixed grid.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from blotter.operators.columns import sql_array
from blotter.sources.files import Journal

_GRID_SIDE = 64
_RESTARTS = 3
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Region:
    """A bounding box small enough for a planar approximation."""

    south: Decimal = Decimal("41.6")
    north: Decimal = Decimal("42.0")
    west: Decimal = Decimal("-57.9")
    east: Decimal = Decimal("-57.5")
    km_per_degree: tuple[float, float] = (111.0, 83.0)

    def contains(self) -> Column:
        return col("latitude").between(self.south, self.north) & col(
            "longitude"
        ).between(self.west, self.east)


@dataclass(frozen=True, eq=False)
class Zones:
    """Zone centres as (latitude, longitude) rows, indexed by zone number."""

    region: Region
    centres: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Filter to the region and add the nearest ``zone_no``, ``centre_latitude`` and ``centre_longitude``."""
        y_scale, x_scale = self.region.km_per_degree
        region_points = points.filter(self.region.contains())
        centres = self.centres.tolist()
        if not centres:
            region_points, centres = region_points.limit(0), [[0.0, 0.0]]
        sq_dists = (
            f"pow(_north - {lat * y_scale!r}d, 2) + pow(_east - {lon * x_scale!r}d, 2)"
            for lat, lon in centres
        )
        latitudes, longitudes = map(sql_array, zip(*centres))
        return (
            region_points.selectExpr(
                "*",
                f"latitude * {y_scale}d AS _north",
                f"longitude * {x_scale}d AS _east",
            )
            .selectExpr(*points.columns, f"array({', '.join(sq_dists)}) AS _squares")
            .selectExpr(
                *points.columns,
                "int(array_position(_squares, array_min(_squares))) - 1 AS zone_no",
            )
            .selectExpr(
                "*",
                f"{latitudes}[zone_no] AS centre_latitude",
                f"{longitudes}[zone_no] AS centre_longitude",
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Journal(spark, path).append({"centres": self.centres.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str, region: Region) -> Zones:
        return cls(region, np.reshape(Journal(spark, path).latest["centres"], (-1, 2)))


def learn_zones(
    points: DataFrame, region: Region, k: int, tolerance_km: float = 0.09, seed: int = 0
) -> Zones:
    """Fit ``k`` non-empty zones, or one per distinct point if there are fewer than ``k``.

    Each centre is within ``tolerance_km`` of the mean of its assigned points.
    """
    points = points.filter(region.contains()).select("latitude", "longitude")
    scale = np.array(region.km_per_degree)
    zones = Zones(
        region, _initialize_centres(_summarize_grid(points, region), scale, k, seed)
    )
    for _ in range(_MAX_ITERATIONS):
        summary = _summarize_zones(zones.assign(points))
        means, min_points, max_points = (
            _extract_positions(summary, stat) for stat in ("mean", "lowest", "highest")
        )
        # Replace each empty zone by splitting another, using its min and max points as the new centres.
        split_indices = np.flatnonzero((min_points != max_points).any(axis=1))[
            : k - len(means)
        ]
        shifts_km = np.linalg.norm(
            (means - zones.centres[summary["zone_no"].to_numpy()]) * scale, axis=1
        )
        if (
            len(means) == len(zones.centres)
            and not split_indices.size
            and (shifts_km <= tolerance_km).all()
        ):
            return zones
        means[split_indices] = min_points[split_indices]
        zones = Zones(region, np.vstack([means, max_points[split_indices]]))
    raise RuntimeError(f"The zones still moved after {_MAX_ITERATIONS} scans")


def _size_and_mean() -> list[Column]:
    mean = expr("struct(avg(double(latitude)) AS lat, avg(double(longitude)) AS lon)")
    return [count("*").alias("size"), mean.alias("mean")]


def _extract_positions(summary: pa.Table, stat: str) -> np.ndarray:
    return np.column_stack([summary[f"{stat}.lat"], summary[f"{stat}.lon"]])


def _summarize_grid(points: DataFrame, region: Region) -> pa.Table:
    """Return the ``size`` and ``mean`` position of each non-empty cell of a fixed grid, sorted by row and column."""
    cell_row = expr(
        f"width_bucket(double(latitude), {region.south}, {region.north}, {_GRID_SIDE}) AS row"
    )
    cell_col = expr(
        f"width_bucket(double(longitude), {region.west}, {region.east}, {_GRID_SIDE}) AS col"
    )
    cells = points.groupBy(cell_row, cell_col).agg(*_size_and_mean())
    return (
        cells.toArrow().sort_by([("row", "ascending"), ("col", "ascending")]).flatten()
    )


def _summarize_zones(assigned_df: DataFrame) -> pa.Table:
    """Return each non-empty zone's ``size`` and ``mean``, ``lowest`` and ``highest`` points, largest zone first."""
    point = expr("struct(double(latitude) AS lat, double(longitude) AS lon)")
    extremes = F.min(point).alias("lowest"), F.max(point).alias("highest")
    zones = assigned_df.groupBy("zone_no").agg(*_size_and_mean(), *extremes)
    return (
        zones.toArrow()
        .sort_by([("size", "descending"), ("zone_no", "ascending")])
        .flatten()
    )


def _initialize_centres(
    cells: pa.Table, scale: np.ndarray, k: int, seed: int
) -> np.ndarray:
    means = _extract_positions(cells, "mean")
    if len(means) <= k:
        return means
    rng = np.random.default_rng(seed)
    fits = (
        _fit_weighted_kmeans(means * scale, cells["size"].to_numpy(), k, rng)
        for _ in range(_RESTARTS)
    )
    _, centres = min(fits, key=lambda fit: fit[0])
    return centres / scale


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Return the cost and centres of weighted k-means with k-means++ seeding (Arthur and Vassilvitskii, 2007)."""
    centres = np.empty((k, 2))
    sampling_weights, min_sq_dists = weights, np.inf
    for index in range(k):
        centres[index] = rng.choice(points, p=sampling_weights / sampling_weights.sum())
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - centres[index]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_dists
    labels = None
    for _ in range(_MAX_ITERATIONS):
        sq_dists = (points[:, :1] - centres[:, 0]) ** 2 + (
            points[:, 1:] - centres[:, 1]
        ) ** 2
        previous_labels, labels = labels, sq_dists.argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        cluster_weights = np.bincount(labels, weights, k)[:, None]
        weighted_sums = np.column_stack(
            [np.bincount(labels, weights * axis, k) for axis in points.T]
        )
        np.divide(
            weighted_sums, cluster_weights, out=centres, where=cluster_weights > 0
        )
    return (weights * sq_dists.min(axis=1)).sum(), centres
