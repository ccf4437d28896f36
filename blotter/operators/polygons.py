"""Point-in-polygon lookup using ray casting and an equi-join on narrow latitude strips.

A ray cast east from a point can only cross edges that overlap the point's strip, so each point
joins to one index row with a few edges. The points need no fan-out or aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    sequence,
    struct,
)

from blotter.workspace import materialize

# About ten nanometres: enough to absorb rounding error in decimal coordinates on a slanted edge.
_TOLERANCE = 1e-13

_EDGE_CROSS_PRODUCT = "((e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1))"
_CROSSES = f"e.y1 <= _y AND _y < e.y2 AND {_EDGE_CROSS_PRODUCT} > 0"
_TOUCHES = f"""_x >= e.west AND _x <= e.east AND _y >= e.south AND _y <= e.north
    AND abs({_EDGE_CROSS_PRODUCT}) <= {_TOLERANCE} * hypot(e.x2 - e.x1, e.y2 - e.y1)"""
_CONTAINING_AREA = f"""array_min(filter(_areas, area -> _x >= area.west AND _x <= area.east AND (
    aggregate(area.edges, false, (inside, e) -> inside != ({_CROSSES})) OR exists(area.edges, e -> {_TOUCHES})
)).name)"""


class AreaIndex:
    """Spatial index of polygons with a ``name`` column and a ``boundary`` ring of (latitude, longitude) vertices."""

    def __init__(self, polygons: DataFrame, name: str, strip_degrees: float = 0.001):
        self._strip_degrees = strip_degrees
        # Orient edges south to north so that adjacent polygons evaluate a shared edge identically.
        endpoints = (
            "array_sort(array(corner, coalesce(get(boundary, i + 1), boundary[0])))"
        )
        edges = (
            polygons.select(col(name).alias("name"), "boundary")
            .selectExpr(
                "name",
                f"explode(transform(boundary, (corner, i) -> {endpoints})) AS ends",
            )
            .selectExpr(
                "name",
                "ends[0].latitude y1",
                "ends[0].longitude x1",
                "ends[1].latitude y2",
                "ends[1].longitude x2",
            )
            .selectExpr(
                "*",
                f"y1 - {_TOLERANCE} AS south",
                f"y2 + {_TOLERANCE} AS north",
                f"least(x1, x2) - {_TOLERANCE} AS west",
                f"greatest(x1, x2) + {_TOLERANCE} AS east",
            )
        )
        edge = struct("y1", "x1", "y2", "x2", "south", "north", "west", "east")
        strips = (
            edges.withColumn(
                "_strip", explode(sequence(self._strip("south"), self._strip("north")))
            )
            .groupBy("_strip", "name")
            .agg(
                F.min("west").alias("west"),
                F.max("east").alias("east"),
                collect_list(edge).alias("edges"),
            )
            .groupBy("_strip")
            .agg(collect_list(struct("name", "west", "east", "edges")).alias("_areas"))
        )
        # The planner can't estimate how many strips the edges span, so materialize the index to get size statistics.
        self._strips = materialize(strips, "area_index")

    def locate(
        self,
        points: DataFrame,
        output_column: str,
        latitude: str = "latitude",
        longitude: str = "longitude",
    ) -> DataFrame:
        """Add the area containing each point (boundary included), or null if none. Ties go to the smallest name."""
        points_xy = points.withColumns(
            {"_y": col(latitude).cast("double"), "_x": col(longitude).cast("double")}
        )
        joined = points_xy.withColumn("_strip", self._strip("_y")).join(
            self._strips, "_strip", "left"
        )
        return joined.select(
            *points.columns, expr(_CONTAINING_AREA).alias(output_column)
        )

    def _strip(self, latitude: str) -> Column:
        return floor(col(latitude) / self._strip_degrees)
