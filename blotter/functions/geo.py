"""Geospatial expressions for coordinates in degrees: validation, rounding, points and grid cells."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    isnotnull,
    lit,
    rint,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
WGS84_SRID = 4326
COORDINATE_TYPE = "decimal(9,6)"


def valid_coordinates(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. False, never null, if either is null."""
    lat, lon = (
        col(column) if isinstance(column, str) else column
        for column in (latitude, longitude)
    )
    return (
        isnotnull(lat) & isnotnull(lon) & lat.between(-90, 90) & lon.between(-180, 180)
    )


def microdegrees(degrees: Column) -> Column:
    """Convert degrees to integer microdegrees, rounding half to even. Exact for decimals with scale 6."""
    return rint(degrees * 1e6).try_cast("bigint")


def round_coordinate(degrees: Column) -> Column:
    """Round a double to a decimal with scale 6.

    This rounds the scaled double, matching NumPy. ``round`` and ``bround`` use the decimal
    representation instead and can give different results for halfway values.
    """
    return (microdegrees(degrees) * Decimal("0.000001")).try_cast(COORDINATE_TYPE)


def make_point(latitude: Column, longitude: Column, srid: int = WGS84_SRID) -> Column:
    """Build a point as a plain struct, since Spark's native geometry types are disabled by default."""
    return struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        lit(srid).alias("srid"),
    )


def point_wkt(point: Column) -> Column:
    """Format a point as well-known text (WKT), latitude first to match the axis order of SRID 4326."""
    return concat(
        lit("POINT("), point["latitude"], lit(" "), point["longitude"], lit(")")
    )


def grid_index(degrees: Column, cell_size: Decimal) -> Column:
    """Return the row or column index in a square grid. Points on a grid line fall in the cell to the north or east."""
    return floor(microdegrees(degrees) / float(cell_size * 1_000_000)).cast("int")


def grid_centre(index: Column, cell_size: Decimal) -> Column:
    return ((index + Decimal("0.5")) * cell_size).cast(COORDINATE_TYPE)


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return the Z-order (Morton) code, or null for invalid coordinates. Sorting by it clusters nearby points."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return conv(F.bin(microdegrees(degrees) + 180_000_000), 4, 10).cast("bigint")

    return when(
        valid_coordinates(latitude, longitude),
        spread_bits(latitude) * 2 + spread_bits(longitude),
    )
