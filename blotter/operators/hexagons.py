"""Compute H3 cell ids using Spark expressions and a single join with a static lookup table.

Each point is projected onto the nearest icosahedron face and snapped to that face's hexagonal lattice.
A cell id encodes one of 122 base cells, followed by one digit per resolution that selects the child cell.
Lattice coordinates (i, j) use axes 120 degrees apart.
"""

from __future__ import annotations

import cmath
import functools
import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from blotter.operators.columns import add_codegen_barrier, sql_array
from blotter.operators.proximity import with_position

LATTICE_COLUMNS = ("face", "i", "j")
MAX_RESOLUTION = 15

# H3 icosahedron faces, in radians: latitude and longitude of the face centre, and azimuth of its i axis.
_FACES = (
    (0.803582649718990, 1.248397419617396, 5.619958268523940),
    (1.307747883455638, 2.536945009877921, 5.760339081714187),
    (1.054751253523952, -1.347517358900397, 0.780213654393430),
    (0.600191595538187, -0.450603909469756, 0.430469363980000),
    (0.491715428198774, 0.401988202911307, 6.130269123335111),
    (0.172745327415619, 1.678146885280434, 2.692877706530643),
    (0.605929321571351, 2.953923329812412, 2.982963003477244),
    (0.427370518328980, -1.888876200336285, 3.532912002790141),
    (-0.079066118549213, -0.733429513380868, 3.494305004259568),
    (-0.230961644455384, 0.506495587332349, 3.003214169499538),
    (0.079066118549213, 2.408163140208925, 5.930472956509812),
    (0.230961644455384, -2.635097066257444, 0.138378484090255),
    (-0.172745327415619, -1.463445768309360, 0.448714947059150),
    (-0.605929321571351, -0.187669323777382, 0.158629650112549),
    (-0.427370518328980, 1.252716453253508, 5.891865957979239),
    (-0.600191595538187, 2.690988744120037, 2.711123289609793),
    (-0.491715428198774, -2.739604450678486, 3.294508837434268),
    (-0.803582649718990, -1.893195233972397, 3.804819692245440),
    (-1.307747883455638, -0.604647643711872, 3.664438879055192),
    (-1.054751253523952, 1.794075294689397, 2.361378999196363),
)

# H3 digits for a hexagon's six directions, counter-clockwise from the i axis, and for a pentagon's five.
_DIGITS = "462315"
_PENTAGON_DIGITS = "35462"

# A base cell takes the orientation of its home face. Each face owns its interior cells and the edge
# cells listed for its band of five faces. The pentagon owners also own the pentagon at corner (2, 0).
_INNER_CELLS = ((0, 0), (1, 0), (0, 1), (-1, -1))
_EDGE_CELLS = (((1, 1), (-1, 0)), ((0, -1),), ((1, 1),), ((0, -1), (-1, 0)))
_PENTAGON_OWNERS = (0, *range(5, 15), 19)

# Expressions for a cell's parent coordinates (scaled by 7) and its digit (modulo 7). Even and odd
# resolutions have separate entries because they rotate in opposite directions relative to their parents.
_PARENT_CELL_EXPRS = (
    ("2 * i + j", "3 * j - i", "4 * i + 2 * j"),
    ("3 * i - j", "i + 2 * j", "4 * i + 2 * j - 6 * _i - 10 * _j"),
)

_BASE_SPACING = (3 - math.sqrt(5)) / 2
_ODD_RESOLUTION_ROTATION = math.asin(math.sqrt(3 / 28))
_J_AXIS = cmath.exp(2j * math.pi / 3)


def with_lattice_cell(points: DataFrame, resolution: int) -> DataFrame:
    """Filter to points with valid coordinates and add ``LATTICE_COLUMNS``.

    A cell on an icosahedron edge has lattice coordinates on both faces. The columns work as
    grouping keys for pre-aggregation, but only ``with_hex_id`` identifies a cell uniquely.
    """
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"The resolution must be from 0 to {MAX_RESOLUTION}, not {resolution}"
        )
    centres, planes = _compute_face_frames()
    planes = (
        planes
        * math.sqrt(7) ** resolution
        * cmath.exp(-1j * _ODD_RESOLUTION_ROTATION * (resolution % 2))
    )
    j_axes = planes.imag / _J_AXIS.imag

    def build_projection_expr(axes: np.ndarray) -> str:
        x, y, z = map(sql_array, axes.T)
        return f"(x * {x}[face] + y * {y}[face] + z * {z}[face]) / _heights[face]"

    dot_products = ", ".join(
        f"{a!r}d * x + {b!r}d * y + {c!r}d * z" for a, b, c in centres.tolist()
    )
    # Find the nearest lattice point using the three families of lines that contain the hexagon edges.
    return (
        with_position(points)
        .selectExpr("*", f"array({dot_products}) AS _heights")
        .selectExpr(
            "*", "int(array_position(_heights, array_max(_heights))) - 1 AS face"
        )
        .selectExpr(
            *points.columns,
            "face",
            f"{build_projection_expr(planes.real + j_axes / 2)} AS _i",
            f"{build_projection_expr(j_axes)} AS _j",
        )
        .selectExpr(
            "*",
            "floor(2 * _i - _j) AS _a",
            "floor(_i + _j) AS _b",
            "floor(2 * _j - _i) AS _c",
        )
        .selectExpr(
            *points.columns,
            "face",
            "floor((_a + _b + 2) / 3) AS i",
            "floor((_b + _c + 2) / 3) AS j",
        )
    )


def with_hex_id(cells: DataFrame, resolution: int) -> DataFrame:
    """Replace ``LATTICE_COLUMNS`` with ``hex_id``, the H3 cell id as a standard hexadecimal string."""
    other_columns = [name for name in cells.columns if name not in LATTICE_COLUMNS]
    cells = cells.withColumn("_digits", lit(""))
    for level in range(resolution, 0, -1):
        parent_i, parent_j, digit = _PARENT_CELL_EXPRS[level % 2]
        parents = cells.selectExpr(
            "*",
            f"floor(({parent_i} + 3) / 7) AS _i",
            f"floor(({parent_j} + 3) / 7) AS _j",
        )
        digits_expr = f"concat(pmod({digit}, 7), _digits) AS _digits"
        cells = add_codegen_barrier(
            parents.selectExpr(
                *other_columns, "face", "_i AS i", "_j AS j", digits_expr
            )
        )
    header = (1 << 59) + (resolution << 52)
    digits_expr = (
        f"rpad(translate(_digits, '{_DIGITS}', _turned), {MAX_RESOLUTION}, '7')"
    )
    return (
        cells.selectExpr("*", "left(trim(LEADING '0' FROM _digits), 1) AS _first")
        .join(
            broadcast(cells.sparkSession.createDataFrame(_build_base_cell_lookup())),
            [*LATTICE_COLUMNS, "_first"],
            "left",
        )
        .selectExpr(
            *other_columns,
            f"lower(hex({header} + (_base_cell << 45) + bigint(conv({digits_expr}, 8, 10)))) AS hex_id",
        )
    )


@functools.cache
def _compute_face_frames() -> tuple[np.ndarray, np.ndarray]:
    """Return each face's centre as a unit vector, and a complex vector that projects onto its plane."""
    lat, lon, azimuth = np.array(_FACES).T
    centres = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    east = np.column_stack([-np.sin(lon), np.cos(lon), np.zeros(len(lon))])
    planes = (np.cross(centres, east) - 1j * east) * np.exp(1j * azimuth)[:, None]
    return centres, planes / _BASE_SPACING


@functools.cache
def _build_base_cell_lookup() -> pa.Table:
    """Map each resolution-0 lattice cell and first non-zero digit to a base cell and digit rotation (2,240 rows)."""
    centres, planes = _compute_face_frames()

    def to_unit_vector(face: int, position: complex) -> np.ndarray:
        vector = (
            centres[face] + (planes[face].conj() * position).real * _BASE_SPACING**2
        )
        return vector / np.linalg.norm(vector)

    def project(face: int, vector: np.ndarray) -> complex:
        return planes[face] @ vector / (centres[face] @ vector)

    def to_direction_index(step: complex) -> int:
        return round(cmath.phase(step) * 3 / math.pi) % 6

    hexagons = [
        (face, i + j * _J_AXIS)
        for face in range(len(_FACES))
        for i, j in (*_INNER_CELLS, *_EDGE_CELLS[face // 5])
    ]
    base_cells = sorted(
        [*hexagons, *((face, 2) for face in _PENTAGON_OWNERS)],
        key=lambda cell: -to_unit_vector(*cell)[2],
    )
    base_cell_vectors = np.array([to_unit_vector(*cell) for cell in base_cells])
    # A cell near a face edge can descend from a base cell just across it. The last three are the face's corners.
    lattice_coords = [
        (i, j) for i, j in product(range(-2, 3), repeat=2) if i * i - i * j + j * j < 4
    ]
    lattice_coords += [(2, 0), (0, 2), (-2, -2)]

    rows = []
    for face, (i, j) in product(range(len(_FACES)), lattice_coords):
        position = i + j * _J_AXIS
        normal = to_unit_vector(face, position)
        base_cell = int((base_cell_vectors @ normal).argmax())
        home_face, home_position = base_cells[base_cell]
        step_along_i = project(
            home_face, to_unit_vector(face, position + 0.01)
        ) - project(home_face, normal)
        rotations = dict.fromkeys(["", *_DIGITS], to_direction_index(step_along_i))
        if home_position == 2:
            # Around a pentagon, the leading digit determines which face the cell points towards.
            start, end = (np.cross(normal, centres[f]) for f in (home_face, face))
            pentagon_rotation = round(
                math.atan2(np.cross(start, end) @ normal, start @ end) * 2.5 / math.pi
            )
            for offset in (-1, 0, 1):
                direction = (to_direction_index(-position) + offset) % 6
                rotations[_DIGITS[direction]] = (
                    _DIGITS.index(_PENTAGON_DIGITS[(pentagon_rotation + offset) % 5])
                    - direction
                ) % 6
        rows += [
            (face, i, j, digit, base_cell, _DIGITS[rotation:] + _DIGITS[:rotation])
            for digit, rotation in rotations.items()
        ]
    return pa.table(
        list(map(list, zip(*rows))),
        names=[*LATTICE_COLUMNS, "_first", "_base_cell", "_turned"],
    )
