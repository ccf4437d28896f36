"""Match each event to the latest earlier event nearby: an as-of join with a distance condition.

Joining all events that are close in space and time would be quadratic at a hotspot. Instead, events
are partitioned by spatial tile, and each scans backwards in time within its tile until the first
event in range. Scans end sooner in denser areas, so the total work stays linear.
Skewed tiles are split into time slices; only events with no match in their own slice probe older ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
)

from blotter.functions.geo import EARTH_RADIUS_M
from blotter.operators.dedupe import first_per_key
from blotter.operators.proximity import cube, cubes_within, with_position
from blotter.operators.skew import (
    SLICE,
    assign_slices,
    rows_per_slice,
    split_heavy_keys,
)
from blotter.session import ship_package
from blotter.workspace import materialize

# At this tile size, each event is replicated to two tiles on average.
_TILE_SIDE_IN_RADII = 8
_PAIRS_PER_STEP = 1 << 20
_RESULT_COLUMNS = ("id", "previous_id", "seconds_since")


def find_previous_nearby_events(
    events: DataFrame, time_column: str, radius_m: float, lookback: timedelta
) -> DataFrame:
    """Return ``id``, ``previous_id`` and integer ``seconds_since`` for events with a timestamp and valid coordinates.

    The previous event is the latest strictly earlier one within ``lookback`` and ``radius_m``, both
    inclusive, or null if there is none. Ties go to the lowest id. Ids must be unique.
    """
    ship_package(events.sparkSession)
    side_m = radius_m * _TILE_SIDE_IN_RADII
    max_chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    lookback_us = lookback // timedelta(microseconds=1)

    def search(df: DataFrame, *keys: str) -> DataFrame:
        schema = f"{df.schema.toNullable().toDDL()}, previous_id bigint, seconds_since bigint, settled boolean"
        return df.groupBy(*keys).applyInArrow(
            lambda group: _match_group(group, max_chord_m, lookback_us), schema
        )

    tiled = (
        with_position(events.filter(isnotnull(time_column)))
        .select(
            "id",
            col(time_column).alias("time"),
            *"xyz",
            explode(cubes_within(radius_m, side_m)).alias("tile"),
        )
        .withColumns({"asks": col("tile") == cube(side_m), "offers": lit(True)})
    )
    regular_df, skewed_df = split_heavy_keys(tiled, ["tile"])
    results = [
        search(regular_df, "tile"),
        *([] if skewed_df is None else _search_slices(skewed_df, search)),
    ]
    return reduce(
        DataFrame.unionByName, (result.select(*_RESULT_COLUMNS) for result in results)
    )


def _search_slices(
    skewed_df: DataFrame, search: Callable[..., DataFrame]
) -> Iterator[DataFrame]:
    """Yield results for skewed tiles. Each pass searches eight times as many slices for the unresolved events."""
    skewed_df = assign_slices(skewed_df, ["tile"], [desc("time"), "id"])
    slices = (
        skewed_df.groupBy("tile", SLICE)
        .agg(F.min("time").alias("oldest"))
        .withColumn(
            "step", row_number().over(Window.partitionBy("tile").orderBy(SLICE))
        )
        .withColumn(
            "past_oldest", F.max("step").over(Window.partitionBy("tile", "oldest")) + 1
        )
    )
    sliced_df = skewed_df.join(materialize(slices, "tile_slices"), ["tile", SLICE])
    event_columns = ["id", "time", *"xyz", "tile"]
    candidates = sliced_df.selectExpr(
        *event_columns, "step", "false AS asks", "true AS offers"
    )
    # Skip slices with nothing older than the event, no matter how many share its timestamp.
    probes = sliced_df.filter("asks").selectExpr(
        *event_columns,
        "if(time = oldest, past_oldest, step) AS step",
        "asks",
        "false AS offers",
    )
    n_slices = 1
    while not probes.isEmpty():
        slice_probes = probes.withColumn(
            "step", explode(expr(f"sequence(step, step + {n_slices - 1})"))
        )
        matches = search(
            _salt_hot_slices(slice_probes, candidates), "tile", "step", "lane"
        )
        best_matches = (
            matches
            if n_slices == 1
            else first_per_key(matches, ["id"], [desc("settled"), "step"])
        )
        best_matches = materialize(best_matches, "near_repeats")
        yield best_matches.filter("settled")
        probes = (
            best_matches.filter("NOT settled")
            .select(*probes.columns)
            .withColumn("step", col("step") + n_slices)
        )
        n_slices *= 8


def _salt_hot_slices(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union both sides with a ``lane`` salt, spreading a hot slice's probes across replicas of its candidates."""
    n_salts = ceil(count("*") / rows_per_slice(probes)).alias("n_lanes")
    salt_counts = materialize(probes.groupBy("tile", "step").agg(n_salts), "demand")
    probes = probes.join(salt_counts, ["tile", "step"]).withColumn(
        "lane", expr("pmod(xxhash64(id), n_lanes)")
    )
    candidates = candidates.join(salt_counts, ["tile", "step"]).withColumn(
        "lane", expr("explode(sequence(0, n_lanes - 1))")
    )
    return probes.unionByName(candidates).drop("n_lanes")


def _match_group(group: pa.Table, max_chord_m: float, lookback_us: int) -> pa.Table:
    """Return a group's probe rows with their matches. ``settled`` means older slices cannot change the result."""
    probes = group.filter(group["asks"])
    # Deduplicate candidates by timestamp and position, since only the lowest id can match.
    candidates = (
        group.filter(group["offers"])
        .group_by(["time", *"xyz"], use_threads=False)
        .aggregate([("id", "min")])
    )
    candidates = candidates.sort_by([("time", "descending"), ("id_min", "ascending")])
    probe_ages, candidate_ages = (
        -table["time"].cast(pa.int64()).to_numpy() for table in (probes, candidates)
    )
    start = np.searchsorted(candidate_ages, probe_ages, side="right")
    stop = np.searchsorted(candidate_ages, probe_ages + lookback_us, side="right")
    positions = (
        [table[axis].to_numpy() for axis in "xyz"] for table in (probes, candidates)
    )
    match_indices = _find_first_within_radius(*positions, start, stop, max_chord_m)

    has_match = match_indices >= 0
    seconds = np.zeros(len(match_indices), np.int64)
    seconds[has_match] = (
        candidate_ages[match_indices[has_match]] - probe_ages[has_match]
    ) // 1_000_000
    return (
        probes.append_column(
            "previous_id",
            candidates["id_min"].take(pa.array(match_indices, mask=~has_match)),
        )
        .append_column("seconds_since", pa.array(seconds, mask=~has_match))
        .append_column(
            "settled",
            pa.array(has_match | (stop < len(candidates)) | (len(candidates) == 0)),
        )
    )


def _find_first_within_radius(
    probes: list[np.ndarray],
    candidates: list[np.ndarray],
    start: np.ndarray,
    stop: np.ndarray,
    max_chord_m: float,
) -> np.ndarray:
    """Return each probe's first candidate index in ``[start, stop)`` within ``max_chord_m``, or -1 if none."""
    match_indices = np.full(len(start), -1)
    pending = np.flatnonzero(start < stop)
    offset, batch_size = 0, 2
    while pending.size:
        indices = np.minimum(
            start[pending, None] + np.arange(offset, offset + batch_size),
            stop[pending, None] - 1,
        )
        distance_sq = sum(
            (candidate[indices] - probe[pending, None]) ** 2
            for probe, candidate in zip(probes, candidates)
        )
        within_radius = distance_sq <= max_chord_m**2
        has_match = within_radius.any(axis=1)
        match_indices[pending[has_match]] = indices[
            has_match, within_radius[has_match].argmax(axis=1)
        ]
        offset += batch_size
        pending = pending[~has_match & (start[pending] + offset < stop[pending])]
        batch_size = min(2 * batch_size, _PAIRS_PER_STEP // max(pending.size, 1) + 1)
    return match_indices
