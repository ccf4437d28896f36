"""Predict districts from coordinates by majority vote over a hierarchical grid.

Each point gets the top district of the smallest enclosing cell with enough votes, so boundaries are
precise where incidents are dense and occasional mislabelled rows are outvoted. The model is a lookup
table whose size depends on the area covered, not on the number of incidents, and prediction is a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, min_by

from blotter.functions.geo import grid_index, valid_coordinates
from blotter.operators.dedupe import first_per_key
from blotter.operators.sampling import uniform_hash
from blotter.session import run_concurrently
from blotter.workspace import materialize, store

_CELL_SIZE = Decimal("0.002")
_CELL = ["cell_row", "cell_col"]
# A cell at level n is 2^n base cells wide. The last level covers the globe.
_LEVELS = (0, 1, 2, 3, 5, 8, 18)
_MIN_VOTES = 2


def _with_cells(incidents: DataFrame) -> DataFrame:
    cell_row, cell_col = (
        grid_index(col(axis) + 180, _CELL_SIZE) for axis in ("latitude", "longitude")
    )
    return incidents.filter(valid_coordinates()).withColumns(
        {"cell_row": cell_row, "cell_col": cell_col}
    )


def _with_levels(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("*", f"explode(array{_LEVELS}) AS level").selectExpr(
        "*",
        f"(bigint(cell_row >> level) << {_LEVELS[-1]}) + (cell_col >> level) AS area",
    )


def _get_top_districts(votes: DataFrame) -> DataFrame:
    vote_counts = (
        _with_levels(votes.filter(isnotnull("district")))
        .groupBy("level", "area", col("district").alias("predicted_district"))
        .agg(F.sum("count").alias("votes"))
        .filter(f"votes >= {_MIN_VOTES} OR level = {_LEVELS[-1]}")
    )
    return first_per_key(
        vote_counts, ["level", "area"], [desc("votes"), "predicted_district"]
    )


def _predict_cells(cells: DataFrame, top_districts: DataFrame) -> DataFrame:
    return (
        _with_levels(cells.select(*_CELL).distinct())
        .join(top_districts, ["level", "area"])
        .groupBy(*_CELL)
        .agg(min_by("predicted_district", "level").alias("predicted_district"))
    )


@dataclass(frozen=True)
class DistrictModel:
    """Lookup table of the top district per cell and level. Accuracy is set by training, not by ``load``."""

    leaders: DataFrame
    held_out_accuracy: float | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DistrictModel:
        return cls(spark.read.parquet(path))

    def predict(self, incidents: DataFrame) -> DataFrame:
        """Return the incidents that have valid coordinates, with a ``predicted_district`` column added."""
        gridded_df = _with_cells(incidents)
        cell_predictions = materialize(
            _predict_cells(gridded_df, self.leaders), "cell_districts"
        )
        return gridded_df.join(cell_predictions, _CELL, "left").drop(*_CELL)


def train_district_model(
    incidents: DataFrame, path: str, held_out_share: float = 0.1, seed: int = 0
) -> DistrictModel:
    """Train on all incidents that have a district and save the model to ``path``.

    Accuracy is measured on a second model, built from the same scan, that excludes the held-out incidents.
    """
    is_held_out = (uniform_hash("id", seed) < held_out_share).alias("held_out")
    labelled_df = _with_cells(incidents.filter(isnotnull("district")))
    votes = materialize(
        labelled_df.groupBy(*_CELL, "district", is_held_out).count(), "district_votes"
    )
    test_df = votes.filter("held_out")
    scored_df = test_df.join(
        _predict_cells(test_df, _get_top_districts(votes.filter("NOT held_out"))),
        _CELL,
        "left",
    )
    accuracy_df = scored_df.selectExpr(
        "sum(if(district = predicted_district, count, 0)) / sum(count)"
    )
    results = run_concurrently(
        incidents.sparkSession,
        leaders=lambda: store(_get_top_districts(votes), path),
        held_out_accuracy=lambda: accuracy_df.first()[0],
    )
    return DistrictModel(**results)
