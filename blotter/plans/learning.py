"""ML jobs on incidents: zone clustering, district imputation, missing-coordinate bias and forecasting."""

from __future__ import annotations

import logging
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, isnull, when

from blotter.functions.geo import grid_index, valid_coordinates
from blotter.functions.values import block_key, null_if_missing
from blotter.models.districts import train_district_model
from blotter.models.forecast import backtest_last_week
from blotter.models.rates import RateModel, log_loss
from blotter.models.zones import Region, learn_zones
from blotter.operators.curation import cast_and_validate_incidents
from blotter.operators.dedupe import first_per_key
from blotter.operators.repair import select_best_block_points
from blotter.operators.sampling import uniform_hash
from blotter.operators.skew import join_lookup
from blotter.plans.audits import lacks_coordinates
from blotter.plans.reports import THEFT, district_history
from blotter.session import run_concurrently
from blotter.sources.tables import read_table
from blotter.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

CITY = Region()
RECORD_FACTORS = ("district", "primary_type", "place_type")
HOLDOUT_FRACTION = 0.2
_AREA_SIZE = Decimal("0.02")
_DATASET_VERSIONS = ("original", "cleaned")


def train_missingness_model(
    raw_df: DataFrame, path: str
) -> tuple[RateModel, float | None]:
    """Train and save a model that predicts whether a raw row is missing coordinates.

    Returns the model, fit on all rows, and the holdout log loss of a separate fit on the training split.
    """
    is_holdout = (uniform_hash("src_order", seed=0) < HOLDOUT_FRACTION).alias(
        "held_out"
    )
    counts_df = materialize(
        raw_df.groupBy(
            *RECORD_FACTORS, lacks_coordinates().alias("lacks"), is_holdout
        ).count(),
        "cases",
    )

    def compute_holdout_loss() -> float | None:
        eval_model = RateModel.fit(
            counts_df.filter("NOT held_out"), RECORD_FACTORS, "lacks"
        )
        scored_df = counts_df.filter("held_out").withColumn(
            "probability", eval_model.probability(RECORD_FACTORS)
        )
        return scored_df.agg(log_loss("lacks", "probability")).first()[0]

    results = run_concurrently(
        raw_df.sparkSession,
        model=partial(RateModel.fit, counts_df, RECORD_FACTORS, "lacks"),
        loss=compute_holdout_loss,
    )
    results["model"].save(raw_df.sparkSession, path)
    return results["model"], results["loss"]


def compare_arrest_models(raw_df: DataFrame, block_points_df: DataFrame) -> DataFrame:
    """Fit arrest models on the original and the cleaned data, and compare them by district.

    Cleaning repairs coordinates from the street block, drops rows that are still invalid and
    deduplicates by id. Both models are evaluated on all rows of the same holdout ids, including rows
    that cleaning drops. A nonzero ``rate_shift`` is bias introduced by cleaning, and
    ``mean_abs_shift`` is the mean absolute change in individual predictions.
    """
    feature_cols = {
        version: [f"{version}_{name}" for name in (*RECORD_FACTORS, "area")]
        for version in _DATASET_VERSIONS
    }
    features_df = materialize(
        _build_original_and_cleaned_features(raw_df, block_points_df), "versions"
    )
    train_df = features_df.filter("NOT held_out")

    def fit_and_predict(version: str, examples_df: DataFrame) -> Column:
        counts_df = materialize(
            examples_df.groupBy(*feature_cols[version], "arrested").count(), "cases"
        )
        return RateModel.fit(counts_df, feature_cols[version], "arrested").probability(
            feature_cols[version]
        )

    predictions = run_concurrently(
        raw_df.sparkSession,
        original=lambda: fit_and_predict("original", train_df),
        cleaned=lambda: fit_and_predict(
            "cleaned", first_per_key(train_df.filter("valid"), ["id"], ["src_order"])
        ),
    )
    test_counts_df = (
        features_df.filter("held_out")
        .groupBy(*feature_cols["original"], *feature_cols["cleaned"], "arrested")
        .count()
    )
    scored_df = test_counts_df.withColumns(predictions)

    def weighted_mean(expr: str) -> Column:
        return F.expr(f"sum(count * {expr}) / sum(count)")

    return scored_df.groupBy(col("cleaned_district").alias("district")).agg(
        F.sum("count").alias("n_test_rows"),
        weighted_mean("int(arrested)").alias("arrest_rate"),
        *(weighted_mean(version).alias(f"{version}_rate") for version in feature_cols),
        weighted_mean("(cleaned - original)").alias("rate_shift"),
        weighted_mean("abs(cleaned - original)").alias("mean_abs_shift"),
        *(
            log_loss("arrested", version).alias(f"{version}_log_loss")
            for version in feature_cols
        ),
    )


def _build_original_and_cleaned_features(
    raw_df: DataFrame, block_points_df: DataFrame
) -> DataFrame:
    """Return each labeled row with its features before and after cleaning."""
    grid_cell = concat_ws(
        ":", *(grid_index(col(axis), _AREA_SIZE) for axis in ("latitude", "longitude"))
    )
    area = when(valid_coordinates(), grid_cell)
    block_areas_df = select_best_block_points(block_points_df).select(
        "block_key", area.alias("block_area")
    )
    original_features = {f"original_{name}": col(name) for name in RECORD_FACTORS}
    typed_df = cast_and_validate_incidents(
        raw_df.filter("arrest IN ('true', 'false')").withColumns(original_features)
    ).withColumns(
        {
            "original_area": area,
            "block_key": block_key(col("block")),
            "place_type": null_if_missing(col("place_type")),
        }
    )
    cleaned_area = coalesce("original_area", "block_area")
    return join_lookup(typed_df, block_areas_df, "block_key").select(
        "src_order",
        "id",
        *original_features,
        "original_area",
        *(col(name).alias(f"cleaned_{name}") for name in RECORD_FACTORS),
        cleaned_area.alias("cleaned_area"),
        (isnull("record_fault") & isnotnull(cleaned_area)).alias("valid"),
        F.expr("arrest = 'true' AS arrested"),
        (uniform_hash(coalesce("id", "src_order"), seed=0) < HOLDOUT_FRACTION).alias(
            "held_out"
        ),
    )


def learn_incident_zones(
    spark: SparkSession, data_dir: str, k: int = 22, region: Region = CITY
) -> DataFrame:
    """Cluster incidents into ``k`` compact zones based on location rather than administrative boundaries."""
    points_df = read_table(spark, data_dir, "incidents").select(
        "id", "latitude", "longitude"
    )
    zone_model = learn_zones(points_df, region, k)
    zone_model.save(spark, scratch_folder(spark, "zones"))
    return zone_model.assign(points_df).drop("latitude", "longitude")


def predict_missing_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a district for every incident with valid coordinates, training on those with a known district."""
    incidents_df = read_table(spark, data_dir, "incidents")
    model = train_district_model(incidents_df, scratch_folder(spark, "district_model"))
    logger.info("Accuracy on held-out incidents: %s", model.held_out_accuracy)
    return model.predict(incidents_df).selectExpr(
        "id", "district AS recorded_district", "predicted_district"
    )


def missing_coordinate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw row's probability of missing coordinates, for reweighting analyses of the cleaned data."""
    raw_df = read_table(spark, data_dir, "incident_rows")
    model, loss = train_missingness_model(
        raw_df, scratch_folder(spark, "missingness_model")
    )
    logger.info("Log loss on held-out rows: %s", loss)
    probability = model.probability(RECORD_FACTORS).alias("probability")
    return raw_df.select(
        "src_order", lacks_coordinates().alias("lacks_coordinates"), probability
    )


def cleaning_model_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrest models trained on cleaned and on original incidents, by district."""
    return compare_arrest_models(
        *(
            read_table(spark, data_dir, name)
            for name in ("incident_rows", "block_points")
        )
    )


def theft_forecast(
    spark: SparkSession, data_dir: str, category: str = THEFT
) -> DataFrame:
    """Forecast the latest week's daily thefts per district, alongside the actual counts and the rolling average."""
    daily_counts_df = district_history(
        read_table(spark, data_dir, "incidents"), category
    )
    return backtest_last_week(materialize(daily_counts_df, "daily_counts"))
