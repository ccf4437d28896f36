from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from blotter.models.districts import DistrictModel, train_district_model
from blotter.models.forecast import backtest_last_week
from blotter.models.rates import RateModel
from blotter.models.zones import Region, Zones, learn_zones
from blotter.plans.learning import compare_arrest_models, train_missingness_model
from blotter.queries import expected_sql
from blotter.sources.tables import read_table
from tests.helpers import table_to_rows, run_sql
from tests.laws import relative_forecast_error


@pytest.mark.parametrize(("n_points", "n_zones"), [(1, 1), (3, 3), (9, 4)])
def test_points_within_one_seeding_grid_cell_get_separate_zones(
    spark, table, tmp_path, n_points, n_zones
):
    points_df = table(
        "incidents",
        [
            {"id": n, "latitude": 41.801 + n / 1e6, "longitude": -57.701}
            for n in range(n_points)
        ]
        * 2,
    )
    learn_zones(points_df, Region(), k=4).save(spark, str(tmp_path))
    assigned_df = Zones.load(spark, str(tmp_path), Region()).assign(points_df)
    assert {row.zone_no for row in assigned_df.collect()} == set(range(n_zones))


def test_predicted_districts_match_true_boundaries(spark, data_dir, tmp_path):
    incidents_df = read_table(spark, data_dir, "incidents")
    assert train_district_model(incidents_df, str(tmp_path)).held_out_accuracy > 0.85
    ground_truth = {
        row[0]: row[2]
        for row in table_to_rows(
            run_sql(data_dir, expected_sql()["district_boundary_check"])
        )
    }
    predictions_df = DistrictModel.load(spark, str(tmp_path)).predict(
        incidents_df.where("district IS NULL")
    )
    matches = [
        district == ground_truth[key]
        for key, district in table_to_rows(
            predictions_df.select("id", "predicted_district")
        )
        if ground_truth[key]
    ]
    assert len(matches) >= 100 and np.mean(matches) > 0.85


def test_saved_rate_model_recovers_known_rates_and_handles_unseen_categories(
    spark, tmp_path
):
    training_df = spark.sql(
        """VALUES ('a', true, 900), ('a', false, 100), (NULL, true, 100), (NULL, false, 900),
        ('', true, 500), ('', false, 500) AS cases(kind, outcome, count)"""
    )
    RateModel.fit(training_df, ["kind"], "outcome").save(spark, str(tmp_path))
    categories_df = spark.sql("VALUES ('a'), (NULL), (''), ('new') AS kinds(kind)")
    rates = [
        rate
        for (rate,) in table_to_rows(
            categories_df.select(
                RateModel.load(spark, str(tmp_path)).probability(["kind"])
            )
        )
    ]
    assert rates == pytest.approx([0.9, 0.1, 0.5, 0.5], abs=0.05)


def test_missingness_model_reports_held_out_loss(table, tmp_path):
    rows = [
        {
            "src_order": n,
            "district": str(n // 500),
            "latitude": "1" if n >= 500 else "NA",
            "longitude": "1",
        }
        for n in range(1000)
    ]
    _, loss = train_missingness_model(table("incident_rows", rows), str(tmp_path))
    assert 0 < loss < np.log(2) / 4


def test_detects_bias_in_district_where_cleaning_drops_arrests(table):
    def make_row(index, district, arrest, latitude):
        return {
            "src_order": index,
            "id": index,
            "district": district,
            "arrest": arrest,
            "latitude": latitude,
            "longitude": "1",
        }

    cases = [
        ("fair", "true", "1"),
        ("fair", "false", "1"),
        ("lossy", "true", None),
        ("lossy", "false", "2"),
    ]
    raw_df = table(
        "incident_rows",
        (make_row(index, *values) for index, values in enumerate(cases * 300)),
    )
    rate_shifts = dict(
        table_to_rows(
            compare_arrest_models(raw_df, table("block_points", [])).select(
                "district", "rate_shift"
            )
        )
    )
    assert rate_shifts["lossy"] < -0.2 and abs(rate_shifts["fair"]) < 0.05


def test_forecast_uses_full_theft_history(spark):
    steady_rows = [
        (date(2025, 6, 30) - timedelta(days_ago), "steady", 10)
        for days_ago in range(800)
    ]
    counts_df = spark.createDataFrame(
        [*steady_rows, (date(2024, 1, 1), "old", 3000)],
        "day date, district string, daily_count long",
    )
    forecasts = dict(
        table_to_rows(backtest_last_week(counts_df).groupBy("district").min("forecast"))
    )
    assert forecasts["old"] > 0.1 and forecasts["old"] + forecasts[
        "steady"
    ] == pytest.approx(10)


def test_forecast_outperforms_rolling_average_without_data_leakage(spark):
    random = np.random.default_rng(0)
    first_day = date(2024, 1, 1)
    weekday_factors = [1, 1, 1, 1, 1.5, 1.7, 1]
    outlier_factors = {188: 0, 191: 3}
    rows = [
        (
            first_day + timedelta(day),
            str(base_rate),
            int(
                random.poisson(
                    base_rate
                    * weekday_factors[day % 7]
                    * (1 + day / 400)
                    * outlier_factors.get(day, 1)
                )
            ),
        )
        for day in range(200)
        for base_rate in range(5, 30)
    ]
    counts_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=["day", "district", "daily_count"])
    )
    result = backtest_last_week(counts_df).toArrow().to_pandas()
    assert relative_forecast_error(result) < 0.6

    spiked_count = when(col("day") >= first_day + timedelta(193), 500).otherwise(
        col("daily_count")
    )
    spiked_result = (
        backtest_last_week(counts_df.withColumn("daily_count", spiked_count))
        .toArrow()
        .to_pandas()
    )
    assert sorted(spiked_result.forecast) == pytest.approx(sorted(result.forecast))
