"""Property checks for queries with no exact expected result: estimates, samples and trained models.

``PROPERTY_CHECKS`` maps each query name to a function that validates its result (a pandas DataFrame)
against a directory of input tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from blotter.queries import sql_statements
from tests.helpers import assert_same_rows, run_sql

PROPERTY_CHECKS: dict[str, Callable[[pd.DataFrame, str], None]] = {}
COORDINATE_COLUMNS = ["latitude", "longitude"]


def law(function: Callable) -> Callable:
    PROPERTY_CHECKS[function.__name__] = function
    return function


def _read_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _read_geolocated_incidents(data_dir: str) -> pd.DataFrame:
    incidents = _read_table(data_dir, "incidents").astype(
        dict.fromkeys(COORDINATE_COLUMNS, float)
    )
    return incidents[
        incidents.latitude.between(-90, 90) & incidents.longitude.between(-180, 180)
    ]


def _assert_near_rank(
    values: np.ndarray, estimate: float, quantile: float, tolerance: float
) -> None:
    assert estimate in values
    assert (values < estimate).mean() <= quantile + tolerance and (
        values <= estimate
    ).mean() >= quantile - tolerance


def _log_loss(outcome: pd.Series, probability) -> float:
    return -np.log(np.where(outcome, probability, 1 - probability)).mean()


def relative_forecast_error(result: pd.DataFrame) -> float:
    """Return the ratio of the forecast's sum of squared errors to the baseline's."""
    forecast_sse, baseline_sse = (
        ((result[name] - result.actual_count) ** 2).sum()
        for name in ("forecast", "baseline")
    )
    return forecast_sse / baseline_sse


@law
def approx_distinct_profile(result: pd.DataFrame, data_dir: str) -> None:
    raw = _read_table(data_dir, "incident_rows")
    assert sorted(result.column_name) == ["block", "case_number", "date", "id"]
    for column, n_values, estimate in result.itertuples(index=False):
        assert n_values == raw[column].count()
        assert abs(estimate - raw[column].nunique()) <= 0.04 * raw[column].nunique()


@law
def approx_coordinate_bounds(result: pd.DataFrame, data_dir: str) -> None:
    districts = _read_geolocated_incidents(data_dir).groupby("district")
    assert len(result) == 2 * districts.ngroups
    for district, axis, n_incidents, *estimates in result.itertuples(index=False):
        values = districts.get_group(district)[axis].to_numpy()
        assert n_incidents == len(values)
        for estimate, quantile in zip(estimates, (0.01, 0.5, 0.99), strict=True):
            _assert_near_rank(values, float(estimate), quantile, 0.002)


@law
def stratified_incident_sample(result: pd.DataFrame, data_dir: str) -> None:
    incidents = _read_table(data_dir, "incidents").drop(columns="location")
    assert result.id.is_unique and len(result.merge(incidents)) == len(result)
    stratum_sizes = (
        incidents.id.isin(result.id)
        .groupby(incidents.district, dropna=False)
        .agg(["sum", "size"])
    )
    assert ((stratum_sizes["sum"] - stratum_sizes["size"] / 10).abs() < 1).all()
    for column in ("id", "occurrence_date"):
        for threshold in incidents[column].quantile(np.linspace(0, 1, 50)):
            sample_cdf, population_cdf = (
                (df[column] <= threshold).mean() for df in (result, incidents)
            )
            assert abs(sample_cdf - population_cdf) <= 3 / len(result) ** 0.5


@law
def incident_hex_ids(result: pd.DataFrame, data_dir: str) -> None:
    incidents = _read_geolocated_incidents(data_dir)
    assert sorted(result.id) == sorted(incidents.id)
    latitudes = incidents.merge(result).groupby("hex_id").latitude
    assert (latitudes.max() - latitudes.min()).max() * 111 < 0.5


@law
def hex_area_counts(result: pd.DataFrame, data_dir: str) -> None:
    incidents = _read_geolocated_incidents(data_dir)
    assert (
        result.hex_id.is_unique
        and result.hex_id.str.fullmatch("89[0-9a-f]{9}ffff").all()
    )
    assert result.n_incidents.sum() == len(incidents)
    assert result.n_thefts.sum() == (incidents.primary_type == "THEFT").sum()


@law
def coordinate_repair_run(result: pd.DataFrame, data_dir: str) -> None:
    expected = run_sql(data_dir, sql_statements()["repaired_points"])
    assert_same_rows(result.drop(columns="hex_id").itertuples(index=False), expected)
    assert result.hex_id.isna().equals(result.latitude.isna())
    latitudes = result.astype({"latitude": float}).groupby("hex_id").latitude
    assert ((latitudes.max() - latitudes.min()) * 111 < 0.5).all()


@law
def learn_incident_zones(result: pd.DataFrame, data_dir: str) -> None:
    incidents = _read_geolocated_incidents(data_dir).query(
        "41.6 <= latitude <= 42.0 and -57.9 <= longitude <= -57.5"
    )
    clustered = incidents.merge(result, validate="1:1")
    assert len(clustered) == len(incidents) == len(result)
    assert sorted(set(clustered.zone_no)) == list(
        range(min(22, len(clustered.drop_duplicates(COORDINATE_COLUMNS))))
    )
    points = clustered[COORDINATE_COLUMNS] * [111, 83]
    centroids = clustered[["centre_latitude", "centre_longitude"]].to_numpy() * [
        111,
        83,
    ]
    distances = np.linalg.norm(points - centroids, axis=1)
    for centroid in np.unique(centroids, axis=0):
        assert (distances <= np.linalg.norm(points - centroid, axis=1) + 0.001).all()
    assert (
        np.linalg.norm(
            points.groupby(clustered.zone_no).transform("mean") - centroids, axis=1
        ).max()
        <= 0.1
    )
    if len(clustered) >= 1000:
        grid_cells = [
            (clustered.latitude - 41.6) // 0.08,
            (clustered.longitude + 57.9) // 0.08,
        ]
        assert (distances**2).sum() <= (
            (points - points.groupby(grid_cells).transform("mean")) ** 2
        ).to_numpy().sum()


@law
def predict_missing_district(result: pd.DataFrame, data_dir: str) -> None:
    incidents = _read_geolocated_incidents(data_dir)
    predicted = incidents.merge(result, validate="1:1")
    assert len(predicted) == len(incidents) == len(
        result
    ) and predicted.district.equals(predicted.recorded_district)
    assert set(predicted.predicted_district) <= (
        set(incidents.district.dropna()) or {None}
    )
    assert predicted.groupby(COORDINATE_COLUMNS).predicted_district.nunique().max() <= 1


@law
def cleaning_model_bias(result: pd.DataFrame, data_dir: str) -> None:
    raw = _read_table(data_dir, "incident_rows")
    assert result.district.is_unique and result.drop(columns="district").notna().all(
        axis=None
    )
    assert np.allclose(result.rate_shift, result.cleaned_rate - result.original_rate)
    if len(raw) >= 10_000:
        overall_metrics = result.drop(columns="district").apply(
            np.average, weights=result.n_test_rows
        )
        base_rate = overall_metrics.arrest_rate
        baseline_log_loss = -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(
            1 - base_rate
        )
        assert (
            max(overall_metrics.original_log_loss, overall_metrics.cleaned_log_loss)
            < baseline_log_loss
        )


@law
def theft_forecast(result: pd.DataFrame, data_dir: str) -> None:
    thefts = (
        _read_table(data_dir, "incidents")
        .query("primary_type == 'THEFT'")
        .dropna(subset=["occurrence_date", "district"])
    )
    days = thefts.occurrence_date.dt.normalize()
    age_days = (days.max() - days).dt.days
    assert (
        len(result) == 7 * thefts.district[age_days >= 7].nunique()
        and result.crime_date.max() == days.max().date()
    )
    daily_counts = thefts.groupby([days.dt.date, "district"]).size()
    previous_week_counts = thefts.district[age_days.between(7, 13)].value_counts()
    for day, district, actual_count, baseline, forecast in result.itertuples(
        index=False
    ):
        assert actual_count == daily_counts.get((day, district), 0)
        assert (
            baseline == previous_week_counts.get(district, 0) / 7
            and 0 <= forecast < np.inf
        )
    if result.actual_count.sum() >= 300:
        assert relative_forecast_error(result) < 1
