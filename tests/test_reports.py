from datetime import date

from blotter.operators import rolling
from blotter.plans import reports
from tests.helpers import table_to_rows, write_tables


def incidents(*groups):
    rows = [
        {
            "occurrence_date": f"2024-{day}",
            "district": district,
            "primary_type": category,
        }
        for day, district, category, count in groups
        for _ in range(count)
    ]
    return [{"id": incident_id, **row} for incident_id, row in enumerate(rows)]


SPARSE_INCIDENTS = incidents(
    ("02-23", "1", "THEFT", 9),
    ("02-24", "1", "THEFT", 4),
    ("03-01", "1", "THEFT", 2),
    ("03-31", "1", "THEFT", 1),
    ("03-02", "2", "THEFT", 3),
    ("03-31", None, "THEFT", 5),
    ("04-05", "1", "FRAUD", 1),
)


def test_rolling_report_uses_observed_dates_and_is_sorted(spark, tmp_path):
    first_date = date(2024, 3, 2)
    last_date = date(2024, 3, 31)
    assert table_to_rows(
        reports.theft_rolling_report(
            spark, write_tables(tmp_path, incidents=SPARSE_INCIDENTS)
        )
    ) == [
        (last_date, None, 0, 0.0),
        (first_date, None, 0, 0.0),
        (last_date, "1", 1, 1.75),
        (first_date, "1", 0, 2.0),
        (last_date, "2", 0, 0.75),
        (first_date, "2", 3, 1.0),
    ]


def test_district_rank_uses_report_window_and_breaks_ties_lexicographically(table):
    df = table(
        "incidents",
        SPARSE_INCIDENTS
        + incidents(("03-31", "10", "THEFT", 3), ("02-25", "0", "THEFT", 8)),
    )
    series_df = reports.busiest_district_series(reports.district_counts(df, "THEFT"))
    ranks = set(
        table_to_rows(series_df.select("district_rank", "district", "district_total"))
    )
    assert ranks == {(1, "10", 3), (2, "2", 3), (3, "1", 1), (4, "0", 0)}


def test_rolling_average_uses_custom_window_and_rounds_half_up(table):
    df = table(
        "incidents",
        incidents(
            ("01-01", "1", "X", 1),
            *((f"01-0{day}", "2", "X", day) for day in range(1, 9)),
        ),
    )
    window = rolling.ReportWindow(report_days=1, frame_days=8)
    report_df = reports.build_district_report(reports.district_counts(df, "X"), window)
    assert sorted(table_to_rows(report_df.drop("crime_date"))) == [
        ("1", 0, 0.13),
        ("2", 8, 4.5),
    ]
