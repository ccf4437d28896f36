from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, md5

from blotter.functions import geo, values
from blotter.operators.columns import column_names, with_columns_once
from tests.helpers import apply_column_function, physical_plan


def test_to_number_accepts_only_decimal_literals(spark):
    cases = {
        " 4.1e1 ": 41.0,
        ".5": 0.5,
        "-5.": -5.0,
        "41,5": None,
        "Infinity": None,
        "NaN": None,
        "1d": None,
        "": None,
    }
    assert apply_column_function(spark, values.to_number, cases) == list(cases.values())


def test_to_integer_accepts_only_64_bit_integers(spark):
    cases = {
        "007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
        "１": None,
    }
    cases[" 12 "] = None
    assert apply_column_function(spark, values.to_integer, cases) == list(
        cases.values()
    )


def test_to_time_accepts_only_valid_timestamps_without_timezone(spark):
    cases = {
        "2024-03-10T02:30:00.000": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59.1234567": datetime(2024, 2, 29, 23, 59, 59, 123456),
        "2023-02-29T00:00:00": None,
        "2024-01-01": None,
        "2024-01-01T00:00:00Z": None,
    }
    assert apply_column_function(spark, values.to_time, cases) == list(cases.values())


def test_to_time_or_fail_raises_on_malformed_input_but_allows_missing_values(spark):
    timestamps = apply_column_function(
        spark, values.to_time_or_fail, ["2024-01-01 00:00:00", "", "NA"]
    )
    assert timestamps == [datetime(2024, 1, 1), None, None]
    with pytest.raises(PySparkException, match="Not a date and time: soon"):
        spark.sql("SELECT 'soon' AS text").select(
            values.to_time_or_fail(col("text"))
        ).collect()


def test_normalize_code_trims_whitespace_and_preserves_leading_zeros(spark):
    cases = {
        " 008\t": "008",
        "\xa08.0": "8.0",
        " nan ": None,
        "NULL": None,
        " NA": "NA",
        "  ": "",
    }
    assert apply_column_function(spark, values.normalize_code, cases) == list(
        cases.values()
    )


def test_snippet_truncates_by_code_point_and_always_appends_ellipsis(spark):
    assert apply_column_function(
        spark, values.snippet, ["😀" * 201, "short", None]
    ) == ["😀" * 200 + "...", "short...", "..."]


def test_round_coordinate_matches_numpy_on_ties(spark):
    ties = [
        float(f"{degrees}.{fraction:06d}5")
        for degrees in (41, -87)
        for fraction in range(0, 10**6, 499)
    ]
    assert apply_column_function(spark, geo.round_coordinate, ties) == [
        Decimal(f"{value:.6f}") for value in np.round(ties, 6)
    ]


def test_grid_index_assigns_boundary_point_to_northern_cell(spark):
    degrees = pa.array(
        map(Decimal, ["0.005", "0.004999", "-0.005", "-0.005001", "41.835"]),
        pa.decimal128(9, 6),
    )
    assert apply_column_function(
        spark, lambda column: geo.grid_index(column, Decimal("0.005")), degrees
    ) == [1, 0, -1, -2, 8367]


def test_column_names_resolves_collisions():
    names = column_names(["id", "ID", "", "path"], reserved=["path"])
    assert names == {"id": "id", "ID": "ID_2", "": "unnamed", "path": "path_2"}


def test_filter_does_not_reevaluate_expensive_column(spark):
    df = with_columns_once(spark.range(5), digest=md5(col("id").cast("string")))
    assert physical_plan(df.filter("digest > 'a' AND digest < 'e'")).count("md5(") == 1
