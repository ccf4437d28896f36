"""Tests for JDBC loads, using the embedded Derby database that ships with Spark."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from blotter.sources import jdbc

ROWS = [
    {"id": 1, "district": " a ", "occurrence_date": "2024-03-10T02:30:00.000001"},
    {"id": 2**40},
]
EXPECTED_ROWS = [(1, " a ", datetime(2024, 3, 10, 2, 30, 0, 1)), (2**40, None, None)]


@pytest.fixture(scope="module")
def connection(spark):
    return replace(jdbc.Connection.from_settings(spark), max_connections=2)


def test_connection_settings_are_read_from_session_config(spark, settings):
    # The URL and password are dummy values.
    settings(
        {
            "spark.blotter.jdbc.url": "jdbc:mysql://db.example.org/city",
            "spark.blotter.jdbc.password": "made-up",
        }
    )
    actual = jdbc.Connection.from_settings(spark)
    assert (
        actual.properties == {"password": "made-up"}
        and actual.quoted("a`b") == "`a``b`"
    )
    assert "made-up" not in repr(actual)
