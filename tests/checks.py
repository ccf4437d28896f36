"""Each query has one independent check: reference SQL, a brute-force result or property checks."""

from pyspark.sql import DataFrame

from blotter.queries import expected_sql
from tests.laws import PROPERTY_CHECKS

EXPECTED_SQL = expected_sql()
CHECKED_QUERIES = [*EXPECTED_SQL, *PROPERTY_CHECKS]
