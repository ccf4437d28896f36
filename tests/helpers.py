"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.sources.tables import SCHEMAS

# Retry failed tasks, as a cluster would.
TASK_ATTEMPTS = 2


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_table_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial records. Timestamps may be ISO strings; decimals may be strings or numbers."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))

    def coerce(field: pa.Field, value):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(f"{float(value):.6f}")
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_timestamp(field.type)
            else value
        )

    return pa.Table.from_pylist(
        [{f.name: coerce(f, record.get(f.name)) for f in schema} for record in records],
        schema,
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    for name, records in tables.items():
        pq.write_table(make_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""

    def sort_rows(rows) -> list[tuple]:
        rows = (
            table_to_rows(rows)
            if isinstance(rows, DataFrame | pa.Table)
            else map(tuple, rows)
        )
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row!r} != {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB result of ``sql``, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    return len(actual)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles that include ``column``. AQE must be disabled."""

    def count_records(node) -> int:
        children = node.children()
        child_records = sum(
            count_records(children.apply(i)) for i in range(children.size())
        )
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().catalogString()
        )
        return child_records + (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail on its first attempt after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], values: Iterable
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    column = values if isinstance(values, pa.Array) else pa.array(list(values))
    df = spark.createDataFrame(pa.table({"value": column}))
    return df.select(function(df.value)).toArrow().column(0).to_pylist()


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)
