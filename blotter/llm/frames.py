"""Shared Spark helpers for corpus operators: tokenization, result columns, deduplication and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    col,
    isnotnull,
    isnull,
    make_valid_utf8,
    max_by,
    split,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from blotter.functions.values import text_or_empty
from blotter.llm.arrays import slices_by_size
from blotter.session import ship_package
from blotter.workspace import materialize, unique_name

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return array_remove(split(text_or_empty(text), r"\s"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_text_batches(
    func: Callable[[pa.StringArray], pa.Array],
    text: Column,
    return_type: pa.DataType,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` as an Arrow UDF to about ``slice_bytes`` of whole texts at a time, treating null as empty."""
    ship_package(SparkSession.active())

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices_by_size(batch, slice_bytes))

    return arrow_udf(convert_batches, from_arrow_type(return_type))(
        make_valid_utf8(text_or_empty(text))
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any with the same name. The struct is evaluated once."""
    temp_col = unique_name("record")
    rows = rows.select("*", struct_col.alias(temp_col))
    return (
        rows.drop(*rows.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def deduplicate_by_id(rows: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Deduplicate by ID, keeping the row with the maximum ``content_col`` value. All rows with a null ID are kept.

    The ID column is checked for duplicates first, so full rows are not shuffled when IDs are already unique.
    """
    non_null_id_df = rows.where(isnotnull(id_col))
    if (
        non_null_id_df.groupBy(col(id_col).alias("id"))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return rows
    deduplicated_df = non_null_id_df.groupBy(col(id_col).alias("id")).agg(
        max_by(struct("*"), struct(content_col)).alias("chosen")
    )
    return deduplicated_df.select("chosen.*").union(rows.where(isnull(id_col)))


def save_step(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and let Spark clean up its upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def compute_group_count(total: int | None, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed for ``total`` items, with a minimum of one."""
    return max(1, -(-(total or 0) // group_size))
