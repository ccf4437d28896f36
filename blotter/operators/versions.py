"""Incident versioning for a change feed with duplicate and out-of-order deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from blotter.functions.geo import make_point, valid_coordinates
from blotter.operators.dedupe import first_per_key
from blotter.operators.skew import SlicedWindow, RunningAggregate
from blotter.sources.tables import INCIDENT_VALUE_COLUMNS

# Columns that define version order. Nulls sort as oldest.
VERSION_COLUMNS = ("updated_on", "delivery_id")


def feed_reject_reason() -> Column:
    """Return the reason a feed row is rejected, or null if it is valid."""
    return (
        when(isnull("id"), "missing_id")
        .when(isnull("latitude") | isnull("longitude"), "missing_coordinate")
        .when(~valid_coordinates(), "out_of_range")
    )


def filter_valid_rows(feed_df: DataFrame) -> DataFrame:
    """Keep rows with no ``feed_reject_reason``, using a predicate that can be pushed down to the scan."""
    return feed_df.filter(isnotnull("id") & valid_coordinates())


def get_latest_versions(feed_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each id, including its version columns."""
    latest_df = first_per_key(
        filter_valid_rows(feed_df),
        ["id"],
        [desc_nulls_last(name) for name in VERSION_COLUMNS],
    )
    return latest_df.select("id", *INCIDENT_VALUE_COLUMNS, *VERSION_COLUMNS)


def find_newer_versions(stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return versions that have a new id or supersede the stored row, which is attached as ``old``.

    Stored rows keep their version columns, so merges are idempotent and order-independent.
    """
    joined_df = _join_stored_rows(latest_df, stored_df, "left")
    return joined_df.filter(
        isnull("old") | (struct(*VERSION_COLUMNS) > _old_values_struct(VERSION_COLUMNS))
    )


def build_upsert_rows(newer_df: DataFrame) -> DataFrame:
    """Build the rows to upsert from the output of ``find_newer_versions``.

    ``location`` is recomputed only if the coordinates change, and ``last_change`` only if a value column does.
    """
    new_point = make_point(col("latitude"), col("longitude"))
    location = when(
        _any_column_changed(["latitude", "longitude"]), new_point
    ).otherwise(col("old.location"))
    change_type = when(isnull("old"), "inserted").when(
        _any_column_changed(INCIDENT_VALUE_COLUMNS), "updated"
    )
    return newer_df.withColumns(
        {"location": location, "last_change": coalesce(change_type, "old.last_change")}
    ).drop("old")


def compute_count_deltas(newer_df: DataFrame) -> DataFrame:
    """Return ``daily_count`` deltas for each ``find_newer_versions`` row: -1 for its old group, +1 for its new one."""

    def build_delta_sql(prefix: str, delta: int) -> str:
        return f"struct(to_date({prefix}occurrence_date) AS day, {prefix}primary_type, {prefix}district, {delta}L AS n)"

    deltas_df = newer_df.selectExpr(
        f"inline(array({build_delta_sql('old.', -1)}, {build_delta_sql('', 1)}))"
    )
    return deltas_df.withColumnRenamed("n", "daily_count").filter("day IS NOT NULL")


def find_changed_columns(stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return one row per id and ``column_name`` whose value differs between the stored and latest versions."""
    changed_columns = array_compact(
        array(
            *(
                when(_any_column_changed([name]), name)
                for name in INCIDENT_VALUE_COLUMNS
            )
        )
    )
    joined_df = _join_stored_rows(
        latest_df, stored_df.select("id", *INCIDENT_VALUE_COLUMNS), "inner"
    )
    return joined_df.select(
        "id", explode(changed_columns).alias("column_name"), "delivery_id"
    )


def _join_stored_rows(
    latest_df: DataFrame, stored_df: DataFrame, how: str
) -> DataFrame:
    return latest_df.join(stored_df.select("id", struct("*").alias("old")), "id", how)


def _old_values_struct(columns: Sequence[str]) -> Column:
    return struct(*(f"old.{name}" for name in columns))


def _any_column_changed(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS DISTINCT FROM old.{name}" for name in columns))


def build_version_history(feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each revision that changed a value, with its version number and validity period."""
    # For rows with the same timestamp, the highest delivery_id wins. It sorts first, so its ``prior``
    # (the max preceding row) is the previous timestamp's winner. The other tied rows get their own
    # timestamp's winner as ``prior`` and are filtered out.
    window = SlicedWindow(["id"], ["updated_on", bitwise_not("delivery_id")])
    revisions_df = feed_df.filter("id IS NOT NULL AND updated_on IS NOT NULL").select(
        "id", *VERSION_COLUMNS, struct(*INCIDENT_VALUE_COLUMNS).alias("content")
    )
    with_prior_df = window.running(
        window.slice(revisions_df),
        prior=RunningAggregate("max", struct(*VERSION_COLUMNS, "content")),
    )
    changes_df = with_prior_df.filter(
        "prior IS NULL OR (prior.updated_on < updated_on AND prior.content != content)"
    )
    history_df = window.running(
        changes_df.drop("prior"),
        n_before=RunningAggregate("sum", lit(1)),
        valid_to=RunningAggregate("min", col("updated_on"), side="after"),
    )
    return history_df.selectExpr(
        "id",
        "int(coalesce(n_before, 0) + 1) AS version_no",
        "updated_on AS valid_from",
        "valid_to",
        "content.*",
    )
