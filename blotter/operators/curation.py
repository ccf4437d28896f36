"""Cast, validate and deduplicate raw incidents. Raw columns are strings, except the id and possibly the date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from blotter.functions.geo import make_point, round_coordinate, valid_coordinates
from blotter.functions.values import (
    is_missing,
    normalize_code,
    null_if_missing,
    to_number,
    to_time,
)
from blotter.operators.columns import quoted, with_columns_once
from blotter.operators.membership import with_approx_membership
from blotter.sources.tables import INCIDENT_VALUE_COLUMNS
from blotter.workspace import materialize

RAW_VALUE_COLUMNS = (
    "case_number",
    "date",
    "primary_type",
    "district",
    "latitude",
    "longitude",
)
EXTRACT_ORDER = ("src_order",)

# Maximum length, in characters, of each string column in the typed table.
TEXT_WIDTHS = {"case_number": 20, "primary_type": 100, "district": 10}


def too_long() -> Column:
    """Return whether any string column exceeds its maximum length. The result is never null."""
    return expr(
        " OR ".join(
            f"(length({name}) > {width}) IS TRUE" for name, width in TEXT_WIDTHS.items()
        )
    )


def cast_and_validate_incidents(raw_df: DataFrame) -> DataFrame:
    """Cast every raw row and record its first failed validation rule, if any, in ``reason``.

    ``record_fault`` is the same but excludes the coordinate rules. Other columns pass through.
    """
    date = col("date").cast("string")
    parsed_df = raw_df.withColumns(
        {
            "case_number": null_if_missing(col("case_number")),
            "occurrence_date": to_time(date),
            "primary_type": null_if_missing(col("primary_type")),
            "district": normalize_code(col("district")),
            "_lat": to_number(col("latitude")),
            "_lon": to_number(col("longitude")),
        }
    )
    coordinate_error = (
        when(valid_coordinates("_lat", "_lon"), None)
        .when(
            is_missing(col("latitude")) | is_missing(col("longitude")),
            "missing_coordinate",
        )
        .when(isnull("_lat") | isnull("_lon"), "bad_coordinate")
        .otherwise("out_of_range")
    )
    record_error = (
        when(isnull("id"), "missing_id")
        .when(isnull("occurrence_date") & ~is_missing(date), "bad_date")
        .when(too_long(), "too_long")
    )
    return (
        with_columns_once(
            parsed_df, _coordinate_fault=coordinate_error, record_fault=record_error
        )
        .withColumns(
            {
                "reason": coalesce("_coordinate_fault", "record_fault"),
                "latitude": round_coordinate(col("_lat")),
                "longitude": round_coordinate(col("_lon")),
            }
        )
        .drop("date", "_lat", "_lon", "_coordinate_fault")
    )


def get_first_valid_records(
    df: DataFrame, order: Sequence[str] = EXTRACT_ORDER, rules: str = "reason"
) -> DataFrame:
    """Return the first valid row per id with its ``valid_rows`` count. Invalid rows never displace valid ones.

    ``rules`` names the column from ``cast_and_validate_incidents`` that flags invalid rows.
    """
    values = struct(
        *(name for name in df.columns if name not in ("id", rules, "record_fault"))
    )
    first_record = min_by(values, struct(*order)).alias("first")
    deduped_df = (
        df.filter(isnull(rules))
        .groupBy("id")
        .agg(first_record, count("*").alias("valid_rows"))
    )
    return deduped_df.select("id", "first.*", "valid_rows")


def curate(raw_df: DataFrame, order: Sequence[str] = EXTRACT_ORDER) -> DataFrame:
    """Build the typed incident table with location points. ``order`` and ``valid_rows`` provide row lineage."""
    location = make_point(col("latitude"), col("longitude")).alias("location")
    df = cast_and_validate_incidents(raw_df.select("id", *RAW_VALUE_COLUMNS, *order))
    return get_first_valid_records(df, order).select(
        "id", *INCIDENT_VALUE_COLUMNS, location, *order, "valid_rows"
    )


def with_rejection_reason(raw_df: DataFrame, rules: str = "reason") -> DataFrame:
    """Add a ``reason`` column with the first of the ``rules`` that each row fails. Raw values are unchanged."""
    typed_df = cast_and_validate_incidents(
        raw_df.select("id", *RAW_VALUE_COLUMNS, struct("*").alias("_raw"))
    )
    return typed_df.select("_raw.*", col(rules).alias("reason"))


def rejects(
    df: DataFrame,
    valid: DataFrame,
    order: Sequence[str] = EXTRACT_ORDER,
    rules: str = "reason",
) -> DataFrame:
    """Return the raw rows dropped by ``get_first_valid_records``, each with a rejection ``reason``.

    Invalid rows are identified by row-level validation. Valid rows only reach the join that identifies
    the retained row if their id may be duplicated, which avoids shuffling the entire raw table.
    """
    dup_ids = valid.filter("valid_rows > 1").select("id", struct(*order).alias("_kept"))
    dup_ids = materialize(dup_ids, "repeated_ids")
    flagged_df = with_approx_membership(
        with_rejection_reason(df, rules), dup_ids, "id", dup_ids.count(), "_may_repeat"
    )
    return (
        flagged_df.filter("reason IS NOT NULL OR _may_repeat")
        .join(dup_ids, "id", "left")
        .filter(isnotnull("reason") | (struct(*order) != col("_kept")))
        .select(
            *map(quoted, df.columns),
            coalesce("reason", lit("duplicate")).alias("reason"),
        )
    )


def needs_point_backfill() -> Column:
    return isnull("location") & valid_coordinates()


def backfill_points(incidents: DataFrame) -> DataFrame:
    """Backfill null ``location`` values from valid coordinates. Existing points are unchanged."""
    point = make_point(col("latitude"), col("longitude"))
    return incidents.withColumn(
        "location", when(needs_point_backfill(), point).otherwise(col("location"))
    )
