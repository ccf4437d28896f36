"""Parse records from the logged responses of a paginated JSON API (the ``api_pages`` table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    negative,
    posexplode,
    regexp_replace,
    struct,
    transform,
    transform_values,
    when,
)

from blotter.operators.columns import FieldLayout, unpack, with_columns_once
from blotter.operators.skew import SlicedWindow, RunningAggregate, join_lookup
from blotter.workspace import materialize, unique_name

OK = 200
TOO_MANY_REQUESTS = 429

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the response body"
_OFFSETS_PER_MASK = 64

# From the previous match, skip strings and integers and capture the next number that the parser could reformat.
_NEXT_FLOAT_PATTERN = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d*+)(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def _with_records(responses: DataFrame) -> DataFrame:
    # from_json accepts a single object as an array and ignores trailing content after the array.
    # Wrapping the body in an outer array, followed by a sentinel element, rejects both cases.
    wrapped = concat(
        lit("["),
        when(col("status") == OK, col("body")),
        lit(f',[{{"{_END_SENTINEL}":0}}]]'),
    )
    is_valid_page = f"""size(_pair) = 2 AND get(get(_pair, 1), 0)['{_END_SENTINEL}'] IS NOT NULL
        AND forall(_pair[0], record -> record IS NOT NULL)"""
    return (
        responses.withColumn(
            "_pair",
            from_json(wrapped, "array<array<map<string,string>>>", _STRICT_JSON),
        )
        .withColumn("records", expr(f"if({is_valid_page}, _pair[0], NULL)"))
        .drop("_pair")
    )


def parse_pages(responses: DataFrame) -> DataFrame:
    """Add ``records``, an array of maps that is null unless the status is 200 and the body is one array of objects.

    Non-string values are returned as JSON text, and numbers keep their original formatting.
    """
    # Quote numbers that the parser could reformat, with a unique marker that cannot collide with source data.
    marker = unique_name("number")
    escaped_body = regexp_replace("body", _NEXT_FLOAT_PATTERN, f'$1"{marker}$2"')

    def unescape(record: Column) -> Column:
        return transform_values(
            record, lambda _, value: regexp_replace(value, f'"?{marker}([^"]*)"?', "$1")
        )

    parsed = _with_records(
        responses.withColumns({"_sent": col("body"), "body": escaped_body})
    )
    records = when(col("body") == col("_sent"), col("records")).otherwise(
        transform("records", unescape)
    )
    return (
        with_columns_once(parsed, records=records)
        .withColumn("body", col("_sent"))
        .drop("_sent")
    )


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Replace each response body with its record count ``n``, distinct ``keys`` and rejection ``reason``, if any."""
    keys = array_distinct(
        flatten(transform("records", lambda record: map_keys(record)))
    )
    summary_columns = {
        "n": array_size("records"),
        "keys": keys,
        "reason": page_reject_reason(),
    }
    return _with_records(responses).withColumns(summary_columns).drop("body", "records")


def page_reject_reason() -> Column:
    """Return the rejection reason for a parsed response, or null for a valid page."""
    return (
        when(isnotnull("records"), None)
        .when(isnull("status"), "no_answer")
        .when(col("status") == TOO_MANY_REQUESTS, "throttled")
        .when(col("status") != OK, "http_error")
        .otherwise("bad_body")
    )


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per ``record``, with its ``record_offset`` within the fetch."""
    return pages.select(
        "response_id", "fetch_id", "page_offset", posexplode("records")
    ).selectExpr(
        "response_id", "fetch_id", "page_offset + pos AS record_offset", "col AS record"
    )


def deduplicate_page_records(pages: DataFrame, summaries: DataFrame) -> DataFrame:
    """Explode pages into records and deduplicate by fetch and offset, keeping the lowest ``response_id``.

    Overlaps are computed from the ``summarize_pages`` output alone, so individual records are never shuffled.
    """
    masked_pages = pages.join(
        materialize(_duplicate_offset_masks(summaries), "overlaps"),
        "response_id",
        "left",
    )
    bucket = "shiftright(record_offset, 6)"
    bit_index = f"int(pmod(record_offset, {_OFFSETS_PER_MASK}))"
    return (
        masked_pages.select(
            "fetch_id", "page_offset", "redelivered", posexplode("records")
        )
        .withColumn("record_offset", expr("page_offset + pos"))
        .filter(f"bit_get(redelivered[{bucket}], {bit_index}) IS DISTINCT FROM 1")
        .selectExpr("fetch_id", "record_offset", "col AS record")
    )


def _duplicate_offset_masks(summaries: DataFrame) -> DataFrame:
    """For each response with duplicate offsets, map each 64-offset bucket to a bitmask of its duplicates."""
    buckets = "explode(sequence(shiftright(page_offset, 6), shiftright(page_offset + n - 1, 6))) AS stretch"
    bits_before = f"int(greatest(page_offset - stretch * {_OFFSETS_PER_MASK}, 0))"
    bits_after = (
        f"int(greatest((stretch + 1) * {_OFFSETS_PER_MASK} - page_offset - n, 0))"
    )
    masks = (
        summaries.filter("n > 0")
        .selectExpr("*", buckets)
        .selectExpr(
            "response_id",
            "fetch_id",
            "stretch",
            f"(-1L << {bits_before}) & (-1L >>> {bits_after}) AS mask",
        )
    )
    # Deduplicate masks first, so window partitions stay small no matter how often a page was redelivered.
    preceding = (
        Window.partitionBy("fetch_id", "stretch")
        .orderBy("first_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_masks = (
        masks.groupBy("fetch_id", "stretch", "mask")
        .agg(F.min("response_id").alias("first_id"))
        .withColumn("taken", bit_or("mask").over(preceding))
    )
    return (
        join_lookup(masks, distinct_masks, ["fetch_id", "stretch", "mask"], "inner")
        .withColumn("repeats", expr("if(response_id = first_id, mask & taken, mask)"))
        .filter("repeats != 0")
        .groupBy("response_id")
        .agg(
            map_from_entries(collect_list(struct("stretch", "repeats"))).alias(
                "redelivered"
            )
        )
    )


def with_record_columns(records: DataFrame, layout: FieldLayout) -> DataFrame:
    """Expand ``record`` into the columns defined by ``layout``. Missing and empty values become null."""
    values = transform(lit(list(layout.names)), lambda key: col("record")[key])
    normalized_values = transform(values, lambda value: when(value != "", value))
    all_values = layout.with_others(
        normalized_values, map_keys("record"), map_values("record")
    )
    return unpack(records.withColumn("record", all_values), "record", layout.columns)


def summarize_fetch_progress(responses: DataFrame) -> DataFrame:
    """Return each fetch's response counts by outcome, distinct offset count, resume offset and completion status.

    Pages are treated as offset ranges to avoid exploding records. Accepts raw or already summarized responses.
    """
    summaries = responses if "n" in responses.columns else summarize_pages(responses)
    pages = summaries.select("fetch_id", "response_id", "status", "page_offset", "n")
    # Sort longer pages first within an offset, so an empty page's running max covers all pages at that offset.
    offset_window = SlicedWindow(
        ["fetch_id"], ["page_offset", negative("n"), "response_id"]
    )
    end_offset = expr("if(n > 0, page_offset + n, NULL)")
    return (
        offset_window.running(
            offset_window.slice(pages), reached=RunningAggregate("max", end_offset)
        )
        .withColumns({"end": end_offset, "next_offset": expr("greatest(reached, 0)")})
        .groupBy("fetch_id")
        .agg(
            count("*").alias("n_responses"),
            count_if(col("status") == TOO_MANY_REQUESTS).alias("n_throttled"),
            count("n").alias("n_pages"),
            expr("sum(greatest(end - greatest(page_offset, reached), 0)) AS n_records"),
            expr("min(if(page_offset > next_offset, next_offset, NULL)) AS first_gap"),
            expr("greatest(max(end), 0) AS last_end"),
            expr(
                "min(if(n = 0 AND page_offset >= next_offset, page_offset, NULL)) AS empty_from"
            ),
        )
        .withColumn("resume_offset", coalesce("first_gap", "last_end"))
        .selectExpr(
            "fetch_id",
            "n_responses",
            "n_throttled",
            "n_responses - n_throttled - n_pages AS n_failed",
            "n_records",
            "resume_offset",
            "empty_from <=> resume_offset AS is_complete",
        )
    )


def field_census(responses: DataFrame) -> DataFrame:
    """Profile each top-level key: count the records with each JSON type and those missing the key."""
    # Prefix every string, including keys, with "s" so that a parsed value's first character identifies its JSON type.
    tagged = responses.withColumn(
        "body", regexp_replace("body", r'(?s)"((?:[^"\\]+|\\.)*+"?)', '"s$1')
    )
    type_checks = {
        "n_string": "initial = 's'",
        "n_number": "initial = '-' OR initial BETWEEN '0' AND '9'",
        "n_boolean": "initial IN ('t', 'f')",
        "n_nested": "initial IN ('{', '[')",
        "n_null": "initial IS NULL",
    }
    # Duplicate keys within an object count once. The appended null key provides the total record count.
    field_counts = (
        explode_page_records(parse_pages(tagged))
        .selectExpr(
            "record",
            "explode(array_append(array_distinct(map_keys(record)), NULL)) AS key",
        )
        .selectExpr(
            "substring(key, 2) AS field_name", "left(record[key], 1) AS initial"
        )
        .groupBy("field_name")
        .agg(
            *(
                expr(f"count_if({check}) AS {name}")
                for name, check in type_checks.items()
            ),
            count("*").alias("n"),
        )
    )
    profile = materialize(field_counts, "field_census")
    n_records = profile.select(F.max("n")).scalar()
    return (
        profile.filter(isnotnull("field_name"))
        .withColumn("n_absent", n_records - col("n"))
        .drop("n")
    )
