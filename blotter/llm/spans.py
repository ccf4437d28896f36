"""Column expressions for arrays of half-open ``(start, end)`` spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from blotter.llm.frames import let
from blotter.workspace import unique_name

REMOVED_SPANS_COL = "removed_spans"


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def summarize_runs(
    items: Column,
    is_same_run: Callable[[Column, Column], Column],
    summarize: Callable[[Column, Column], Column],
) -> Column:
    """Return ``summarize(first, last)`` for each maximal run in which ``is_same_run(item, next_item)`` is true."""

    def summarize_array(items: Column) -> Column:
        first_items = F.filter(
            items,
            lambda item, i: ~is_same_run(get(items, i - 1), item).eqNullSafe(True),
        )
        last_items = F.filter(
            items,
            lambda item, i: ~is_same_run(item, get(items, i + 1)).eqNullSafe(True),
        )
        return zip_with(first_items, last_items, summarize)

    return let(items, summarize_array)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in sorted order."""
    # Sorting starts and ends independently preserves coverage and eliminates nested spans.
    sorted_spans = zip_with(sort_array(spans["start"]), sort_array(spans["end"]), span)
    return summarize_runs(
        sorted_spans,
        lambda a, b: b["start"] <= a["end"],
        lambda a, b: span(a["start"], b["end"]),
    )


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the complement of ``merge_spans`` output within ``[0, length)``. Some gaps may be empty."""
    return zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], length), span
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, item: total + item["end"] - item["start"],
    )


def with_removed_spans(docs: DataFrame, spans_df: DataFrame, id_col: str) -> DataFrame:
    """Merge the ``(doc, start, end)`` spans of each document and add them as ``REMOVED_SPANS_COL``."""
    join_key = unique_name("doc")
    spans_by_doc = spans_df.groupBy(col("doc").alias(join_key)).agg(
        collect_list(struct("start", "end")).alias(REMOVED_SPANS_COL)
    )
    spans = merge_spans(coalesce(REMOVED_SPANS_COL, array()))
    return (
        docs.drop(REMOVED_SPANS_COL)
        .join(spans_by_doc, col(id_col) == col(join_key), "left")
        .drop(join_key)
        .withColumn(REMOVED_SPANS_COL, spans)
    )
