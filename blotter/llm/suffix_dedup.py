"""Exact substring deduplication (Lee et al., 2022) with sharded suffix arrays, removing all occurrences.

A corpus-wide suffix array does not fit in one task, so the corpus is sharded to co-locate equal byte windows.
A window's anchor is its minimizer, the minimum hash of its shorter substrings, so equal windows have equal
anchors. Windows whose anchor occurs only once are pruned. The rest are shuffled, as contiguous passages, to
a shard derived from one of their anchor's locations. Within a shard, a window is a repeat if an adjacent
suffix array entry starts with the same bytes.

Two measures prevent frequent text from skewing the shards. Exact copies are indexed only once, and windows
with a hot anchor are repartitioned by progressively longer anchors, up to the whole window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from blotter.functions.values import text_or_empty
from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    find_true_ranges,
)
from blotter.llm.frames import compute_group_count, let, deduplicate_by_id, save_step
from blotter.llm.spans import (
    REMOVED_SPANS_COL,
    find_gaps,
    summarize_runs,
    with_removed_spans,
)
from blotter.llm.suffix_array import build_suffix_array
from blotter.operators.dedupe import first_per_key
from blotter.operators.skew import join_lookup
from blotter.session import ship_package

MIN_BYTES = 200
ARRAY_BYTES = 1 << 20
_ANCHORS_PER_ARRAY = 4
_SPACINGS_PER_SHARD = 8
_STRINGS_PER_BATCH = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15

# A piece is a document or a repartitioned part of one. It is split into segments: runs of windows sharing an anchor.
# ``first`` and ``end`` are offsets within the piece, and ``uses`` counts the anchor's occurrences in the segment.
_SKETCH_SCHEMA = """doc long, start int, length int, digest binary,
    anchor array<long>, first array<int>, end array<int>, uses array<int>"""


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    array_bytes: int = ARRAY_BYTES,
) -> DataFrame:
    """Add ``removed_spans`` (UTF-8 byte offsets of repeated substrings) and ``kept_bytes`` (the remaining content).

    A byte is removed if it lies in a window of ``min_bytes`` that also occurs elsewhere, in the same document
    or another. All occurrences are removed, so no tie-breaking is needed. A span may split a multi-byte character.
    ``array_bytes`` is the target input size of each suffix array and does not affect the result.

    Null text is treated as empty, and texts are not truncated. Ids must be integers. Rows are deduplicated by
    id, keeping the greatest text. Rows with null ids are excluded from matching and keep their full text.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    if min_bytes < 2:
        raise ValueError(f"A repeat must have at least 2 bytes, not {min_bytes}")
    ship_package(docs.sparkSession)
    docs = deduplicate_by_id(docs, id_col, text_col)
    content = text_or_empty(col(text_col)).cast("binary")
    pieces = docs.select(col(id_col).cast("long"), lit(0), content).toDF(
        "doc", "start", "content"
    )
    pieces = pieces.filter(isnotnull("doc") & (F.length("content") >= min_bytes))
    spans_df = _find_repeated_spans(pieces, min_bytes, array_bytes)
    return with_removed_spans(docs, spans_df, id_col).withColumn(
        "kept_bytes", let(content, _remove_spans)
    )


def _find_repeated_spans(
    pieces: DataFrame, min_bytes: int, array_bytes: int
) -> DataFrame:
    """Return repeated spans as ``(doc, start, end)`` rows, which may overlap."""
    span_dfs = []
    for spacing, max_anchor_bytes in _plan_levels(
        min_bytes, array_bytes // _ANCHORS_PER_ARRAY
    ):
        sketches = save_step(_build_sketches(pieces, min_bytes, spacing), "sketches")
        distinct_sketches = first_per_key(sketches, ["digest"], ["doc", "start"])
        segments = _find_shared_segments(
            distinct_sketches, min_bytes, spacing, max_anchor_bytes
        )
        passages = save_step(_extract_passages(pieces, segments, min_bytes), "passages")
        bytes_by_skew = dict(
            passages.groupBy(isnull("shard").alias("crowded")).sum("length").collect()
        )

        n_arrays = compute_group_count(bytes_by_skew.get(False), array_bytes)
        repeats = _search_shards(
            passages.filter("shard IS NOT NULL"), min_bytes, n_arrays
        )
        span_dfs += [_find_duplicate_pieces(sketches), save_step(repeats, "repeats")]
        if not bytes_by_skew.get(True):
            break
        pieces = passages.filter("shard IS NULL").select("doc", "start", "content")
    return reduce(DataFrame.union, span_dfs)


def _plan_levels(min_bytes: int, max_anchor_bytes: int) -> list[tuple[int, float]]:
    """Return each level's spacing (candidate substrings per window) and limit on the bytes sharing an anchor.

    At the last level each piece is a single window, and equal pieces are deduplicated.
    """
    max_spacing = min_bytes * 3 // 4
    spacings = sorted({max_spacing, math.isqrt(max_spacing), 1}, reverse=True)
    return [*((spacing, max_anchor_bytes) for spacing in spacings), (1, math.inf)]


def _build_sketches(pieces: DataFrame, min_bytes: int, spacing: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = [
                _compute_segments(content.as_py(), min_bytes, spacing)
                for content in batch["content"]
            ]
            batch = batch.drop_columns("content")
            for name, column in zip(("anchor", "first", "end", "uses"), zip(*segments)):
                batch = batch.append_column(name, to_list_array(column))
            yield batch

    hashed_pieces = pieces.selectExpr(
        "doc",
        "start",
        "length(content) AS length",
        "unhex(sha2(content, 256)) AS digest",
        "content",
    )
    return hashed_pieces.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _compute_segments(
    content: bytes, min_bytes: int, spacing: int
) -> tuple[np.ndarray, ...]:
    """Return the ``anchor``, ``first``, ``end`` and ``uses`` arrays for a piece's segments."""
    text, parts = np.frombuffer(content, np.uint8), []
    for offset in range(0, len(text) - min_bytes + 1, _STRINGS_PER_BATCH):
        hashes = _rolling_hashes(
            text[offset : offset + _STRINGS_PER_BATCH + min_bytes - 1],
            min_bytes - spacing + 1,
        )
        anchors, width = hashes, 1
        while step := min(width, spacing - width):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            width = width + step
        starts, lengths = find_runs(anchors)
        is_new_occurrence = hashes[spacing - 1 :] == anchors
        is_new_occurrence[starts] = True
        occurrence_counts = np.add.reduceat(is_new_occurrence, starts, dtype=np.int32)
        parts.append(
            (
                anchors[starts],
                starts + offset,
                starts + lengths + offset,
                occurrence_counts,
            )
        )
    segments = np.hstack(parts)
    return segments[0], *segments[1:].astype(np.int32)


def _rolling_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each ``width``-byte window. Collisions affect performance, not correctness."""
    powers, inverses = _compute_hash_powers(len(text).bit_length())
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(text * powers[: len(text)], out=prefix_sums[1:])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return (window_sums * inverses[: len(window_sums)]).view(np.int64)


@cache
def _compute_hash_powers(length_bits: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.full(1 << length_bits, _HASH_BASE, np.uint64).cumprod() * np.uint64(
        _HASH_BASE
    )
    return (
        powers,
        np.full(1 << length_bits, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod(),
    )


def _find_duplicate_pieces(sketches: DataFrame) -> DataFrame:
    """Return a full-length span for each piece that has an exact duplicate."""
    duplicates = sketches.groupBy("digest").count().filter("count > 1")
    return join_lookup(sketches, duplicates, "digest", "left_semi").selectExpr(
        "doc", "start", "start + length AS end"
    )


def _find_shared_segments(
    sketches: DataFrame, min_bytes: int, spacing: int, max_anchor_bytes: float
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their ``shard`` (null for hot anchors).

    Each anchor is sharded by its minimum location key, so adjacent segments are usually co-located.
    """
    segments = sketches.selectExpr(
        "doc", "start", "inline(arrays_zip(anchor, first, end, uses))"
    )
    location_key = expr(
        f"shiftleft(xxhash64(doc, start), 20) | (first div {spacing * _SPACINGS_PER_SHARD})"
    )
    n_bytes = F.sum(col("end") - col("first") + (min_bytes - 1))
    anchor_shards = (
        segments.groupBy("anchor")
        .agg(
            F.sum("uses").alias("all_uses"),
            when(n_bytes <= max_anchor_bytes, F.min(location_key)).alias("shard"),
        )
        .filter("all_uses > 1")
    )
    # Periodic text produces arbitrarily long segments. Split them at the normal size and never merge them back,
    # to keep pieces small and chains of Lyndon groups short.
    segment_sql = (
        f"(at AS first, least(at + {spacing}, end) AS end, shard, at > first AS is_cut)"
    )
    return join_lookup(segments, anchor_shards, "anchor", "inner").selectExpr(
        "doc",
        "start",
        f"explode(transform(sequence(first, end - 1, {spacing}), at -> {segment_sql})) AS segment",
    )


def _extract_passages(
    pieces: DataFrame, segments: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the text of each segment, merging adjacent segments assigned to the same shard."""

    def can_merge(a: Column, b: Column) -> Column:
        return (a["end"] == b["first"]) & (a["shard"] == b["shard"]) & ~b["is_cut"]

    def slice_passages(content: Column) -> Column:
        def build_passage(first: Column, last: Column) -> Column:
            length = last["end"] - first["first"] + (min_bytes - 1)
            return struct(
                (col("start") + first["first"]).alias("start"),
                length.alias("length"),
                first["shard"].alias("shard"),
                substring(content, first["first"] + 1, length).alias("content"),
            )

        return summarize_runs(sort_array("segments"), can_merge, build_passage)

    piece_segments = segments.groupBy("doc", "start").agg(
        collect_list("segment").alias("segments")
    )
    return pieces.join(piece_segments, ["doc", "start"]).select(
        "doc", inline(let(col("content"), slice_passages))
    )


def _search_shards(passages: DataFrame, min_bytes: int, n_arrays: int) -> DataFrame:
    groups = passages.groupBy(pmod(xxhash64("shard"), lit(n_arrays)))
    return groups.applyInArrow(
        lambda table: _find_repeats_in_passages(table, min_bytes),
        "doc long, start int, end int",
    )


def _find_repeats_in_passages(passages: pa.Table, min_bytes: int) -> pa.Table:
    """Find repeated spans using a suffix array of the concatenated passages."""
    # Terminate passages with NUL, the smallest byte, so periodic text forms one Lyndon group, not one per period.
    text = np.frombuffer(b"\0".join([*passages["content"].to_pylist(), b""]), np.uint8)
    lengths = passages["length"].to_numpy() + 1
    offsets = lengths_to_offsets(lengths)
    has_full_window = np.repeat(offsets[1:], lengths) - np.arange(len(text)) > min_bytes
    suffix_array = build_suffix_array(text)
    suffix_array = suffix_array[has_full_window[suffix_array]]

    windows = sliding_window_view(text, min_bytes)
    is_repeated = np.zeros(len(text), bool)
    for batch_start in range(0, len(suffix_array) - 1, _STRINGS_PER_BATCH):
        starts = suffix_array[batch_start : batch_start + _STRINGS_PER_BATCH + 1]
        batch = windows[starts]
        matches_next = (batch[1:] == batch[:-1]).all(axis=1)
        is_repeated[starts[1:][matches_next]] = is_repeated[
            starts[:-1][matches_next]
        ] = True

    run_starts, run_ends = find_true_ranges(is_repeated)
    passage_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    shifts = passages["start"].to_numpy()[passage_indices] - offsets[passage_indices]
    spans = np.stack([run_starts + shifts, run_ends + shifts + min_bytes - 1]).astype(
        np.int32
    )
    return pa.table(
        {
            "doc": passages["doc"].take(passage_indices),
            "start": spans[0],
            "end": spans[1],
        }
    )


def _remove_spans(content: Column) -> Column:
    def extract_gap(gap: Column) -> Column:
        return substring(content, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    # Only strings can be concatenated in linear time. The casts preserve all bytes, even partial UTF-8 characters.
    return concat_ws(
        "", transform(find_gaps(col(REMOVED_SPANS_COL), F.length(content)), extract_gap)
    ).cast("binary")
