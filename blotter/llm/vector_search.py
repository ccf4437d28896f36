"""Exact top-k search by inner product, with distributed histogram selection.

Query blocks are cross-joined with candidate blocks, and every pair is scored. Instead of storing or sorting
the scores, each pass builds a histogram per query. The merged histogram identifies the bin containing the
k-th highest score, and later passes subdivide that bin until it covers a single value. The final pass keeps
the scores that meet this threshold. Vectors are quantized to integers, so scores are identical across passes.

Each block is shuffled once per block on the other side of the join. To reduce shuffle volume, blocks are as
large as task memory and parallelism allow, and store their vectors in the narrowest integer type that fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from blotter.llm.frames import compute_group_count, deduplicate_by_id, save_step
from blotter.operators.ranking import top_k
from blotter.session import ship_package

_MIN_BLOCK_ROWS = 1 << 11
_MAX_BLOCK_ROWS = 1 << 16
_MAX_BLOCK_COMPONENTS = 1 << 22
_MAX_TASKS = 1 << 16
_TASKS_PER_CORE = 2
_SCORES_PER_BATCH = 1 << 21
_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_MAX_SQUARED_NORM = 2.0**61
_NO_SCORE = -(2**62)
# Numeric dtypes, fastest first, mapped to the bound below which they represent every integer exactly.
_EXACT_INTEGER_LIMITS = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**63}


class _PreparedVectors(NamedTuple):
    """Valid ``(id, vector)`` query or candidate rows, with their maximum dimension and norm."""

    rows: DataFrame
    n_rows: int
    width: int
    norm: float


class _CandidateScores(NamedTuple):
    """Scores that may be in the top k, sorted by query row index and then by candidate id."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


ScoreSummarizer = Callable[[pa.RecordBatch, _CandidateScores], pa.RecordBatch]


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int | None = None,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``id_col`` and ``score``.

    Each component x is quantized to floor(scale * x). Ties are broken by the smaller id, and self-matches
    (same id) are excluded. Vectors may be empty or differ in length; missing components are treated as zero.
    ``block_size`` (rows per block) is derived from the input by default and does not affect the result.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if the vector is
    large enough that its scores could overflow 64 bits. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ship_package(queries.sparkSession)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    queries, candidates = (
        _prepare_vectors(df, scale, id_col, vector_col) for df in (queries, candidates)
    )
    block_size = block_size or _choose_block_size(
        queries.n_rows * candidates.n_rows,
        max(queries.width, candidates.width),
        n_cores,
    )
    score_bound = math.ceil(queries.norm * candidates.norm * 1.001) + 1
    number_type = next(
        dtype for dtype, limit in _EXACT_INTEGER_LIMITS.items() if score_bound < limit
    )

    def run_scoring_pass(
        ranges: DataFrame, summarize: ScoreSummarizer, schema: str
    ) -> DataFrame:
        pairs = _build_block_pairs(
            queries._replace(rows=ranges), candidates, block_size
        )
        return pairs.mapInArrow(
            partial(_score_blocks, k=k, summarize=summarize, number_type=number_type),
            schema,
        )

    # Invariant: a query's k-th score is the ``needed``-th highest in the range starting at ``low``.
    ranges = queries.rows.withColumns(
        {"low": lit(-score_bound).cast("long"), "needed": lit(k).cast("long")}
    )
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        histograms = run_scoring_pass(
            ranges, partial(_build_histograms, shift=shift), "id long, low long, n long"
        )
        ranges = save_step(_narrow_score_ranges(ranges, histograms), "score_ranges")

    matches = run_scoring_pass(
        ranges, _select_top_k, "query_id long, match_id long, score long"
    )
    ranked = top_k(matches, [desc("score"), "match_id"], k, "rank", within=["query_id"])
    return ranked.select("query_id", "rank", col("match_id").alias(id_col), "score")


def _prepare_vectors(
    rows: DataFrame, scale: float, id_col: str, vector_col: str
) -> _PreparedVectors:
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    # Null, infinite and NaN components propagate to the sum and fail the filter (Spark orders NaN last).
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = (
        deduplicate_by_id(
            rows.select(col(id_col).cast("long"), scaled).toDF("id", "vector"),
            "id",
            "vector",
        )
        .withColumn("squared_norm", squared_norm)
        .filter(isnotnull("id") & (col("squared_norm") < _MAX_SQUARED_NORM))
        .withColumn("vector", transform("vector", lambda x: floor(x)))
        .transform(save_step, "vectors")
    )
    n_rows, dim, max_squared_norm = valid_df.agg(
        count("*"), F.max(size("vector")), F.max("squared_norm")
    ).first()
    return _PreparedVectors(
        valid_df.drop("squared_norm"),
        n_rows,
        dim or 1,
        math.sqrt(max_squared_norm or 0),
    )


def _choose_block_size(n_scores: int, dim: int, n_cores: int) -> int:
    """Return the largest block size that fits in task memory and still yields block pairs for every core."""
    parallelism_limit = max(
        math.isqrt(n_scores // (n_cores * _TASKS_PER_CORE)), _MIN_BLOCK_ROWS
    )
    return min(
        parallelism_limit,
        _MAX_BLOCK_ROWS,
        compute_group_count(_MAX_BLOCK_COMPONENTS, dim),
    )


def _build_block_pairs(
    queries: _PreparedVectors, candidates: _PreparedVectors, block_size: int
) -> DataFrame:
    """Cross-join query blocks with candidate blocks. Each pair has its own join key to avoid skew."""
    n_q, n_c = (
        compute_group_count(side.n_rows, block_size) for side in (queries, candidates)
    )
    q_expr, c_expr = (
        f"explode(sequence(0, {n_blocks - 1}))" for n_blocks in (n_q, n_c)
    )
    left = _group_into_blocks(queries.rows, n_q).selectExpr(
        "block AS q", f"{c_expr} AS c", "members AS queries"
    )
    right = _group_into_blocks(candidates.rows, n_c).selectExpr(
        f"{q_expr} AS q", "block AS c", "members AS candidates"
    )
    # Repartition explicitly: AQE sizes partitions by bytes, which is a poor proxy for a pair's compute cost.
    left, right = (
        side.repartition(min(n_q * n_c, _MAX_TASKS), "q", "c") for side in (left, right)
    )
    return left.join(right.hint("merge"), ["q", "c"]).select("queries", "candidates")


def _group_into_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    return (
        rows.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(_pack_block, "block int, members binary")
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    """Serialize a block's rows, sorted by id, into a single Arrow IPC stream."""
    table = rows.drop_columns("block").sort_by("id").combine_chunks()
    max_abs = pc.max(pc.abs(pc.list_flatten(table["vector"]))).as_py() or 0
    downcast_vectors = table["vector"].cast(
        pa.list_(pa.from_numpy_dtype(np.min_scalar_type(-max_abs - 1)))
    )
    table = table.drop_columns("vector").append_column("vector", downcast_vectors)
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, table.schema) as writer:
        writer.write_table(table)
    return pa.table(
        {"block": rows["block"][:1], "members": [stream.getvalue().to_pybytes()]}
    )


def _narrow_score_ranges(ranges: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's range to the lowest bin that has fewer than ``needed`` scores above it."""
    n_above = F.sum("n").over(Window.partitionBy("id").orderBy(desc("low"))) - col("n")
    bins = (
        histograms.groupBy("id", "low")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", n_above)
        .groupBy("id")
        .agg(collect_list(struct("low", "above")).alias("bins"))
    )
    with_bin = ranges.join(bins, "id").withColumn(
        "bin", expr("array_min(filter(bins, bin -> bin.above < needed))")
    )
    return with_bin.selectExpr(
        "id", "vector", "bin.low", "needed - bin.above AS needed"
    )


def _score_blocks(
    batches: Iterator[pa.RecordBatch],
    k: int,
    summarize: ScoreSummarizer,
    number_type: type,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["queries"], batch["candidates"]):
            query_block, candidates = (
                pa.ipc.open_stream(block.as_py()).read_next_batch() for block in pair
            )
            ids = candidates["id"].to_numpy()
            matrix = _to_matrix(candidates["vector"], number_type)
            query_batch_size = compute_group_count(
                _SCORES_PER_BATCH, max(len(ids), _BINS)
            )
            for start in range(0, len(query_block), query_batch_size):
                queries = query_block.slice(start, query_batch_size)
                vectors = _to_matrix(queries["vector"], number_type)
                dim = min(vectors.shape[1], matrix.shape[1])
                yield summarize(
                    queries,
                    _select_candidate_scores(
                        queries, ids, vectors[:, :dim] @ matrix[:, :dim].T, k
                    ),
                )


def _to_matrix(vectors: pa.ListArray, number_type: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), number_type)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _select_candidate_scores(
    queries: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray, k: int
) -> _CandidateScores:
    """Prune self-matches, scores below the query's range, and scores known to be outside this block's top k."""
    query_ids = queries["id"].to_numpy()
    positions = np.searchsorted(ids, query_ids).clip(max=len(ids) - 1)
    self_match_rows = np.flatnonzero(ids[positions] == query_ids)
    scores[self_match_rows, positions[self_match_rows]] = _NO_SCORE

    thresholds = queries["low"].to_numpy().astype(scores.dtype)
    if len(ids) >= k:
        segment_maxima = np.maximum.reduceat(
            scores, np.arange(k) * len(ids) // k, axis=1
        )
        thresholds = np.maximum(thresholds, segment_maxima.min(axis=1))
    rows, columns = np.divmod(np.flatnonzero(scores >= thresholds[:, None]), len(ids))
    return _CandidateScores(rows, ids[columns], scores[rows, columns].astype(np.int64))


def _build_histograms(
    queries: pa.RecordBatch, found: _CandidateScores, shift: int
) -> pa.RecordBatch:
    """Count scores per bin of each query's range, from the top bin until this block alone has ``needed`` scores."""
    low, n_slots = (
        queries["low"].to_numpy(),
        _BINS + 1,
    )  # The last slot is an overflow bin for scores above the range.
    slots = ((found.scores - low[found.rows]) >> shift).clip(
        max=_BINS
    ) + found.rows * n_slots
    counts = np.bincount(slots, minlength=len(queries) * n_slots).reshape(-1, n_slots)[
        :, :-1
    ]
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero(
        (counts > 0) & (n_above < queries["needed"].to_numpy()[:, None])
    )
    return pa.record_batch(
        {
            "id": queries["id"].take(rows),
            "low": low[rows] + (bins << shift),
            "n": counts[rows, bins],
        }
    )


def _select_top_k(queries: pa.RecordBatch, found: _CandidateScores) -> pa.RecordBatch:
    """Return the scores above each query's k-th score, plus up to ``needed`` ties with the smallest ids."""
    rows, ids, scores = found
    ties = np.flatnonzero(scores == queries["low"].to_numpy()[rows])
    tie_ranks = np.arange(len(ties)) - np.searchsorted(rows[ties], rows[ties])
    idx = np.delete(
        np.arange(len(rows)),
        ties[tie_ranks >= queries["needed"].to_numpy()[rows[ties]]],
    )
    return pa.record_batch(
        {
            "query_id": queries["id"].take(rows[idx]),
            "match_id": ids[idx],
            "score": scores[idx],
        }
    )
