"""Passage deduplication using fixed-block anchors (Bentley and McIlroy, 1999), keeping first occurrences.

Documents are split into blocks of half a window, so every window contains a full block. The first occurrence
of each block is indexed. Every word n-gram of the block length probes that index, and each hit is extended
word by word in both directions. Extensions of consecutive hits overlap and merge into the maximal repeats.

Documents are hash-partitioned into shards of a few megabytes (the ``shelf`` column), and the index into buckets.
A shard looks up each distinct hash once and receives the context around the matching blocks. A repeated passage
or document therefore costs one probe and one excerpt per shard, regardless of its frequency.

An extension stops at a mismatch with the block's first occurrence, although a later occurrence might still
match. The few windows that cross such a boundary are resolved by comparing their digests.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.llm.arrays import ranges_to_mask, find_runs, find_true_ranges
from blotter.llm.block_index import FAN_OUT, PACKET_SCHEMA, BlockIndex
from blotter.llm.frames import (
    compute_group_count,
    let,
    deduplicate_by_id,
    save_step,
    words,
)
from blotter.llm.spans import (
    REMOVED_SPANS_COL,
    find_gaps,
    summarize_runs,
    with_removed_spans,
)
from blotter.llm.word_blocks import WordSequence
from blotter.operators.membership import with_approx_membership
from blotter.operators.skew import join_lookup
from blotter.session import ship_package

WINDOW_WORDS = 20
SHARD_BYTES = 4 << 20
_SHARDS_PER_REQUEST = 256
_WORDS_PER_SHARD = 1 << 32


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    shelf_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove repeated passages from each text and record their word offsets in ``removed_spans``.

    A word is removed if it lies in a window of ``window_words`` that also starts earlier, either in a document
    with a smaller id or in the same document. Remaining words keep their trailing whitespace, and texts without
    repeats are unchanged. ``shelf_bytes`` is the target size of the text shard a task holds in memory, and
    ``fan_out`` is the maximum number of packets it sends to the index. Neither affects the result.

    Null and empty texts are preserved, and texts are not truncated. Ids must be integers. Rows are deduplicated
    by id, keeping the greatest text. Rows with null ids are excluded from matching and keep their full text.
    Other columns pass through, except that an existing ``removed_spans`` is replaced. Empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}")
    ship_package(docs.sparkSession)
    docs = deduplicate_by_id(docs, id_col, text_col)
    texts = docs.select(col(id_col).cast("long"), text_col).toDF("doc", "text").dropna()
    n_shards = compute_group_count(
        texts.agg(F.sum(octet_length("text"))).first()[0], shelf_bytes
    )
    finder = _DuplicatePassageFinder(window_words, BlockIndex(n_shards, fan_out))
    spans_df = finder.repeated_spans(texts.withColumn("text", make_valid_utf8("text")))
    return with_removed_spans(docs, spans_df, id_col).withColumn(
        text_col, _remove_spans(col(text_col))
    )


@dataclass(frozen=True)
class _DuplicatePassageFinder:
    window: int
    index: BlockIndex

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return repeated spans as ``(doc, start, end)`` rows, which may overlap."""
        shard_id = pmod(xxhash64("doc"), lit(self.index.n_shelves)).alias("shelf")
        shards = texts.select(
            shard_id, "doc", lit(0).cast("long").alias("start"), "text"
        ).groupBy("shelf")
        packets = shards.applyInArrow(lambda shard: self._packets(shard), PACKET_SCHEMA)
        requests = save_step(self.index.hits(packets), "requests")
        matches = shards.cogroup(
            self._excerpts(texts, requests).groupBy("shelf")
        ).applyInArrow(
            lambda shard, excerpts: self._extend_hits(shard, excerpts),
            "doc long, start int, end int, digest binary",
        )
        matches = save_step(matches, "repeats")
        candidates = matches.filter("digest IS NOT NULL")
        digest_stats = candidates.groupBy("digest").agg(
            expr("min((doc, start)) AS first"), expr("count(*) AS n")
        )
        repeats = join_lookup(
            candidates, digest_stats.filter("n > 1"), "digest", "inner"
        ).filter("(doc, start) != first")
        return (
            matches.filter("digest IS NULL")
            .drop("digest")
            .union(repeats.select("doc", "start", "end"))
        )

    def _packets(self, shard: pa.Table) -> pa.Table:
        """Build index packets from the shard's first block occurrences and distinct probe keys."""
        sequence = WordSequence(shard)
        keys = sequence.rolling_keys(self.block, self.index.n_keys)
        block_keys, block_offsets = sequence.first_blocks(keys, self.block)
        blocks = np.stack(
            [block_keys, sequence.docs(block_offsets), sequence.position[block_offsets]]
        )
        probes = np.sort(keys[sequence.room >= self.block])
        return self.index.packets(
            shard["shelf"][0].as_py(), blocks, probes[find_runs(probes)[0]]
        )

    def _excerpts(self, texts: DataFrame, requests: DataFrame) -> DataFrame:
        """Fetch the blocks each shard matched in other shards, with enough context to extend the matches.

        Requests are batched so that a document is tokenised once for many shards while row size stays bounded.
        """
        lookback = self.block - 1

        def extract_excerpts(tokens: Column) -> Column:
            def build_excerpt(first: Column, last: Column) -> Column:
                start = greatest(first % _WORDS_PER_SHARD - lookback, lit(0))
                length = last % _WORDS_PER_SHARD + self.window - start
                return struct(
                    call_function("div", first, lit(_WORDS_PER_SHARD)).alias("shelf"),
                    "doc",
                    start.alias("start"),
                    concat_ws(" ", F.slice(tokens, start + 1, length)).alias("text"),
                )

            return summarize_runs(
                sort_array("wanted"),
                lambda a, b: b - a <= lookback + self.window,
                build_excerpt,
            )

        request_batches = requests.groupBy(
            "doc", expr(f"shelf div {_SHARDS_PER_REQUEST}")
        ).agg(
            collect_list(col("shelf") * _WORDS_PER_SHARD + col("position")).alias(
                "wanted"
            )
        )
        [n_docs] = requests.agg(approx_count_distinct("doc")).first()
        requested_docs = with_approx_membership(
            texts, requests, "doc", n_docs, "is_wanted"
        ).filter("is_wanted")
        return requested_docs.join(request_batches, "doc").select(
            inline(let(words(col("text")), extract_excerpts))
        )

    def _extend_hits(self, shard: pa.Table, excerpts: pa.Table) -> pa.Table:
        """Return the shard's confirmed repeats, plus partially matched windows with a ``digest`` to compare later."""
        sequence = WordSequence(
            pa.concat_tables([shard, excerpts], promote_options="default")
        )
        is_local = np.isin(sequence.passages["doc"], shard["doc"])[sequence.passage]
        keys = sequence.rolling_keys(self.block, self.index.n_keys)
        block_keys, block_offsets = sequence.first_blocks(keys, self.block)

        block_indices = pc.index_in(keys, pa.array(block_keys)).fill_null(-1).to_numpy()
        hits = np.flatnonzero(
            (block_indices >= 0) & is_local & (sequence.room >= self.block)
        )
        hits = hits[block_offsets[block_indices[hits]] < hits]
        source_offsets = block_offsets[block_indices[hits]]

        # Each hit covers the windows in which it could be the first full block.
        starts = hits - sequence.agreement(
            hits - 1, source_offsets - 1, -1, self.block - 1
        )
        ends = (
            hits
            + sequence.agreement(hits, source_offsets, 1, self.window)
            - (self.window - 1)
        )
        is_repeated = ranges_to_mask(
            starts[starts < ends], ends[starts < ends], len(keys)
        )
        has_hit = ranges_to_mask(
            np.maximum(hits - (self.block - 1), 0), hits + 1, len(keys)
        )
        candidates = np.flatnonzero(
            has_hit & ~is_repeated & (sequence.room >= self.window)
        )

        starts, ends = find_true_ranges(is_repeated)
        digests = [None] * len(starts) + sequence.digests(candidates, self.window)
        starts = np.append(starts, candidates)
        last_window_starts = np.append(ends - 1, candidates)
        return pa.table(
            {
                "doc": sequence.docs(starts),
                "start": sequence.position[starts].astype(np.int32),
                "end": (sequence.position[last_window_starts] + self.window).astype(
                    np.int32
                ),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _remove_spans(text: Column) -> Column:
    def filter_tokens(tokens: Column) -> Column:
        gaps = find_gaps(col(REMOVED_SPANS_COL), size(tokens))
        return flatten(
            transform(
                gaps,
                lambda gap: F.slice(
                    tokens, gap["start"] + 1, gap["end"] - gap["start"]
                ),
            )
        )

    words_with_whitespace = regexp_extract_all(text, lit(r"\S+\s*"), 0)
    return when(size(REMOVED_SPANS_COL) == 0, text).otherwise(
        concat_ws("", let(words_with_whitespace, filter_tokens))
    )
