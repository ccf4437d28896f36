"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are processed longest first, and each is assigned to
the open sequence with the smallest remaining capacity that fits it. A segment tree finds that sequence in
logarithmic time. Pieces are hash-partitioned into shards, so each shard has the corpus's length distribution
and packs about as efficiently as the full corpus. Spark sorts each shard, which is then packed as a stream.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from blotter.llm.frames import compute_group_count, map_text_batches
from blotter.llm.token_ids import load_encoder
from blotter.llm.tokenizer_files import broadcast_file
from blotter.session import ship_package
from blotter.workspace import unique_name

CAPACITY = 4096
DOCUMENTS_PER_SHARD = 1 << 15
_SEQUENCES_PER_SHARD = 1 << 32
_TEXT_BYTES_PER_BATCH = 8 << 20
_PIECE_TYPE = pa.struct(
    [
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of ``capacity`` tokens plus any remainder.

    Each output row has the document id, a zero-based ``piece`` index, ``start`` (token offset), ``length``, and
    ``ids`` encoded as little-endian uint32. Null and empty texts yield only ``eos_id``, and long texts are never
    truncated. Every input row is treated as a document, even with a null or duplicate id. Other columns are
    dropped, and empty input yields empty output.
    """
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)

    def split_into_pieces(ids: np.ndarray) -> list[tuple]:
        ids = np.append(ids, eos_id).astype("<u4")
        chunks = (
            ids[start : start + capacity] for start in range(0, len(ids), capacity)
        )
        return [
            (index, index * capacity, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]

    def tokenize(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            map(
                split_into_pieces, load_encoder(tokenizer_broadcast.value).encode(texts)
            ),
            pa.list_(_PIECE_TYPE),
        )

    pieces = map_text_batches(
        tokenize, col(text_col), pa.list_(_PIECE_TYPE), _TEXT_BYTES_PER_BATCH
    )
    return docs.select(id_col, inline_outer(pieces))


def estimate_shard_count(docs: DataFrame) -> int:
    """Return a shard count for ``pack_pieces`` that keeps tasks small with little wasted sequence capacity."""
    return compute_group_count(docs.count(), DOCUMENTS_PER_SHARD)


def pack_pieces(
    pieces: DataFrame, n_shards: int, capacity: int = CAPACITY, id_col: str = "doc_id"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Requires the ``id_col``, ``piece`` and ``length`` columns. Pieces are placed contiguously from offset 0.
    Equal-length pieces are ordered by id and piece, nulls first, and ties between equally full sequences go to
    the most recently updated one. Duplicate rows are placed separately, and empty input yields empty output.
    Pieces with a null or zero length get nulls in both added columns. A negative length or one above
    ``capacity`` fails the job to avoid losing tokens. Other columns pass through unless an added column
    has the same name.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    shard_col = unique_name("shard")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = sequences = None
        for batch in batches:
            assignments = []
            for shard_id, length in zip(
                batch[shard_col].to_pylist(), batch["length"].to_pylist()
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    sequences = OpenSequences(
                        capacity, first_id=shard_id * _SEQUENCES_PER_SHARD
                    )
                assignments.append(sequences.place(length) if length else (None, None))
            ids, offsets = (
                pa.array(column, pa.int64()) for column in zip(*assignments)
            )
            yield batch.drop_columns(shard_col).append_column(
                "sequence_id", ids
            ).append_column("offset", offsets)

    return (
        pieces.withColumn(
            shard_col, pmod(xxhash64(id_col, "piece", "length"), lit(n_shards))
        )
        .repartition(shard_col)
        .sortWithinPartitions(shard_col, desc("length"), id_col, "piece")
        .mapInArrow(
            pack_partition,
            StructType(list(pieces.schema))
            .add("sequence_id", LongType())
            .add("offset", LongType()),
        )
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids``, ``doc_ids`` and ``lengths`` in offset order.

    Unassigned pieces are dropped. If any piece has null ``ids``, the sequence's ``ids`` are also null.
    """
    piece = struct("offset", col(id_col).alias("id"), "length", "ids")
    return (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity.

    Leaf r of the segment tree stores r if any sequence has that remaining capacity, and 0 otherwise. Each
    internal node stores the maximum of its two children.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity, self._next_id = capacity, first_id
        self._n_leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, opening one if needed. Return ``(sequence_id, offset)``."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have from 1 to {self._capacity} tokens, not {length}"
            )
        if self._tree[1] >= length:
            remaining = self._least_room(length)
            sequence_id = self._by_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_id = self._next_id
            self._next_id += 1
        if remaining > length:
            self._by_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self._capacity - remaining

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, remaining: int) -> None:
        node = self._n_leaves + remaining
        subtree_max = remaining if self._by_room[remaining] else 0
        while node and self._tree[node] != subtree_max:
            self._tree[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._tree[node ^ 1])
