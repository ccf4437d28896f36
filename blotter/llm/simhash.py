"""Near-duplicate detection using SimHash (Charikar, 2002) and exact, tiled Hamming distance comparison.

Distinct fingerprints are ordered by popcount and split into tiles. Tile pairs are compared with XOR and
popcount in NumPy, and pruned when their popcounts differ too much for any match.

Comparing tiles across the whole corpus would take quadratic time, so tiles are built within buckets (the
``cell`` column). Similar fingerprints agree on some of their bit blocks (Manku et al., 2007), and buckets are
keyed on those blocks, so every matching pair shares a bucket. A skewed bucket just has more tiles, whose pairs
are distributed across tasks. Tasks emit a spanning forest of their matches instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from blotter.llm.frames import compute_group_count, deduplicate_by_id, map_text_batches
from blotter.operators.components import connected_components
from blotter.operators.skew import join_lookup
from blotter.session import ship_package
from blotter.workspace import materialize, unique_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_SIZE = 512
_TILES_PER_BUCKET = 6
_BITS = 64


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty
    texts have fingerprint zero and are matched normally. Texts are not truncated, and duplicate rows are
    preserved. Rows with null ids are matched but never label a component, so a component with only null ids
    has a null ``component_id``. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints = docs.select(id_col, fingerprint(col(text_col), shingle_words)).toDF(
        "id", "fingerprint"
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    labels = connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    )
    labelled = fingerprints.join(
        labels.toDF("fingerprint", "group"), "fingerprint", "left"
    ).withColumn("group", coalesce("group", "fingerprint"))
    min_ids = labelled.groupBy("group").agg(F.min("id").alias("component_id"))
    return join_lookup(labelled, min_ids, "group").select(
        col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, with its columns unchanged.

    Rows are first deduplicated by id, keeping the greatest text. Rows with null ids are always kept.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    join_key = unique_name("duplicate")
    duplicates = groups.filter(col(id_col) != col("component_id")).select(
        col(id_col).alias(join_key)
    )
    return docs.join(duplicates, col(id_col) == col(join_key), "left_anti")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text with too few words forms one shingle; one with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    def hash_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_text_batches(hash_batch, text, pa.int64())


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"The distance must be from 0 to {_BITS - 1} bits, not {max_distance}"
        )
    ship_package(fingerprints.sparkSession)
    tiles = _build_tiles(
        _assign_buckets(fingerprints, max_distance, tile_size * _TILES_PER_BUCKET),
        tile_size,
    )
    return (
        tiles.alias("a")
        .join(tiles.alias("b"), "cell")
        .filter(f"a.tile <= b.tile AND b.fewest_bits - a.most_bits <= {max_distance}")
        .repartition("cell", "a.tile", "b.tile")
        .selectExpr("a.members AS a", "b.members AS b")
        .mapInArrow(
            partial(_compare_tiles, max_distance=max_distance), "a long, b long"
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _build_block_masks(
    n_fingerprints: int, max_distance: int, bucket_size: int
) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    More blocks give wider masks, which keep buckets small on a large corpus, at the cost of more masks.
    """

    def estimate_comparisons(n_blocks: int) -> float:
        mask_bits = _BITS * (n_blocks - max_distance) / n_blocks
        return math.comb(n_blocks, max_distance) * max(
            bucket_size, n_fingerprints / 2**mask_bits
        )

    n_blocks = min(range(max_distance + 1, _BITS + 1), key=estimate_comparisons)
    bits = np.left_shift(1, np.arange(_BITS, dtype=np.int64))
    blocks = [int(block.sum()) for block in np.array_split(bits, n_blocks)]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return one row per distinct fingerprint and mask, with its bucket (``cell``) and popcount (``bits``)."""
    n_fingerprints = fingerprints.count()
    n_buckets = compute_group_count(n_fingerprints, bucket_size)
    buckets = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_buckets))
        + mask_index * n_buckets
        for mask_index, mask in enumerate(
            _build_block_masks(n_fingerprints, max_distance, bucket_size)
        )
    ]
    distinct = fingerprints.toDF("fingerprint").distinct()
    return distinct.select(
        "*",
        bit_count("fingerprint").alias("bits"),
        explode(array(buckets)).alias("cell"),
    )


def _build_tiles(bucketed: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per tile. Positions come from cumulative counts and a hash, so no task sorts a whole bucket."""
    offset = F.sum("count").over(Window.partitionBy("cell").orderBy("bits")) - col(
        "count"
    )
    counts = bucketed.groupBy("cell", "bits").count().withColumn("before", offset)
    return (
        join_lookup(bucketed, counts, ["cell", "bits"], "inner")
        .groupBy(
            "cell",
            expr(
                f"(before + pmod(xxhash64(fingerprint, cell), count)) div {tile_size}"
            ).alias("tile"),
        )
        .agg(
            F.min("bits").alias("fewest_bits"),
            F.max("bits").alias("most_bits"),
            collect_list("fingerprint").alias("members"),
        )
        .transform(materialize, "tiles")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for left, right in zip(batch["a"], batch["b"]):
            a = left.values.to_numpy()
            b = right.values.to_numpy()
            distances = np.bitwise_count((a[:, None] ^ b).view(np.uint64))
            rows, columns = np.divmod(
                np.flatnonzero((distances <= max_distance) & (distances > 0)), len(b)
            )
            if len(rows):
                forests.append(_build_spanning_forest(np.stack([a[rows], b[columns]])))
        if forests:
            yield pa.record_batch(
                list(_build_spanning_forest(np.hstack(forests))), names=["a", "b"]
            )


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return np.stack([nodes[has_parent], nodes[root[has_parent]]])
