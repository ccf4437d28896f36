"""A Bloom filter stored as a broadcast table, used to prefilter the large side of a join before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Caps the filter's data at 32 MB. The false positive rate rises beyond 8 keys per word.
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4


def with_approx_membership(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int, flag_column: str
) -> DataFrame:
    """Flag rows whose ``key`` is among the ``n_keys`` keys, with a few false positives but no false negatives."""
    n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = expr(f"(xxhash64({key}) >>> 18) % {n_words}")
    bitmask = expr(
        " | ".join(
            f"(1L << int((xxhash64({key}) >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        flag_column, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_word", "_bits")
