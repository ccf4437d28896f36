"""Split text into overlapping chunks, one row per chunk.

The text column is dropped from the result: repeating it for every chunk would make the output
size quadratic in the text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, size, split, transform, when

from blotter.functions.cleaning import squash_white_space
from blotter.functions.tokens import (
    DEFAULT_VOCABULARY,
    DEFAULT_WINDOWS,
    Vocabulary,
    Windows,
    token_windows,
)
from blotter.functions.values import text_or_empty


def chunk_tokens(
    rows: DataFrame,
    text: str,
    windows: Windows = DEFAULT_WINDOWS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Chunk by tokens, replacing ``text`` with ``chunk_index``, ``token_start``, ``n_tokens`` and ``chunk_text``."""
    other_cols = [name for name in rows.columns if name != text]
    chunks = posexplode(token_windows(col(text), windows, vocabulary)).alias(
        "chunk_index", "chunk"
    )
    return rows.select(*other_cols, chunks).select(
        *other_cols, "chunk_index", "chunk.*"
    )


def chunk_words(
    rows: DataFrame, text: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Chunk by words, replacing ``text`` with ``chunk_index``, ``n_words`` and ``chunk_text``.

    Requires no vocabulary or Python UDF.
    """
    other_cols = [name for name in rows.columns if name != text]
    words = when(col("_line") == "", array()).otherwise(split("_line", " "))
    chunks = transform(
        windows.starts(size("_words")),
        lambda start: F.slice("_words", start + 1, windows.size),
    )
    return (
        rows.withColumn("_line", squash_white_space(text_or_empty(col(text))))
        .withColumn("_words", words)
        .select(*other_cols, posexplode(chunks).alias("chunk_index", "_piece"))
        .selectExpr(
            *other_cols,
            "chunk_index",
            "size(_piece) AS n_words",
            "concat_ws(' ', _piece) AS chunk_text",
        )
    )
