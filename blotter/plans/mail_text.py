"""Text cleaning, tokenization and chunking queries over stored tables, with cost metrics per setting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    struct,
)

from blotter.functions import cleaning, tokens
from blotter.functions.tokens import (
    DEFAULT_VOCABULARY,
    DEFAULT_WINDOWS,
    Vocabulary,
    Windows,
)
from blotter.functions.values import text_or_empty
from blotter.operators import chunking, sketches
from blotter.operators.mail import MIN_CLEANED_CHARS, cleaned_bodies
from blotter.sources.csv_folders import export_csv
from blotter.sources.tables import read_table, read_text_table
from blotter.workspace import scratch_folder

COMPARED_WINDOWS = tuple(
    Windows(size, overlap) for size in (200, 400, 800) for overlap in (0, 50, 100)
)
PERCENTILES = (25, 50, 75, 90, 95, 99)


def _read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_text_table(spark, data_dir, "mail_messages")
    return messages.select("message_id", text_or_empty(col("body")).alias("body"))


def _with_removed_chars(
    bodies: DataFrame, cleaning_step: Callable[[Column], Column]
) -> DataFrame:
    cleaned = bodies.withColumn("kept_text", cleaning_step(col("body")))
    return cleaned.selectExpr(
        "message_id", "kept_text", "length(body) - length(kept_text) AS removed_chars"
    )


def _cleaned_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_bodies(_read_bodies(spark, data_dir)).select(
        tokens.count_tokens(col("cleaned_body")).alias("n_tokens")
    )


def clean_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quoted headers, disclaimers, signatures and sign-offs, and collapse each body to a single line."""
    return _read_bodies(spark, data_dir).select(
        "message_id", cleaning.clean_body(col("body")).alias("cleaned_body")
    )


def strip_quoted_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quote separators and quoted headers from each body, and count the characters removed."""
    return _with_removed_chars(
        _read_bodies(spark, data_dir), cleaning.strip_quoted_headers
    )


def cut_signature_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip a trailing signature delimiter and the single word after it, and count the characters removed."""
    return _with_removed_chars(
        _read_bodies(spark, data_dir), cleaning.cut_signature_tail
    )


def cut_disclaimers(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = cleaning.DISCLAIMERS
) -> DataFrame:
    """Strip legal disclaimers from each body, and report the 1-based index of the last phrase that removed text."""
    df = _read_bodies(spark, data_dir).selectExpr(
        "message_id", "body AS kept_text", "int(NULL) AS phrase_no"
    )
    for phrase_no, phrase in enumerate(phrases, start=1):
        df = df.withColumn("cut", cleaning.cut_at(col("kept_text"), phrase)).selectExpr(
            "message_id",
            "cut AS kept_text",
            f"if(cut = kept_text, phrase_no, {phrase_no}) AS phrase_no",
        )
    return df


def cut_signoffs(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = cleaning.SIGNOFFS
) -> DataFrame:
    """Truncate each body at its first sign-off, and report the matched phrase."""
    body = col("body")
    return _read_bodies(spark, data_dir).select(
        "message_id",
        cleaning.cut_signoff(body, phrases).alias("kept_text"),
        cleaning.first_signoff(body, phrases).alias("signoff"),
    )


def cleaner_step_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters removed and messages left too short per cleaning step, to find overly aggressive rules."""
    df = _read_bodies(spark, data_dir)
    step_metrics = []
    for step_no, (input_col, step_name) in enumerate(
        pairwise(["body", *cleaning.CLEANING_STEPS]), start=1
    ):
        df = df.withColumn(
            step_name, cleaning.CLEANING_STEPS[step_name](col(input_col))
        )
        step_metrics.append(f"""struct(
                {step_no} AS step_no,
                '{step_name}' AS step_name,
                count_if({step_name} != {input_col}) AS messages_changed,
                coalesce(sum(length({input_col}) - length({step_name})), 0) AS chars_removed,
                count_if(length({input_col}) >= {MIN_CLEANED_CHARS} AND length({step_name}) < {MIN_CLEANED_CHARS})
                    AS messages_made_short)""")
    return df.selectExpr(f"array({', '.join(step_metrics)}) AS steps").select(
        inline_outer("steps")
    )


def tokenize_bodies(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the token ids, token count and decoded text for each raw body."""
    return (
        _read_bodies(spark, data_dir)
        .select("message_id", tokens.encode(col("body"), vocabulary).alias("token_ids"))
        .withColumns(
            {
                "n_tokens": F.size("token_ids"),
                "decoded_text": tokens.decode(col("token_ids"), vocabulary),
            }
        )
    )


def chunk_documents(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = DEFAULT_WINDOWS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Split each document into overlapping token windows, one row per chunk."""
    documents = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return chunking.chunk_tokens(documents, "text", windows, vocabulary)


def chunk_by_words(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Split each raw body into overlapping word windows, for use when no model vocabulary is available."""
    return chunking.chunk_words(_read_bodies(spark, data_dir), "body", windows)


def chunk_setting_costs(
    spark: SparkSession, data_dir: str, settings: Sequence[Windows] = COMPARED_WINDOWS
) -> DataFrame:
    """Count the chunks and tokens a model would receive per window size and overlap. Messages are tokenized once."""

    def build_cost_struct(windows: Windows) -> Column:
        extra_chunks = windows.count(col("n_tokens")) - 1
        total_extra_chunks = coalesce(F.sum(extra_chunks), lit(0))
        return struct(
            lit(windows.size).alias("window_size"),
            lit(windows.overlap).alias("overlap"),
            count_if(extra_chunks > 0).alias("split_messages"),
            (count("*") + total_extra_chunks).alias("n_chunks"),
            (
                coalesce(F.sum("n_tokens"), lit(0))
                + total_extra_chunks * windows.overlap
            ).alias("chunk_tokens"),
        )

    costs = _cleaned_token_counts(spark, data_dir).agg(
        array(*map(build_cost_struct, settings)).alias("costs")
    )
    return costs.select(inline_outer("costs"))


def approx_token_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of token count per cleaned message, to help choose a window size."""
    probabilities = [percentile / 100 for percentile in percentiles]
    percentile_cols = inline(arrays_zip(lit(list(percentiles)), "quantiles")).alias(
        "percentile_rank", "n_tokens"
    )
    # The sketch runs with limited parallelism. Shuffle the counts first so that tokenization is not limited too.
    token_counts = _cleaned_token_counts(spark, data_dir).hint("rebalance")
    estimates = sketches.quantiles(
        token_counts, [], "n_tokens", probabilities, rank_error=0.001
    )
    return estimates.select(percentile_cols, col("n_values").alias("n_messages"))


def mail_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages to CSV and read them back, to show that multi-line text is preserved."""
    return export_csv(
        read_table(spark, data_dir, "mail_messages"), scratch_folder(spark, "messages")
    )
