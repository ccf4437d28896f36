"""Queries that run each operator on a full table in ``data_dir``, replacing large outputs with digests.

The tables are ``documents (doc_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring,
    to_json,
)

from blotter.functions.values import text_or_empty
from blotter.llm.frames import words
from blotter.llm.licenses import BASE_NOTICES, get_license_labels, scan_licenses
from blotter.llm.main_text import extract_main_text
from blotter.llm.packing import pack_pieces, estimate_shard_count, tokenize_into_pieces
from blotter.llm.quality import assess_quality
from blotter.llm.sentence_pieces import decode_pieces, encode_pieces
from blotter.llm.simhash import find_near_duplicate_groups
from blotter.llm.spans import REMOVED_SPANS_COL, total_length
from blotter.llm.substring_dedup import remove_repeated_passages
from blotter.llm.suffix_dedup import remove_repeated_bytes
from blotter.llm.tokenizer_files import tokenizer_path
from blotter.llm.vector_search import find_top_matches
from blotter.llm.web_archive import read_archive_inventory, archive_pages
from blotter.session import small_python_batches
from blotter.sources.tables import repartition_for_parallelism
from blotter.workspace import materialize, scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    return repartition_for_parallelism(spark.read.parquet(path), path)


def expected_sql(query_name: str) -> str:
    """Return a query's independent DuckDB reference SQL. Only available for queries in the ``sql`` directory."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, pass/fail flags and failed rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 200-byte substrings.

    Return each document's removal counts and a digest of its remaining bytes.
    """
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        octet_length(text_or_empty(col("text"))).cast("long").alias("n_bytes"),
        total_length(col(REMOVED_SPANS_COL)).alias("n_removed"),
        size(REMOVED_SPANS_COL).cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence.

    Return each document's original and removed word counts and a digest of its remaining words.
    """
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words=20
    )
    doc_words = deduplicated.select(
        "doc_id",
        words(col("text")).alias("words"),
        total_length(col(REMOVED_SPANS_COL)).alias("n_removed"),
    )
    return doc_words.selectExpr(
        "doc_id",
        "size(words) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', words), 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find its 20 nearest neighbors in the full table by inner product, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_top_matches(vectors.filter("vec_id % 20 = 0"), vectors, k=20, scale=64)


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded = decode_pieces(
        encode_pieces(read_corpus_table(spark, data_dir, "documents"), model_path),
        model_path,
    )
    # to_json yields comma-separated ids in brackets and, unlike a cast, avoids allocating a string per id.
    ids_json = col("listed")
    digests = decoded.withColumn("listed", to_json("ids").cast("binary")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(substring(ids_json, 2, length(ids_json) - 2), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    with small_python_batches(spark):
        return materialize(digests, "piece_digests")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and read back the inventory."""
    archive_dir = scratch_folder(spark, "archives")
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return read_archive_inventory(spark, archive_dir)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate exact MIT, Apache and General Public License mentions per document, and list all detected licenses."""
    phrases = [notice.phrase for notice in BASE_NOTICES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(phrases))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word_start").alias("first_word"),
        array_max("base.word_start").alias("last_word"),
        array_join(get_license_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's sequence id and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT, 4096
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        estimate_shard_count(docs),
        4096,
    )
