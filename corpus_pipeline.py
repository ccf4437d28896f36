"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage reads the previous stage's output, which is materialized in the checkpoint directory. All stages but
the last preserve their input columns. See each operator for how it handles null and duplicate IDs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, when

from blotter.llm.frames import save_step
from blotter.llm.packing import (
    assemble_sequences,
    pack_pieces,
    estimate_shard_count,
    tokenize_into_pieces,
)
from blotter.llm.quality import keep_good_documents
from blotter.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_corpus_table
from blotter.llm.simhash import drop_near_duplicates
from blotter.llm.spans import REMOVED_SPANS_COL
from blotter.llm.substring_dedup import remove_repeated_passages
from blotter.llm.tokenizer_files import tokenizer_path
from blotter.session import build_session, configure_shuffle_partitions
from blotter.workspace import unique_name


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return keep_good_documents(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 20-word spans, keeping the first occurrence, and update ``n_chars`` for modified documents.

    No documents are dropped, even if their text becomes empty.
    """
    backup_col = unique_name("input")
    deduped_df = remove_repeated_passages(
        docs.withColumnRenamed(REMOVED_SPANS_COL, backup_col), window_words=20
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars",
            when(size(REMOVED_SPANS_COL) > 0, length).otherwise(col("n_chars")),
        )
    return deduped_df.drop(REMOVED_SPANS_COL).withColumnRenamed(
        backup_col, REMOVED_SPANS_COL
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, their checksum and its position in a 4,096-token sequence."""
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, capacity=4096
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")),
        estimate_shard_count(docs),
        capacity=4096,
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack documents into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the Parquet table of sequences"
    )
    args = parser.parse_args()
    spark = configure_shuffle_partitions(
        build_session("corpus pipeline"), f"{args.tables}/documents.parquet"
    )
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
