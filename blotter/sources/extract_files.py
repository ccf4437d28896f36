"""Read CSV files of any size in parallel, including files with multiline values.

A newline ends a record only outside quotes, and the quote state at any offset depends on all preceding
bytes. Large files are therefore divided into line-aligned blocks, and each is parsed speculatively as
starting both outside and inside quotes. A sequential pass over the small block summaries resolves the
actual quote state, record offsets and record numbers. The file is then read in record-aligned splits.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    length,
    lit,
    lower,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from blotter.sources.extracts import ends_in_quotes, record_texts
from blotter.sources.trees import FILE, FileTree, filter_regular_files, list_tree
from blotter.workspace import materialize

BLOCK_BYTES = 4 << 20
_BYTES_PER_TASK = 64 << 20
_LINES_SCHEMA = (
    "path string, raw_path binary, n_bytes bigint, start bigint, text string"
)
_SPLIT_SCHEMA = "path string, raw_path binary, header binary, start bigint, end bigint, records_before bigint"


def read_extracts(
    spark: SparkSession,
    root: str,
    skipped_to: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read a CSV file or directory tree as one row per split, with ``path``, ``content`` and ``records_before``.

    Every file with a ``.csv`` extension (case-insensitive) is read, and an unreadable file fails the job.
    Skipped entries are counted in the log, and written to the Parquet table ``skipped_to`` if it is given.
    """
    tree, kind = FileTree(root), col("kind")
    is_non_csv = (kind == FILE) & ~lower("path").endswith(".csv")
    entries = list_tree(spark, root).withColumn(
        "kind", when(is_non_csv, "not_csv").otherwise(kind)
    )
    files = filter_regular_files(entries, skipped_to).fillna({"n_bytes": 0})
    total_bytes, max_file_bytes = (
        files.agg(F.sum("n_bytes"), F.max("n_bytes")).fillna(0).first()
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )

    is_small = col("n_bytes") <= block_bytes
    splits = files.filter(is_small).selectExpr(
        "path",
        "raw_path",
        "X'' AS header",
        "0L AS start",
        "n_bytes AS end",
        "0L AS records_before",
    )
    if max_file_bytes > block_bytes:
        offsets = explode(sequence(lit(0), col("n_bytes") - 1, lit(block_bytes))).alias(
            "start"
        )
        blocks = files.filter(~is_small).select("path", "raw_path", "n_bytes", offsets)
        lines = blocks.repartition(n_partitions).mapInArrow(
            partial(_read_lines, tree, block_bytes), _LINES_SCHEMA
        )
        large_file_splits = (
            _summarize_blocks(lines)
            .groupBy("raw_path")
            .applyInArrow(_compute_splits, _SPLIT_SCHEMA)
        )
        splits = splits.union(materialize(large_file_splits, "csv_pieces"))
    return splits.repartition(n_partitions).mapInArrow(
        partial(_read_splits, tree),
        "path string, content string, records_before bigint",
    )


def _read_lines(
    tree: FileTree, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the lines that start in each block, decoded as Latin-1 so character counts equal byte counts."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        with io.BufferedReader(tree.open(block["raw_path"])) as file:
            if block["start"]:
                file.seek(block["start"] - 1)
                file.readline(block_bytes + 1)
            elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
                file.seek(0)
            start = file.tell()
            lines = file.read(max(block["start"] + block_bytes - start, 0))
            if lines and not lines.endswith(b"\n"):
                lines += file.readline()
        if lines:
            yield pa.RecordBatch.from_pylist(
                [{**block, "start": start, "text": lines.decode("latin-1")}]
            )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Summarize each block as starting ``outside`` quotes and ``inside`` them (simulated by prepending a quote)."""

    def build_summary(records_col: str, **extra_fields: Column) -> Column:
        has_open_quote = ends_in_quotes(try_element_at(records_col, lit(-1)))
        fields = {
            "n_records": size(records_col),
            "stays_open": has_open_quote,
            **extra_fields,
        }
        return struct(*(value.alias(name) for name, value in fields.items())).alias(
            records_col
        )

    text = col("text")
    records_by_state = {
        "outside": record_texts(text),
        "inside": record_texts(concat(lit('"'), text)),
    }
    return lines.withColumns(records_by_state).select(
        "path",
        "raw_path",
        "n_bytes",
        "start",
        build_summary("outside", first_record=get("outside", 0)),
        build_summary("inside", n_continued=length(get("inside", 0)) - 1),
    )


def _compute_splits(summaries: pa.Table) -> pa.Table:
    """Compute one file's splits. Each begins at the first record that starts in a block."""
    splits = [(b"", 0, 0)]
    header = None
    n_records = 0
    in_quotes = False
    for block in summaries.sort_by("start").to_pylist():
        summary = block["inside"] if in_quotes else block["outside"]
        n_new_records = summary["n_records"] - in_quotes
        if in_quotes and n_records == 1:
            raise ValueError(
                f"The header of {block['path']} has a quote that isn't closed in its first block"
            )
        if n_new_records and header:
            splits.append(
                (header, block["start"] + summary.get("n_continued", 0), n_records - 1)
            )
        elif n_new_records:
            header = summary["first_record"].encode("latin-1") + b"\r\n"
        n_records = n_records + n_new_records
        in_quotes = bool(summary["stays_open"])

    headers, starts, records_before = map(list, zip(*splits))
    path_cols = {
        name: pa.repeat(summaries[name][0], len(splits))
        for name in ("path", "raw_path")
    }
    ends = [*starts[1:], summaries["n_bytes"][0].as_py()]
    return pa.table(
        {
            **path_cols,
            "header": headers,
            "start": starts,
            "end": ends,
            "records_before": records_before,
        }
    )


def _read_splits(
    tree: FileTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with tree.open(split["raw_path"]) as file:
            file.seek(split["start"])
            content = (
                split["header"] + file.read(split["end"] - split["start"])
            ).decode(errors="replace")
        yield pa.record_batch(
            {
                "path": [split["path"]],
                "content": [content],
                "records_before": [split["records_before"]],
            }
        )
