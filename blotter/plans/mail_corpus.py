"""From mail files to the basic table, the cleaned table and the chunk corpus, and their CSV exports."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from blotter.functions.tokens import (
    DEFAULT_VOCABULARY,
    DEFAULT_WINDOWS,
    Vocabulary,
    Windows,
    count_tokens,
)
from blotter.functions.values import snippet
from blotter.operators import mail
from blotter.operators.chunking import chunk_tokens
from blotter.operators.ranking import take_first_rows, top_k
from blotter.plans.progress import RunCheckpoint
from blotter.session import run_concurrently
from blotter.sources.csv_folders import read_csv, write_csv
from blotter.sources.maildir import list_files, read_files
from blotter.sources.tables import read_table, read_text_table
from blotter.workspace import scratch_folder, store

logger = logging.getLogger(__name__)

_MESSAGE_SCHEMA = (
    "path string, date_header string, from_header string, to_header string"
)
BASIC_SCHEMA = f"{_MESSAGE_SCHEMA}, body string"
CHUNK_SCHEMA = f"{_MESSAGE_SCHEMA}, chunk_index int, n_tokens int, chunk_text string"
CHUNK_COLUMNS = ("path", *mail.HEADERS, "chunk_index", "n_tokens", "chunk_text")


def parse_and_validate_files(files: DataFrame) -> DataFrame:
    """Every file parsed and cleaned, with a ``reason`` if it doesn't reach the cleaned table."""
    return mail.clean_and_validate_messages(mail.parse_messages(files))


def cleaned_messages(files: DataFrame) -> DataFrame:
    """Headers and ``cleaned_body`` of the files that survive parsing and cleaning."""
    return mail.select_accepted_messages(parse_and_validate_files(files))


def chunk_messages(
    screened: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """One row per token window of each message that ``screen_files`` accepted."""
    return chunk_tokens(
        mail.select_accepted_messages(screened), "cleaned_body", windows, vocabulary
    ).select(*CHUNK_COLUMNS)


def build_chunks_and_rejects(
    files: DataFrame, windows: Windows, vocabulary: Vocabulary
) -> DataFrame:
    """The chunks of the accepted messages and a row with a ``reason`` for each other file, from one pass."""
    # A skipped file has no text, which gives exactly one empty chunk.
    text = when(isnull("reason"), col("cleaned_body"))
    chunks = chunk_tokens(
        parse_and_validate_files(files).withColumn("cleaned_body", text),
        "cleaned_body",
        windows,
        vocabulary,
    )
    return chunks.select(*CHUNK_COLUMNS, "n_bytes", "reason")


@dataclass(frozen=True)
class MailExports:
    """The outputs under one folder: the CSV folders ``basic`` and ``chunks`` and the Parquet table ``skipped``."""

    spark: SparkSession
    folder: str

    def write_basic(self, parsed: DataFrame) -> int:
        """Replace the basic export and return its number of rows."""
        return self._write_counted(mail.select_basic_messages(parsed), "basic")

    def write_chunks(self, chunks: DataFrame) -> int:
        """Replace the chunk export and return its number of rows."""
        return self._write_counted(chunks, "chunks")

    def write_skipped(self, checked: DataFrame) -> DataFrame:
        return store(mail.skipped_files(checked), f"{self.folder}/skipped")

    def basic(self) -> DataFrame:
        return read_csv(self.spark, f"{self.folder}/basic", BASIC_SCHEMA)

    def chunks(self) -> DataFrame:
        return read_csv(self.spark, f"{self.folder}/chunks", CHUNK_SCHEMA)

    def _write_counted(self, rows: DataFrame, name: str) -> int:
        written = Observation()
        write_csv(
            rows.observe(written, count("*").alias("rows")), f"{self.folder}/{name}"
        )
        logger.info("Wrote %d rows to %s/%s", written.get["rows"], self.folder, name)
        return written.get["rows"]


@dataclass(frozen=True)
class MailRun:
    """The account of a run: each file is rejected or a basic row, and each basic row is short or cleaned."""

    n_files: int
    rejected_files: int
    basic_rows: int
    short_messages: int
    cleaned_messages: int
    chunk_rows: int

    def __post_init__(self) -> None:
        if (
            not self.n_files - self.rejected_files
            == self.basic_rows
            == self.short_messages + self.cleaned_messages
        ):
            raise RuntimeError(f"The exports don't account for every file: {self}")


def run_mail_flow(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    windows: Windows = DEFAULT_WINDOWS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    max_messages: int | None = None,
) -> MailRun:
    """Write all ``MailExports`` for a mail root, or a table of its files, and check them by reading them back.

    Files are read and cleaned once, into ``<output>/messages``. After a failure, a second call does
    only the unfinished exports, from that same table, so they agree even if the mailbox has changed.
    Entries of the tree that are no files, and folders that can't be listed, are in ``<output>/unlisted``.
    For a trial, ``max_messages`` stops at the file, in order of path, that gives that many cleaned messages.
    """
    settings = {
        "source": source,
        "windows": windows,
        "vocabulary": vocabulary,
        "max_messages": max_messages,
    }
    progress = RunCheckpoint(spark, output, settings)
    exports = MailExports(spark, output)

    def parse() -> None:
        files = _read_source_files(
            spark, source, max_messages, skipped_to=f"{output}/unlisted"
        )
        store(parse_and_validate_files(files), f"{output}/messages")

    progress.stage("messages", parse)
    messages = spark.read.parquet(f"{output}/messages")

    def export_chunks() -> dict[str, int]:
        n_written = exports.write_chunks(chunk_messages(messages, windows, vocabulary))
        found = exports.chunks().selectExpr(
            "count(*) AS chunk_rows", "count_if(chunk_index = 0) AS cleaned_messages"
        )
        return _verify_export_counts(found, "chunk_rows", n_written)

    def export_basic() -> dict[str, int]:
        n_written = exports.write_basic(messages)
        return _verify_export_counts(
            exports.basic().selectExpr("count(path) AS basic_rows"),
            "basic_rows",
            n_written,
        )

    def list_skipped() -> dict[str, int]:
        unparsed = "reason IN ('unreadable', 'nested_part')"
        counts = exports.write_skipped(messages).selectExpr(
            f"count_if({unparsed}) AS rejected_files",
            f"count_if(NOT {unparsed}) AS short_messages",
        )
        return {"n_files": messages.count(), **counts.first().asDict()}

    figures: dict[str, int] = {}
    for work in (export_chunks, export_basic, list_skipped):
        figures |= progress.stage(work.__name__, work)
    run = MailRun(**figures)
    progress.finish()
    return run


def _read_source_files(
    spark: SparkSession,
    source: str | DataFrame,
    max_messages: int | None,
    skipped_to: str,
) -> DataFrame:
    def with_content(listed: DataFrame) -> DataFrame:
        return read_files(listed, source) if isinstance(source, str) else listed

    listing = (
        list_files(spark, source, skipped_to) if isinstance(source, str) else source
    )
    if max_messages is not None:
        first = take_first_rows(
            listing,
            ["path"],
            max_messages,
            lambda listed: cleaned_messages(with_content(listed)),
        )
        if last := first.filter(col("row_no") == max_messages).select("path").first():
            listing = listing.filter(col("path") <= last.path)
    return with_content(listing)


def _verify_export_counts(
    counts: DataFrame, name: str, n_written: int
) -> dict[str, int]:
    found = counts.first().asDict()
    if found[name] != n_written:
        raise RuntimeError(
            f"{name} is {found[name]} in the export, but {n_written} rows were written"
        )
    return found


def _read_mail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "mail_files")


def _scratch_exports(spark: SparkSession) -> MailExports:
    return MailExports(spark, scratch_folder(spark, "mail"))


def maildir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size and decoded text of every mail file; nulls for one that couldn't be read."""
    return mail.with_headers(read_table(spark, data_dir, "mail_files")).select(
        "path", "n_bytes", "file_text"
    )


def mail_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw Date, From and To headers of every readable mail file."""
    readable = read_table(spark, data_dir, "mail_files").filter(isnotnull("content"))
    return mail.with_headers(readable).select("path", *mail.HEADERS)


def mail_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uncleaned body of every readable mail file, or of its first part; null if that part is nested."""
    readable = read_table(spark, data_dir, "mail_files").filter(isnotnull("content"))
    return mail.parse_messages(readable).select(
        "path", "payload", isnull("payload").alias("nested")
    )


def mail_basic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, sender, recipients and single-line body of every message, also exported as CSV."""
    exports = _scratch_exports(spark)
    parsed = store(
        mail.parse_messages(_read_mail_files(spark, data_dir)),
        f"{exports.folder}/messages",
    )
    run_concurrently(
        spark,
        skipped=lambda: exports.write_skipped(parsed),
        basic=lambda: exports.write_basic(parsed),
    )
    return mail.select_basic_messages(parsed)


def mail_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without quoted headers, disclaimers and signatures, less those left nearly empty."""
    exports = _scratch_exports(spark)
    screened = store(
        parse_and_validate_files(_read_mail_files(spark, data_dir)).drop("payload"),
        f"{exports.folder}/messages",
    )
    exports.write_skipped(screened)
    return mail.select_accepted_messages(screened)


def mail_chunk_corpus(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = DEFAULT_WINDOWS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Overlapping token windows of every cleaned message, ready as model input, also exported as CSV."""
    exports = _scratch_exports(spark)
    rows = store(
        build_chunks_and_rejects(
            _read_mail_files(spark, data_dir), windows, vocabulary
        ),
        f"{exports.folder}/chunk_table",
    )
    chunks = rows.filter(isnull("reason")).select(*CHUNK_COLUMNS)
    run_concurrently(
        spark,
        skipped=lambda: exports.write_skipped(rows),
        chunks=lambda: exports.write_chunks(chunks),
    )
    return chunks


def mail_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored list of every mail file that doesn't reach the cleaned table, with the reason."""
    return _scratch_exports(spark).write_skipped(
        parse_and_validate_files(_read_mail_files(spark, data_dir))
    )


def mail_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row that accounts for every mail file after running the whole mail flow."""
    run = run_mail_flow(
        spark, _read_mail_files(spark, data_dir), scratch_folder(spark, "mail")
    )
    return spark.range(1).select(
        *(lit(n).cast("bigint").alias(name) for name, n in asdict(run).items())
    )


def mail_export_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first messages of the basic CSV export as they read back, each with the opening of its body."""
    exports = _scratch_exports(spark)
    exports.write_basic(mail.parse_messages(_read_mail_files(spark, data_dir)))
    first = top_k(exports.basic(), ["path"], n, "row_no")
    return first.select(
        "row_no", "path", *mail.HEADERS, snippet(col("body")).alias("snippet")
    )


def first_accepted_mail(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """A repeatable trial corpus: the first ``n`` messages by path that survive parsing and cleaning."""
    return take_first_rows(
        _read_mail_files(spark, data_dir), ["path"], n, cleaned_messages
    ).select("row_no", "path", "cleaned_body")


def mailbox_yield(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """For each mailbox, how many files survive parsing and cleaning and how many tokens and chunks they give."""
    accepted = isnull("reason")
    return (
        parse_and_validate_files(_read_mail_files(spark, data_dir))
        .withColumn("n", count_tokens(when(accepted, col("cleaned_body"))))
        .groupBy(substring_index("path", "/", 1).alias("mailbox"))
        .agg(
            count("*").alias("n_files"),
            count("payload").alias("n_parsed"),
            count_if(accepted).alias("n_accepted"),
            F.sum("n").alias("n_tokens"),
            F.sum(when(accepted, windows.count(col("n"))).otherwise(0)).alias(
                "n_chunks"
            ),
        )
    )
