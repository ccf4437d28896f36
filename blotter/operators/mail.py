"""Parse a table of mail files (``path``, ``content``) into message tables. Everything runs in the scan stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, when

from blotter.functions import messages
from blotter.functions.cleaning import clean_body, is_blank, squash_white_space
from blotter.operators.columns import with_columns_once

HEADERS = {"date_header": "Date", "from_header": "From", "to_header": "To"}
MIN_CLEANED_CHARS = 10


def with_headers(files: DataFrame) -> DataFrame:
    """Return each file's ``n_bytes``, decoded ``file_text`` and raw headers, or nulls if it is unreadable."""
    return (
        files.select(
            "path", length("content").cast("bigint").alias("n_bytes"), "content"
        )
        .withColumn("file_text", messages.decode_text(col("content")))
        .withColumn("header_lines", messages.header_lines(col("file_text")))
        .withColumns(
            {
                column: messages.header_value(col("header_lines"), name)
                for column, name in HEADERS.items()
            }
        )
        .drop("content")
    )


def parse_messages(files: DataFrame) -> DataFrame:
    """Extract each file's headers and ``payload``: the message body, or the first part's body if multipart.

    Files without a payload get a rejection ``reason``: ``unreadable``, or ``nested_part`` if the
    first part is itself multipart or an embedded message.
    """
    content_type = col("content_type")
    body = col("body")
    part = col("part")
    first_part = when(messages.has_main_type(content_type, "message"), body).when(
        messages.has_main_type(content_type, "multipart"),
        messages.first_part(body, messages.boundary(content_type)),
    )
    part_type = messages.header_value(messages.header_lines(part), "Content-Type")
    payload = when(part.isNull(), body).when(
        ~messages.has_main_type(part_type, "multipart", "message"),
        messages.body_text(part),
    )
    message_parts = (
        with_headers(files)
        .withColumn(
            "content_type", messages.header_value(col("header_lines"), "Content-Type")
        )
        .withColumn("body", messages.body_text(col("file_text")))
        .withColumn("part", first_part)
    )
    reason = when(isnull("n_bytes"), "unreadable").when(
        isnull("payload"), "nested_part"
    )
    parsed = with_columns_once(message_parts, payload=payload)
    return parsed.select("path", "n_bytes", *HEADERS, "payload", reason.alias("reason"))


def clean_and_validate_messages(
    parsed: DataFrame, min_chars: int = MIN_CLEANED_CHARS
) -> DataFrame:
    """Add ``cleaned_body`` and flag bodies shorter than ``min_chars`` as ``empty_body`` or ``too_short``."""
    rejection_reason = when(is_blank(col("payload")), "empty_body").otherwise(
        "too_short"
    )
    return with_columns_once(
        parsed, cleaned_body=clean_body(col("payload"))
    ).withColumn(
        "reason",
        coalesce("reason", when(length("cleaned_body") < min_chars, rejection_reason)),
    )


def select_basic_messages(parsed: DataFrame) -> DataFrame:
    """Select the headers and uncleaned ``body``, collapsed to one line, of each message with a payload."""
    body = squash_white_space(col("payload")).alias("body")
    return parsed.filter(isnotnull("payload")).select("path", *HEADERS, body)


def select_accepted_messages(validated: DataFrame) -> DataFrame:
    return validated.filter(isnull("reason")).select("path", *HEADERS, "cleaned_body")


def skipped_files(validated: DataFrame) -> DataFrame:
    """Return the files rejected by ``parse_messages`` or ``clean_and_validate_messages``, with the reason."""
    return validated.filter(isnotnull("reason")).select("path", "reason", "n_bytes")


def cleaned_bodies(archive: DataFrame, min_chars: int = MIN_CLEANED_CHARS) -> DataFrame:
    """Clean the ``body`` of pre-parsed messages, keeping those whose ``cleaned_body`` has at least ``min_chars``."""
    cleaned = with_columns_once(archive, cleaned_body=clean_body(col("body")))
    return cleaned.filter(length("cleaned_body") >= min_chars)
