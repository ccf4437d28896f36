"""Write pages to WARC archives with payload deduplication, and read the archive inventory."""

from __future__ import annotations

from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    min_by,
    regexp_replace,
    sha1,
    sha2,
    translate,
    when,
)

from blotter.functions.values import text_or_empty
from blotter.llm.frames import let, deduplicate_by_id
from blotter.llm.warc_source import read_warc, write_warc
from blotter.operators.skew import join_lookup

PAGE_ID_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each ``(page_id, url, html)`` row, with the UTF-8 encoded HTML as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written
    as a ``response`` and the rest as ``revisit`` records that refer to it. All other pages are responses.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and long pages are not truncated.
    Rows are deduplicated by id, keeping the greatest HTML value. Revisits never refer to a page with a null id.
    Extra columns are ignored, and empty input produces an empty directory.
    """
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        coalesce("url", lit("about:blank")).alias("url"),
        text_or_empty(col("html")).cast("binary").alias("payload"),
    )
    # SHA-1 has known collisions, so compare payloads by SHA-256.
    pages = pages.withColumn("content", sha2("payload", 256))
    originals = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min("page_id").alias("first_id"),
            min_by("url", "page_id").alias("first_url"),
            expr("count(*) AS n"),
        )
        .filter("n > 1 AND first_id IS NOT NULL")
    )
    is_revisit = isnotnull("first_id") & ~col("page_id").eqNullSafe(col("first_id"))
    extra_headers = {
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first_url")),
    }
    records = join_lookup(pages, originals, "content").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), sha1_base32(col("payload"))).alias("payload_digest"),
        when(is_revisit, _record_id("first_id")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values())).alias(
            "headers"
        ),
        format_string(_HTTP_HEAD, length("payload")).cast("binary").alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return the payload size, payload digest and record type of each page written by ``archive_pages``.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored bytes; a revisit uses the bytes of the
    page it ``refers_to``. ``intact`` is true if the computed digest matches the one in the page's own header.
    """
    page_id = col("headers")[PAGE_ID_HEADER.lower()].cast("long")
    responses = read_warc(spark, path, "record_type = 'response'").select(
        col("record_id").alias("response_id"),
        page_id.alias("response_page"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(col("payload")).alias("digest"),
    )
    records = read_warc(
        spark, path, "record_type IN ('response', 'revisit')", payloads=False
    )
    records = records.withColumn("response_id", coalesce("refers_to", "record_id"))
    return join_lookup(
        records.withColumn("page_id", page_id), responses.distinct(), "response_id"
    ).select(
        "page_id",
        "payload_bytes",
        col("digest").alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("response_page")).alias("refers_to"),
        col("payload_digest")
        .eqNullSafe(concat(lit("sha1:"), "digest"))
        .alias("intact"),
    )


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 of binary data in uppercase Base32, encoding every ten hex digits as eight characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(hex_digest.substr(pos, 10), 16, 32), 8, "0")
                for pos in range(1, 41, 10)
            )
        )

    return translate(
        let(sha1(data), hex_to_base32),
        (digits + ascii_uppercase)[:32],
        ascii_uppercase + "234567",
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so task retries write the same id and a revisit can derive its original's id."""
    digest = md5(concat_ws(":", page_id_col, "content"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
