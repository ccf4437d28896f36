"""Test WARC I/O with generated and hand-built archives. All records, including the corrupt ones, are synthetic."""

import gzip
import io
import zlib
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from blotter.llm.warc_records import format_record, read_records, read_records_between
from blotter.llm.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from blotter.llm.web_archive import read_archive_inventory, archive_pages
from tests.helpers import (
    assert_same_rows,
    fail_first_attempt,
    physical_plan,
    table_to_rows,
    write_tree,
)
from tests.llm.samples import PAGE_SCHEMA, make_dataframe


def record(block: bytes, *lines: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *lines, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


HTTP_HEAD = b"HTTP/1.1 200 OK\r\n\r\n"
RECORDS = [
    record(
        b"software: hand", "WARC-Type: warcinfo", "Note: one", "\ttwo", "note: three"
    ),
    record(
        HTTP_HEAD + b"a\r\n\r\nb",
        "WARC-Type: response",
        "WARC-Target-URI: http://a/",
        "Content-Type: application/http",
    ),
    record(b"", "warc-type: revisit", "WARC-Target-URI: http://b/"),
    record(
        record(b"inner", "WARC-Type: response"),
        "WARC-Type: resource",
        "WARC-Target-URI: ftp://c/",
    ),
]
ARCHIVES = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "deep/whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


def test_plain_and_gzipped_archives_return_same_records(spark, tmp_path):
    hidden_files = {"_SUCCESS": b"junk", "deep/_temporary/half.warc": b"junk"}
    records = read_warc(
        spark,
        write_tree(tmp_path / "_a b", {**ARCHIVES, **hidden_files, "empty.warc": b""}),
    )
    expected = [
        ("warcinfo", None, "one two, three", None, b"software: hand"),
        ("response", "http://a/", None, HTTP_HEAD, b"a\r\n\r\nb"),
        ("revisit", "http://b/", None, None, b""),
        ("resource", "ftp://c/", None, None, record(b"inner", "WARC-Type: response")),
    ]
    assert_same_rows(
        records.select(
            "record_type", "target_uri", "headers.note", "http_head", "payload"
        ),
        expected * 3,
    )


@pytest.mark.parametrize(
    ("where", "types"),
    [
        ("target_uri != 'http://a/' AND content_length > 0", ["resource"]),
        (
            "target_uri LIKE 'http%' AND record_type NOT IN ('revisit', 'request')",
            ["response"],
        ),
        ("target_uri IS NULL OR length(payload) = 0", ["warcinfo", "revisit"]),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(spark, tmp_path, where, types):
    records = read_warc(spark, write_tree(tmp_path, ARCHIVES) + "/plain.warc", where)
    assert [row.record_type for row in records.collect()] == types
    assert ("Filter " in physical_plan(records)) == ("payload" in where)


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    records = read_warc(spark, write_tree(tmp_path, ARCHIVES) + "/plain.warc").select(
        "record_type"
    )
    union_df = records.filter("record_type = 'response'").union(
        records.filter("record_type = 'revisit'")
    )
    assert table_to_rows(union_df) == [("response",), ("revisit",)]
    assert records.count() == 4


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        format_record(
            [("WARC-Type", "resource")], Random(0).randbytes(100_000), level=1
        )
    )
    corrupt_record[50_000:50_100] = bytes(100)
    valid_record = format_record([("WARC-Type", "metadata")], b"fine", level=1)
    reader = WarcReader(
        write_tree(tmp_path, {"a.warc.gz": bytes(corrupt_record) + valid_record}),
        StructType.fromDDL(SCHEMA),
        1,
    )
    [partition] = reader.partitions()
    with pytest.raises(ValueError, match="a.warc.gz"):
        list(reader.read(partition))
    assert not reader.pushFilters([datasource.EqualTo(("record_type",), "metadata")])
    assert [batch["payload"].to_pylist() for batch in reader.read(partition)] == [
        [b"fine"]
    ]


def test_corrupt_byte_is_detected_at_any_block_length():
    for n_bytes in range(2000, 3100):
        corrupt_record = format_record([], b"x" * n_bytes, level=0).replace(
            b"xxx", b"xyx", 1
        )
        with pytest.raises(zlib.error):
            next(read_records(io.BytesIO(corrupt_record))).read_block()


def test_small_files_share_a_partition(spark, tmp_path):
    input_dir = write_tree(
        tmp_path,
        {
            name: bytes(size)
            for name, size in {"a": 500, "b": 60, "c": 30, "d": 20}.items()
        },
    )
    partitions = WarcReader(
        input_dir, StructType.fromDDL(SCHEMA), partition_bytes=100
    ).partitions()
    assert [
        [split.path[-1] for split in partition.value] for partition in partitions
    ] == [["a"], ["b", "c"], ["d"]]


def read_records_in_splits(archive: bytes, split_bytes: int) -> list[tuple[int, bytes]]:
    ranges = pairwise([*range(0, len(archive), split_bytes), len(archive)])
    file = io.BytesIO(archive)
    return [
        (rec.offset, rec.read_block())
        for bounds in ranges
        for rec in read_records_between(file, *bounds)
    ]


@pytest.mark.parametrize("n_bytes", [997, 20_000, 150_000])
@pytest.mark.parametrize("level", [0, 1])
def test_splits_return_each_record_once_and_ignore_nested_archive_records(
    level, n_bytes
):
    rng = Random(0)
    nested_members = [gzip.compress(record(rng.randbytes(4000))) for _ in range(40)]
    blocks = [
        b"",
        b"".join(nested_members),
        *(rng.randbytes(3000) for _ in range(30)),
        nested_members[0],
    ]
    for archive in (
        b"".join(format_record([], block, level) for block in blocks),
        b"".join(gzip.compress(record(block), level) for block in blocks),
        gzip.compress(b"".join(map(record, blocks)), level),
    ):
        actual = read_records_in_splits(archive, n_bytes)
        assert [block for _, block in actual] == blocks
        assert actual == read_records_in_splits(archive, len(archive))


def test_split_can_end_at_any_byte_offset():
    archive = ARCHIVES["members.warc.gz"]
    assert read_records_in_splits(archive, 1) == read_records_in_splits(
        archive, len(archive)
    )


def test_corrupt_gzip_member_at_split_start_raises():
    first, second, *rest = map(gzip.compress, RECORDS)
    with pytest.raises(ValueError, match="told apart"):
        read_records_in_splits(
            b"".join([first, bytes(3), second[3:], *rest]), len(first)
        )


def test_large_archive_is_read_by_multiple_tasks(spark, tmp_path):
    members = (
        format_record(
            [("WARC-Record-ID", str(n))], Random(n).randbytes(20_000), level=1
        )
        for n in range(200)
    )
    records = read_warc(
        spark, write_tree(tmp_path, {"large.warc.gz": b"".join(members)})
    )
    rows = (
        records.selectExpr(
            "int(record_id) AS n", "payload", "spark_partition_id() AS task"
        )
        .sort("n")
        .collect()
    )
    assert [row.payload for row in rows] == [
        Random(n).randbytes(20_000) for n in range(200)
    ]
    assert len({row.task for row in rows}) == 4


@pytest.mark.parametrize(
    "content",
    [*ARCHIVES.values(), format_record([], Random(0).randbytes(50_000), level=1)],
)
def test_truncated_archive_raises_even_if_no_block_is_read(content):
    with pytest.raises((ValueError, zlib.error)):
        list(read_records(io.BytesIO(content[:-12])))


def test_non_strict_read_reports_corrupt_records_and_continues(spark, tmp_path):
    members = [
        format_record(
            [("WARC-Record-ID", str(n))], Random(n).randbytes(30_000), level=1
        )
        for n in range(12)
    ]
    members[2] = members[2][:9000] + bytes(50) + members[2][9050:]
    members[7] = bytes(3) + members[7][3:]
    files = {
        "holes.warc.gz": b"".join(members),
        "cut.warc": b"".join(RECORDS)[:-12],
        "junk.warc.gz": b"junk",
    }
    input_dir = write_tree(tmp_path, files)
    records = read_warc(spark, input_dir, strict=False).selectExpr(
        "substring_index(file, '/', -1)", "int(record_id)", "damage IS NOT NULL"
    )
    valid_rows = [("holes.warc.gz", n, False) for n in range(12) if n not in (2, 7)] + [
        ("cut.warc", None, False)
    ] * 3
    assert_same_rows(
        records, valid_rows + [(name, None, True) for name in (*files, "holes.warc.gz")]
    )
    assert table_to_rows(
        read_warc(spark, input_dir, "record_id = '8'", strict=False).select("record_id")
    ) == [("8",)]


def test_non_strict_split_read_returns_no_duplicate_or_spurious_records(
    spark, tmp_path
):
    blocks = [Random(n).randbytes(20_000) for n in range(120)]
    archive = b"".join(gzip.compress(record(block), 1) for block in blocks)
    for offset in range(
        len(archive) // 3 - 50_000, len(archive) // 3 + 100_000, 25_000
    ):
        input_dir = write_tree(
            tmp_path / str(offset),
            {"a.warc.gz": archive[:offset] + bytes(9) + archive[offset + 9 :]},
        )
        reader = WarcReader(
            input_dir,
            StructType.fromDDL("payload binary, damage string"),
            partition_bytes=1,
        )
        rows = [
            row
            for partition in reader.partitions()
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
        payloads = [row["payload"] for row in rows if not row["damage"]]
        assert (
            len(blocks) - 5
            <= len(set(payloads) & set(blocks))
            == len(payloads)
            < len(rows)
        )


def test_task_retries_write_no_duplicates_and_output_is_standard_gzip(spark, tmp_path):
    records = spark.range(0, 50, numPartitions=2).selectExpr(
        "'resource' AS record_type", "binary(string(id)) AS payload"
    )
    write_warc(fail_first_attempt(records), str(tmp_path), file_bytes=1000)
    files = list(tmp_path.glob("part-*.warc.gz"))
    assert len(files) > 2
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == 50
    )
    assert sorted(
        int(row.payload) for row in read_warc(spark, str(tmp_path)).collect()
    ) == list(range(50))


def test_small_payloads_and_null_or_duplicate_ids(spark, tmp_path):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (None, "u", "abc"),
        *[(None, "u", "xyz")] * 2,
    ]
    archive_pages(
        make_dataframe(spark, pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    assert_same_rows(
        read_archive_inventory(spark, str(tmp_path)).select(
            "page_id", "record_type", "refers_to"
        ),
        [
            *((page_id, "response", None) for page_id in (1, 2, 3, None, None)),
            (None, "revisit", 3),
        ],
    )
