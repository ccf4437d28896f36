"""Spark data source for WARC archives.

Small files are packed into shared partitions, and large gzipped files are split across several. Predicates on the
record type and other headers are pushed down to the reader, which skips decoding the payloads of filtered records.
Paths can be local or URIs for any file system PyArrow supports, such as HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import operator
import re
import uuid
import zlib
from collections.abc import Generator, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.frames import compute_group_count
from blotter.llm.warc_records import (
    Record,
    format_record,
    find_next_member,
    read_records_between,
)
from blotter.operators.columns import add_codegen_barrier
from blotter.session import ship_package
from blotter.sources.files import SharedPath, resolve_arrow_path

# WARC headers exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = f"""{", ".join(f"{name} string" for name in HEADER_COLUMNS)}, content_length long,
    headers map<string, string>, file string, offset long"""
SCHEMA = f"{HEADER_SCHEMA}, http_head binary, payload binary"
CORRUPT_RECORD_TYPE = "damage"

PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 1 << 20
_BLOCK_COLUMNS = ("http_head", "payload")
_COMPRESSION_LEVEL = 1
_MAX_CONCURRENT_RENAMES = 32
_BATCH_ROWS = 2048
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_HIDDEN = re.compile(r"(^|/)[_.]")
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read the records matching ``where`` from an archive, or recursively from a directory; see ``SCHEMA``.

    Missing headers are null. An HTTP record's block is split into ``http_head`` and the raw ``payload``; any other
    block goes entirely into ``payload``. If ``payloads`` is false, both columns are omitted and no blocks are
    read. Files and directories whose names start with ``_`` or ``.`` are skipped.

    If ``strict`` is true, a corrupt archive fails the job. Otherwise a ``damage`` column is added, and unreadable
    data produces a row with only ``damage``, ``file`` and the last ``offset`` reached. ``where`` also applies to
    these rows. For archives gzipped per record, reading resumes after the corruption, though records in the
    preceding 64 KB may also be lost. For other archives, reading stops there.
    """
    _register(spark)
    location = SharedPath(spark, path)
    bytes_per_core = (
        location.files_and_bytes()[1] // spark.sparkContext.defaultParallelism
    )
    schema = SCHEMA if payloads else HEADER_SCHEMA
    reader = spark.read.format(WarcDataSource.name()).schema(
        schema if strict else f"{schema}, {CORRUPT_RECORD_TYPE} string"
    )
    records = reader.option(
        "partitionBytes", min(PARTITION_BYTES, bytes_per_core)
    ).load(location.uri)
    # Spark 4.1 keeps one set of pushed filters per loaded source and applies it to every later use of that source.
    # The barrier ensures that only ``where``, which all uses share, is pushed down to the reader.
    return add_codegen_barrier(records.where(where))


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Append archives of about ``file_bytes`` each to a directory, committing them only after all tasks succeed.

    ``records`` may contain any of ``HEADER_COLUMNS``, a map of additional ``headers``, ``http_head`` and ``payload``.
    Null headers are omitted, null payloads are written as empty, and other columns are ignored.
    """
    spark = records.sparkSession
    _register(spark)
    writer = records.write.format(WarcDataSource.name()).option("fileBytes", file_bytes)
    writer.mode("append").save(SharedPath(spark, path).uri)


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(datasource.DataSource):
    """The ``warc`` format. Supports the ``partitionBytes`` read option and the ``fileBytes`` write option."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", PARTITION_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever added; use the mode 'append'")
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", FILE_BYTES))
        )


class _FileSplit(NamedTuple):
    """The byte range ``[start, end)`` of a file."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


class WarcReader(datasource.DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._wants_block = any(name in schema.names for name in _BLOCK_COLUMNS)
        self._conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack file splits into partitions, largest first."""
        splits = chain.from_iterable(map(self._splits, _list_archives(self._path)))
        groups = [[]]
        remaining_bytes = self._partition_bytes
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if split.size > remaining_bytes and groups[-1]:
                groups.append([])
                remaining_bytes = self._partition_bytes
            groups[-1].append(split)
            remaining_bytes -= split.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _splits(self, file: fs.FileInfo) -> list[_FileSplit]:
        """Split a gzipped archive evenly. Uncompressed archives aren't splittable: payloads can look like records."""
        max_split_bytes = max(self._partition_bytes, _MIN_SPLIT_BYTES)
        n_splits = (
            compute_group_count(file.size, max_split_bytes)
            if file.extension == "gz"
            else 1
        )
        return [
            _FileSplit(file.path, *bounds)
            for bounds in pairwise(
                file.size * i // n_splits for i in range(n_splits + 1)
            )
        ]

    def _rows(self, split: _FileSplit) -> Iterator[dict[str, Any]]:
        path, start, end = split
        with io.BufferedReader(
            resolve_arrow_path(self._path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            while start is not None:
                start = yield from self._rows_until_damage(
                    file, _FileSplit(path, start, end)
                )

    def _rows_until_damage(
        self, file: BinaryIO, split: _FileSplit
    ) -> Generator[dict[str, Any], None, int | None]:
        """Yield rows up to the first corrupt record. Return the offset to resume from, or None if the split is done."""
        path, last_offset, end = split
        try:
            for record in read_records_between(file, split.start, end):
                last_offset, row = record.offset, _build_header_row(record, path)
                if self._is_wanted(row):
                    if self._wants_block:
                        row.update(
                            zip(
                                _BLOCK_COLUMNS,
                                _split_block(record.read_block(), row["content_type"]),
                            )
                        )
                    yield row
            return None
        except (ValueError, zlib.error) as error:
            if CORRUPT_RECORD_TYPE not in self._schema.names:
                raise ValueError(
                    f"{path} is not a sound WARC archive: {error}"
                ) from error
            if self._is_wanted(
                row := {
                    "file": path,
                    "offset": last_offset,
                    CORRUPT_RECORD_TYPE: str(error),
                }
            ):
                yield row
            return (
                find_next_member(file, last_offset, end)
                if path.endswith(".gz")
                else None
            )

    def _is_wanted(self, row: dict[str, Any]) -> bool:
        return all(_evaluate_filter(condition, row) for condition in self._conditions)


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files. On commit, only files from task attempts that Spark accepted are renamed."""

    def __init__(self, path: str, file_bytes: int):
        self._path, self._file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, output_dir = resolve_arrow_path(self._path)
        filesystem.create_dir(output_dir)
        members = map(_format_row, _rows_of(iterator))
        names = []
        for first_member in members:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            staging_path = f"{output_dir}/.{names[-1]}"
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                n_bytes = file.write(first_member)
                while n_bytes < self._file_bytes and (member := next(members, None)):
                    n_bytes += file.write(member)
        return _StagedFiles(names)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, output_dir = resolve_arrow_path(self._path)
        filesystem.create_dir(output_dir)
        names = chain.from_iterable(message.names for message in messages)
        with ThreadPoolExecutor(
            _MAX_CONCURRENT_RENAMES
        ) as pool:  # Object store renames are copies and take seconds.
            list(
                pool.map(
                    lambda name: filesystem.move(
                        f"{output_dir}/.{name}", f"{output_dir}/{name}"
                    ),
                    names,
                )
            )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = resolve_arrow_path(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and not _HIDDEN.search(file.path.removeprefix(root))
    ]


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    )
    return is_supported and condition.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
        "file",
        "offset",
    )


def _evaluate_filter(condition: datasource.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a pushed filter using SQL three-valued logic: comparing a null returns None (unknown)."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row.get(condition.attribute[0])
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _build_header_row(record: Record, path: str) -> dict[str, Any]:
    headers = record.headers
    row = {column: headers.get(name.lower()) for column, name in HEADER_COLUMNS.items()}
    row.update(
        content_length=int(headers["content-length"]),
        headers=headers,
        file=path,
        offset=record.offset,
    )
    return row


def _split_block(block: bytes, content_type: str | None) -> tuple[bytes | None, bytes]:
    if not (content_type or "").lower().startswith("application/http"):
        return None, block
    end = _END_OF_HTTP_HEAD.search(block).end()
    return block[:end], block[end:]


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _format_row(row: dict[str, Any]) -> bytes:
    headers = {name.lower(): (name, value) for name, value in row.get("headers") or ()}
    headers.update(
        {
            name.lower(): (name, row[column])
            for column, name in HEADER_COLUMNS.items()
            if column in row
        }
    )
    headers.pop("content-length", None)
    block = b"".join(row.get(name) or b"" for name in _BLOCK_COLUMNS)
    return format_record(
        (header for header in headers.values() if header[1] is not None),
        block,
        _COMPRESSION_LEVEL,
    )
