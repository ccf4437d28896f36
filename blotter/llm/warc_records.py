"""Read and write WARC records (ISO 28500). Input may be plain or gzipped, and blocks are read lazily.

Each record is written as one gzip member, with the member's length in the conventional ``sl`` extra field.
Readers use that length to skip unneeded blocks without decompressing them.

A gzipped archive can be read from any offset by scanning for the next member boundary. Payloads may contain
embedded gzip members, but a deflate stored block holds at most 64 KB, so only top-level members can form a
longer contiguous chain.
"""

from __future__ import annotations

import io
import math
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAX_STORED_BYTES = 0xFFFF
# A gzip header with FEXTRA set, and the prefix of its only extra field: total length, subfield id and data length.
_MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")
_HEADER_BYTES = len(_MEMBER_START) + len(_SKIP_FIELD) + _UINT32_PAIR.size
_INFLATE_AHEAD = 1 << 10
_READ_AHEAD = 1 << 13
_SKIP_BYTES = 1 << 20
_ESCAPED_CONTROLS = {code: quote(chr(code)) for code in (*range(0x20), 0x7F)}


def format_record(
    headers: Iterable[tuple[str, str]], block: bytes, level: int
) -> bytes:
    """Serialize a record as a gzip member, percent-encoding control characters in headers to prevent injection."""
    lines = (f"{name}: {value}".translate(_ESCAPED_CONTROLS) for name, value in headers)
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    lengths = _UINT32_PAIR.pack(
        _HEADER_BYTES + len(deflated) + _UINT32_PAIR.size, len(record)
    )
    return b"".join(
        [
            _MEMBER_START,
            _SKIP_FIELD,
            lengths,
            deflated,
            _UINT32_PAIR.pack(zlib.crc32(record), len(record)),
        ]
    )


@dataclass
class Record:
    """A record with a lazily read block. Header names are lowercased; repeated headers are joined with commas."""

    offset: int
    headers: dict[str, str]
    _stream: BinaryIO
    _unread: int

    def read_block(self) -> bytes:
        """Read the content block. It can only be read once, before advancing to the next record."""
        block = self._read(self._unread)
        # Consume the trailing newlines, since the gzip checksum is only verified at the end of the member.
        while not self._stream.seekable() and self._stream.peek(1).startswith(
            (b"\r", b"\n")
        ):
            self._stream.read(1)
        return block

    def skip_block(self) -> None:
        if self._unread and self._stream.seekable():
            self._stream.seek(
                self._unread - 1, io.SEEK_CUR
            )  # Still read the last byte to detect truncation.
            self._unread = 1
        while self._unread:
            self._read(min(self._unread, _SKIP_BYTES))

    def _read(self, n_bytes: int) -> bytes:
        data = self._stream.read(n_bytes)
        if len(data) < n_bytes:
            raise ValueError(f"the record at byte {self.offset} is cut off")
        self._unread -= n_bytes
        return data


def read_records_between(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records of the gzip members that start in the byte range ``[start, end)``.

    Adjacent ranges yield each record exactly once. Each call verifies that the next range would start where it
    stopped, so even a malicious or corrupt archive raises an error instead of yielding incorrect records.
    """
    size = file.seek(0, io.SEEK_END)
    first_offset = _find_member(file, start, end, size) if start else 0
    if first_offset is None:
        return
    file.seek(first_offset)
    yield from read_records(file, end)
    stop_offset = file.tell()
    if _find_member(file, end, min(stop_offset + 1, size), size) != (
        stop_offset if stop_offset < size else None
    ):
        raise ValueError(f"the members after byte {end} can't be told apart")


def read_records(file: BinaryIO, end: float = math.inf) -> Iterator[Record]:
    """Yield records from a seekable archive, stopping at the first gzip member that starts at or after ``end``.

    A corrupt archive raises ``ValueError`` or ``zlib.error``.
    """
    while file.tell() < end and (header := file.read(_HEADER_BYTES)):
        offset = file.seek(-len(header), io.SEEK_CUR)
        if not header.startswith(_GZIP_MAGIC):
            yield from _iter_records(file)
        elif (
            header[3] & 4
            and header[len(_MEMBER_START) :].startswith(_SKIP_FIELD)
            and len(header) == _HEADER_BYTES
        ):
            if record := next(
                _iter_records(
                    io.BufferedReader(_GzipMemberReader(file), _INFLATE_AHEAD), offset
                ),
                None,
            ):
                yield record
            member_bytes, _ = _UINT32_PAIR.unpack(header[-_UINT32_PAIR.size :])
            file.seek(offset + max(member_bytes, 1) - 1)
            if not file.read(1):
                raise ValueError(f"the record at byte {offset} is cut off")
        else:
            yield from _iter_records(
                io.BufferedReader(_GzipMemberReader(file), _INFLATE_AHEAD), offset
            )


def find_next_member(file: BinaryIO, offset: int, end: int) -> int | None:
    """Find the next valid gzip member between ``offset`` and ``end``, to resume reading after corruption."""
    return _find_member(file, offset + 1, end, file.seek(0, io.SEEK_END))


def _find_member(file: BinaryIO, start: int, end: int, size: int) -> int | None:
    """Return the offset of the first top-level gzip member that starts in ``[start, end)``, or None."""
    for window_start in range(start, end, _SKIP_BYTES):
        file.seek(window_start)
        window = file.read(min(_SKIP_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1)
        for candidate in re.finditer(_GZIP_MAGIC, window):
            if _is_valid_member_chain(file, window_start + candidate.start(), size):
                return window_start + candidate.start()
    return None


def _is_valid_member_chain(file: BinaryIO, offset: int, size: int) -> bool:
    """Return whether consecutive valid members from ``offset`` reach EOF or exceed the maximum stored block size."""
    buffer = memoryview(bytearray(_MAX_STORED_BYTES))
    file.seek(offset)
    try:
        while file.tell() < min(offset + _MAX_STORED_BYTES + 1, size):
            member = _GzipMemberReader(file)
            while member.readinto(buffer):
                pass
    except (ValueError, zlib.error):
        return False
    return True


def _iter_records(
    stream: BinaryIO, member_offset: int | None = None
) -> Iterator[Record]:
    while version := stream.readline():
        if version.isspace():
            continue
        offset = (
            stream.tell() - len(version) if member_offset is None else member_offset
        )
        headers = _read_headers(stream) if version.startswith(b"WARC/") else {}
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"no record starts at byte {offset}")
        record = Record(offset, headers, stream, int(headers["content-length"]))
        yield record
        record.skip_block()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current offset. Once it is fully read, the file is positioned after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_AHEAD)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (data or compressed):
                raise ValueError("the last gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)
