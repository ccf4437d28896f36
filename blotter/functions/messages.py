"""Email parsing expressions that run in the JVM. No header unfolding or transfer decoding is applied."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    decode,
    encode,
    find_in_set,
    get,
    is_valid_utf8,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    try_make_timestamp_ntz,
    when,
)

# The well-formed UTF-8 sequences of two to four bytes (RFC 3629, section 4).
_MULTIBYTE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)

# The leading header block: "name:value" lines, their indented continuations and mbox envelope lines.
_HEADER_LINES = r"\A(?:(?:[!-9;-~]*+:|[ \t]|From )[^\n]*\n?)*+"

_QUOTED_TEXT = r'(?:[^"\\]++|\\.)*+'
_BOUNDARY = rf'(?is)\A(?:(?:[^;"]++|"{_QUOTED_TEXT}")++|;(?!\s*+boundary\s*+=))*+;\s*+boundary\s*+=\s*+'

# Only attempt a match at the start of a word or the end of the previous match, which keeps the scan linear.
_ADDRESS = r"(?:\G|(?<![A-Za-z0-9._+-]))[A-Za-z0-9._+-]++@[A-Za-z0-9.-]++"

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_DATE = (
    rf"(?is)\A\s*+(?:[a-z]++,\s*+)?(\d\d?)\s++({'|'.join(_MONTHS)})\s++(?!0000)(\d{{4}})"
    r"\s++(\d\d):(\d\d):([0-5]\d)\s++([+-])([01]\d|2[0-3])([0-5]\d).*"
)


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes and normalizing line endings to LF."""
    text = content.cast("string")
    # Latin-1 maps bytes to characters one to one, so a regex can filter out the invalid bytes.
    sanitized = regexp_replace(
        decode(content, "ISO-8859-1"),
        rf"(?=[\x80-\xFF])(?:({_MULTIBYTE})|(?s:.))",
        "$1",
    )
    valid_text = when(is_valid_utf8(text), text).otherwise(
        encode(sanitized, "ISO-8859-1").cast("string")
    )
    return replace(replace(valid_text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def header_lines(message: Column) -> Column:
    """Extract the header block of a decoded message or MIME part, or an empty string if there is none."""
    return regexp_extract(message, _HEADER_LINES, 0)


def body_text(message: Column) -> Column:
    """Return the text after the header block, excluding one blank separator line."""
    return regexp_replace(message, rf"{_HEADER_LINES}\n?", "")


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first ``name`` header (case-insensitive) with folding preserved, or null if absent."""
    pattern = rf"(?imd)^{re.escape(name)}:[ \t]*+([^\n]*(?:\n[ \t][^\n]*)*+)"
    return get(regexp_extract_all(headers, lit(pattern)), 0)


def has_main_type(content_type: Column, *main_types: str) -> Column:
    """Check whether a Content-Type value has one of the given main types, such as ``multipart``."""
    is_match = content_type.rlike(
        rf"(?i)\A\s*+(?:{'|'.join(main_types)})/[^/;]*+(?:;|\z)"
    )
    return coalesce(is_match, lit(False))


def boundary(content_type: Column) -> Column:
    """Extract and unquote the boundary parameter of a Content-Type value, or return null if absent."""
    quoted, unquoted = (
        get(regexp_extract_all(content_type, lit(_BOUNDARY + value_pattern)), 0)
        for value_pattern in (f'"({_QUOTED_TEXT})"', "([^;]*+)")
    )
    value = coalesce(regexp_replace(quoted, r'\\(["\\])', "$1"), unquoted)
    return regexp_replace(value, r"(?<!\s)\s++\z", "")


def first_part(body: Column, separator: Column) -> Column:
    """Extract the first MIME part, up to the next boundary or the end of the body. Null if no boundary line exists."""
    escaped_separator = regexp_replace(separator, r"\p{Punct}", r"\\$0")
    boundary_pattern = concat(
        lit("(?md)^--"), escaped_separator, lit(r"(?:--)?[ \t]*+(?:\n|\z)")
    )
    return regexp_replace(get(split(body, boundary_pattern, 3), 1), r"\n\z", "")


def addresses(header: Column) -> Column:
    """Extract the distinct, lowercased email addresses from a header, in order of appearance."""
    return array_distinct(
        transform(regexp_extract_all(header, lit(_ADDRESS), 0), lower)
    )


def first_address(header: Column) -> Column:
    return lower(regexp_substr(header, lit(_ADDRESS)))


def sent_at(date_header: Column) -> Column:
    """A Date header like ``Tue, 4 Mar 2025 09:15:00 -0400`` as a zone-less UTC time; null if unreal."""

    def to_utc(fields: Column) -> Column:
        day, year, hour, minute, second, offset_hours, offset_minutes = (
            fields[i].cast("int") for i in range(1, 8)
        )
        month = find_in_set(lower(fields[0]), lit(",".join(_MONTHS)))
        local_time = try_make_timestamp_ntz(year, month, day, hour, minute, second)
        return local_time - make_dt_interval(hours=offset_hours, mins=offset_minutes)

    normalized = when(
        date_header.rlike(_DATE),
        regexp_replace(date_header, _DATE, "$2 $1 $3 $4 $5 $6 $7$8 $7$9"),
    )
    # Bind the split fields to a lambda variable so the header is matched once instead of once per field.
    return transform(array(split(normalized, " ")), to_utc)[0]
