"""Parse raw string fields into typed values. Invalid input returns null unless documented otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnull,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    substring,
    trim,
    try_divide,
    upper,
    when,
)

# Strings that represent missing values in raw extracts.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Unicode whitespace plus the four ASCII separators. Java's \s covers only six of these characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

INTEGER_TEXT = r"\A *+[+-]?\d++ *+\z"
NUMBER_TEXT = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIME_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?\z"


def is_missing(text: Column) -> Column:
    return isnull(text) | text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_MARKERS), text)


def text_or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Surrounding whitespace is not allowed."""
    return when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double."""
    # The cast validates the format, but on its own would also accept Infinity, 1d, hex digits or tabs.
    return when(text.rlike(r"\A *[0-9.eE+-]+ *\z"), text.try_cast("double"))


def to_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as ``timestamp_ntz``, allowing a space separator and fractional seconds."""
    return when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def to_time_or_fail(text: Column) -> Column:
    """Strict ``to_time`` for loads without a quarantine: missing values return null, invalid ones fail the job."""
    parse_error = raise_error(concat(lit("Not a date and time: "), text))
    return when(~is_missing(text), coalesce(to_time(text), parse_error))


def normalize_code(text: Column) -> Column:
    """Trim an area code. It remains a string, so ``008`` keeps its leading zeros and differs from ``8``."""
    trim_pattern = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
    return nullif(regexp_replace(null_if_missing(text), trim_pattern, ""), lit("nan"))


def block_key(block: Column) -> Column:
    """Normalize a street block into a trimmed, uppercase join key."""
    return upper(trim(null_if_missing(block)))


def percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator, denominator) * 100


def snippet(text: Column, length: int = 200) -> Column:
    """Truncate text to ``length`` characters for display, always appending ``...``."""
    return concat(substring(text_or_empty(text), 1, length), lit("..."))
