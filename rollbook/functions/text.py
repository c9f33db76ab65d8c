"""Strict parsing, matching and normalization of string columns."""

from __future__ import annotations

from datetime import date, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

_INTEGER = "-?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check that the entire value matches the pattern. Nulls and trailing newlines do not match."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def strict_cast(text: Column, sql_type: str) -> Column:
    """Cast text to string, int, date or timestamp_ntz, returning null for malformed values.

    Spark's casts also accept '2025', ' 7 ' or a timestamp with a time zone, turning bad input into
    plausible values, so the format is validated first. Casting to date drops any time component.
    """
    if sql_type == "string":
        return text
    if sql_type == "int":
        return when(matches_fully(text, _INTEGER), text.try_cast("int"))
    timestamp = when(
        matches_fully(text, f"{_DATE}(?:[T ]{_TIME})?"), text.try_cast("timestamp_ntz")
    )
    return timestamp.cast(sql_type)


def timestamp_literal(value: datetime | date | str) -> Column:
    """Return a timestamp_ntz literal. Plain `F.lit` would shift it by the system time zone."""
    return lit(datetime.fromisoformat(str(value)).isoformat()).cast("timestamp_ntz")


def file_name(path_col: str) -> Column:
    """Extract the file name (the part after the last slash) from a path column."""
    return substring_index(path_col, "/", -1)


def normalized_id(column: str) -> Column:
    """Trim an ID and uppercase its ASCII letters."""
    return translate(trim(column), ascii_lowercase, ascii_uppercase)


def normalized_name(column: str) -> Column:
    """Trim a name, collapse repeated spaces and lowercase its ASCII letters."""
    collapsed = regexp_replace(trim(column), " {2,}", " ")
    return translate(collapsed, ascii_uppercase, ascii_lowercase)
