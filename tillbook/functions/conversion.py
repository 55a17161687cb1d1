"""Strict parsing of strings into the store's data types. Invalid input returns null."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, substring, when

from tillbook.functions import checks

ISO_DATE_FORMAT = "yyyy-MM-dd"
DAY_FIRST_FORMATS = ("dd-MM-yyyy", "dd/MM/yyyy")

# Required format per type. Spark's casts alone would also accept '1e3' or '2024-6-3 10:00'.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "decimal": r"[+-]?\d+(?:\.\d+)?",
    "date": rf"(?!0000){checks.ISO_DATE_PATTERN}",
}
_DATE_PARTS = ("yyyy", "MM", "dd")


def parse(text: Column, data_type: str) -> Column:
    """Cast the text to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return when(checks.matches(text, pattern), text.try_cast(data_type))


def matches_date_format(text: Column, date_format: str) -> Column:
    """Check that the text has the digit and separator layout of a format such as ``dd/MM/yyyy``."""
    if sorted(re.findall("y+|M+|d+|[A-Za-z]", date_format)) != sorted(_DATE_PARTS):
        raise ValueError(
            f"a date format is made of yyyy, MM, dd and separators: {date_format!r}"
        )
    return checks.matches(text, re.sub("[yMd]", r"\\d", re.escape(date_format)))


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a fully zero-padded date in the given format, returning null if it is invalid."""
    matches_format = matches_date_format(text, date_format)
    parts = [
        substring(text, date_format.index(part) + 1, len(part)) for part in _DATE_PARTS
    ]
    return when(matches_format, parse(concat_ws("-", *parts), "date"))
