"""String cleaning and missing-value detection."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders written by export tools. Checks treat them as missing; loads preserve them.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
_WHITE_SPACE = r"\p{IsWhite_Space}+"


def matches(value: Column, pattern: str) -> Column:
    """Check whether the entire value matches a Java regular expression."""
    return value.rlike(rf"\A(?:{pattern})\z")


def matches_glob(value: Column, glob: str) -> Column:
    """Check whether the entire value matches a glob. Only `*` (any string) and `?` (one character) are wildcards."""
    wildcards = {"*": ".*", "?": "."}
    return matches(
        value, "(?s)" + "".join(wildcards.get(char) or re.escape(char) for char in glob)
    )


def cleaned(value: Column) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null."""
    trimmed = F.trim(value)
    return F.when(trimmed != "", trimmed)


def cleaned_upper(value: Column) -> Column:
    return F.upper(cleaned(value))


def cleaned_lower(value: Column) -> Column:
    return F.lower(cleaned(value))


def is_missing(value: Column) -> Column:
    """Check whether the value is null, empty or exactly one of the `MISSING_MARKERS`."""
    return F.isnull(value) | value.isin("", *MISSING_MARKERS)


def is_blank(value: Column) -> Column:
    """Check whether the value is non-empty and contains only Unicode whitespace.

    Values that start with a visible ASCII character skip the regular expression.
    """
    return ((value < "!") | (value > "~")) & matches(value, _WHITE_SPACE)


def missing_as_null(value: Column) -> Column:
    return F.when(~is_missing(value), value)


def is_uuid(value: Column) -> Column:
    """Check whether the value is a UUID (8-4-4-4-12 hex digits, case-insensitive). Return false for null."""
    return F.isnotnull(value) & matches(value, _UUID)
