"""Date and timestamp parsing for the source formats. Unparseable values become null.

Supported formats are `YYYY-MM-DD`, `MM/DD/YYYY`, and `YYYY-MM-DD[T ]HH:MM:SS` with optional fractional seconds
and UTC offset. The format is validated first, because Spark's cast also accepts bare years and time zone names.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.text import matches

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO = rf" *{_YEAR}-\d\d-\d\d(?:{_TIME_OF_DAY}(?:{_ZONE})?)? *"
_MONTH_FIRST = rf" *(\d\d)/(\d\d)/({_YEAR}) *"


def wall_clock(text: Column) -> Column:
    """Parse a local timestamp, ignoring any UTC offset."""
    reordered = F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")
    iso = F.when(matches(text, _ISO), F.substring_index(text, "Z", 1)).when(
        matches(text, _MONTH_FIRST), reordered
    )
    return iso.try_cast("timestamp_ntz")


def calendar_day(text: Column) -> Column:
    return wall_clock(text).cast("date")


def utc_instant(text: Column) -> Column:
    """Parse a timestamp and convert it to UTC. Values without an offset are assumed to be UTC."""
    offset_text = F.when(
        ~text.endswith("Z") & text.contains(":"),
        F.regexp_substr(text, F.lit(r"[+-]\d\d:\d\d")),
    )
    offset = F.coalesce(
        offset_text.try_cast("interval hour to minute"),
        F.expr("INTERVAL '0:00' HOUR TO MINUTE"),
    )
    return wall_clock(text) - offset


def ends_before_start(start: Column, stop: Column) -> Column:
    """Return true if both timestamps are valid and `stop` is earlier than `start` in UTC.

    Nearly all pairs share a lexicographically sortable format and are already in order, so they skip parsing.
    """
    same_format = (_is_utc_seconds_format(start) & _is_utc_seconds_format(stop)) | (
        _is_iso_date_format(start) & _is_iso_date_format(stop)
    )
    skip_parsing = F.isnull(stop) | ((start <= stop) & same_format)
    return F.when(skip_parsing, False).otherwise(utc_instant(stop) < utc_instant(start))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that puts later timestamps first, for mixed ascending and descending orderings."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - timestamp


def utc_now() -> Column:
    """Return the current UTC timestamp as a literal, so all writes and task retries see the same value."""
    return F.lit(f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}").cast(
        "timestamp_ntz"
    )


def _is_utc_seconds_format(text: Column) -> Column:
    """Check for the `YYYY-MM-DDTHH:MM:SSZ` format, assuming the string is parseable."""
    return (F.octet_length(text) == 20) & text.endswith("Z") & text.contains("T")


def _is_iso_date_format(text: Column) -> Column:
    """Check for the `YYYY-MM-DD` format, assuming the string is parseable."""
    return (F.octet_length(text) == 10) & text.contains("-")
