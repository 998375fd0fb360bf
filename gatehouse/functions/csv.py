"""Parsing and serialization for the CSV dialect of the source files.

Fields are comma-separated. A field that starts with a quote is quoted: embedded quotes are doubled,
and the closing quote must be followed by a comma or the end of the record. Other quotes are literal.
Regexes are used because Spark's `from_csv` silently repairs malformed quoting that the quality gate must detect.
They never backtrack into a field, so matching takes linear time and cannot overflow the stack on long input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.text import matches

# Options for Spark's CSV writer, which by default would escape with backslashes and trim values.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_UNQUOTED_TEXT = r"(?>[^,]*)"

# Matches one field and its comma. On malformed quoting, captures the rest of the record, including the final comma.
_NEXT_FIELD = rf'(?s)((?:"{_QUOTED_TEXT}"|(?!"){_UNQUOTED_TEXT})(?=,)|.+),?'

# Splitting a file into records tolerates text after a closing quote; the quality gate reports it later.
_UNCLOSED_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT},)*+"{_QUOTED_TEXT}'


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields. A field with malformed quoting becomes null and ends the array."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def field_count(fields: Column) -> Column:
    """Count the fields returned by `split_record`, or return null if the quoting was malformed."""
    return F.when(F.isnotnull(F.element_at(fields, -1)), F.array_size(fields))


def ends_inside_quotes(text: Column) -> Column:
    """Check whether `text` ends inside a quoted field. It must start at a record boundary."""
    return text.contains('"') & matches(text, _UNCLOSED_QUOTE)


def join_record(columns: Iterable[str]) -> Column:
    """Serialize the columns as a CSV record, writing nulls as empty fields."""
    return F.to_csv(F.struct(*columns), DIALECT)


def _unquote(piece: Column) -> Column:
    unescaped = F.replace(
        piece.substr(F.lit(2), F.length(piece) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(~piece.startswith('"'), piece).when(piece.endswith('"'), unescaped)
