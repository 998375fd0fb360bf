"""Test column functions against Python reference implementations, using handpicked and fuzzed inputs."""

import csv as python_csv
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from gatehouse.functions import csv, numbers, text, times
from tests.awkward import NUMBERS, TIMES
from tests.support import create_df, uuid

_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)?",
    re.ASCII,
)
_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    """Apply a column function to each string or pair of strings, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def apply(column_fn, inputs):
        rows = [
            dict(zip("ab", value if isinstance(value, tuple) else [value]))
            for value in inputs
        ]
        result_df = (
            create_df(spark, "a STRING, b STRING", rows)
            .repartition(1)
            .select(column_fn(*map(F.col, rows[0])))
        )
        return dict(zip(inputs, result_df.toArrow()[0].to_pylist(), strict=True))

    return apply


def damaged(values, alphabet):
    rng, variants = Random(0), list(values)
    for original in filter(None, values):
        for _ in range(60):
            pos = rng.randrange(len(original))
            variants.append(
                original[:pos]
                + rng.choice(["", *alphabet])
                + original[pos + rng.randrange(2) :]
            )
    return list(dict.fromkeys(variants))


def parse_timestamp(value):
    """Return the local and UTC timestamps, or (None, None) if the value is invalid."""
    match = _TIMESTAMP_PATTERN.fullmatch(
        re.sub(r"\A(\d\d)/(\d\d)/(\d{4})\Z", r"\3-\1-\2", (value or "").strip(" "))
    )
    if not match:
        return None, None
    date_part, time_part, sign, hours, minutes = match.groups()
    offset = timedelta(hours=int(hours or 0), minutes=int(minutes or 0))
    try:
        local_ts = datetime.strptime(
            f"{date_part} {(time_part or '00:00:00')[:8]}", "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        return None, None
    local_ts += timedelta(microseconds=int((time_part or "")[9:].ljust(6, "0")))
    return (
        (local_ts, local_ts + offset if sign == "-" else local_ts - offset)
        if offset <= timedelta(hours=18)
        else (None, None)
    )


def parse_decimal(value):
    return (
        Decimal(value)
        if value and _NUMBER_PATTERN.fullmatch(value.strip(" "))
        else None
    )


def round_to_precision(value, precision, scale):
    number = parse_decimal(value)
    if number is None or (number and number.adjusted() > precision):
        return None
    result = number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=99))
    return result if result.adjusted() < precision - scale else None


def test_timestamps_parse_only_in_supported_formats(evaluate):
    inputs = damaged(
        [*TIMES, "2025-01-02T08:00:00-18:00", "2025-01-02T23:59:60Z", "1582-10-10"],
        "09 :TZ+-./\n\u0663",
    )

    assert evaluate(times.wall_clock, inputs) == {
        value: parse_timestamp(value)[0] for value in inputs
    }
    assert evaluate(times.utc_instant, inputs) == {
        value: parse_timestamp(value)[1] for value in inputs
    }


def test_parses_min_and_max_timestamps(evaluate):
    assert evaluate(
        times.wall_clock, ["0001-01-01", "9999-12-31T23:59:59.999999+18:00"]
    ) == {
        "0001-01-01": datetime.min,
        "9999-12-31T23:59:59.999999+18:00": datetime.max,
    }


def test_ends_before_start_fast_path_matches_full_comparison(evaluate):
    values = [
        *TIMES,
        "2025-01-02T08:00:00Z",
        "2025-01-02T13:00:00Z",
        " 2025-01-03",
        "01/01/2026",
    ]
    pairs = list(product(values, repeat=2))
    instants = {value: parse_timestamp(value)[1] for value in values}

    actual = {
        pair
        for pair, is_reversed in evaluate(times.ends_before_start, pairs).items()
        if is_reversed
    }

    assert actual == {
        (a, b)
        for a, b in pairs
        if instants[a] and instants[b] and instants[b] < instants[a]
    }


def test_numbers_round_half_away_from_zero_and_are_null_on_overflow(evaluate):
    extremes = [
        "1e-99999999",
        "1e99999999",
        "0e99",
        "9" * 38 + ".4",
        "9" * 38 + ".5",
        "0" * 60 + "1",
        "0." + "9" * 70,
    ]
    inputs = damaged(NUMBERS, "059 .eE+-\t\u0663") + extremes

    assert evaluate(numbers.amount, inputs) == {
        value: round_to_precision(value, 18, 2) for value in inputs
    }
    assert evaluate(numbers.whole_count, inputs) == {
        value: round_to_precision(value, 38, 0) for value in inputs
    }


def test_parsed_floats_are_finite_and_unrounded(evaluate):
    expected = {
        " -71.123456789 ": -71.123456789,
        "1e999": None,
        "NaN": None,
        "1f": None,
        "0x1p3": None,
    }

    assert evaluate(numbers.real_number, list(expected)) == expected


def test_numbers_compare_exactly_at_any_precision(evaluate):
    values = [
        "0",
        "-0.0",
        " 1",
        "1.0 ",
        "+10e-1",
        "1.00000000000000000001",
        "-1",
        "-1.00000000000000000001",
    ]
    values += [
        "1e400",
        "2e400",
        "1e-400",
        "-1e-400",
        ".001",
        "0.0010",
        "100",
        "99.",
        "007",
    ]
    pairs = list(product(values, repeat=2))

    assert evaluate(numbers.exceeds_exactly, pairs) == {
        (a, b): Decimal(a) > Decimal(b) for a, b in pairs
    }
    assert evaluate(numbers.is_negative, values) == {
        value: Decimal(value) < 0 for value in values
    }


def test_is_missing_matches_exactly_and_is_blank_matches_any_whitespace(evaluate):
    missing = [None, "", *text.MISSING_MARKERS]
    blank = [" ", "\t\r\n", "\u00a0", "\u3000 ", "\u0085"]
    inputs = [*missing, *blank, " NA", "na", "0", "\u200b", "\x1f", " é"]

    assert [
        value for value, matched in evaluate(text.is_missing, inputs).items() if matched
    ] == missing
    assert [
        value for value, matched in evaluate(text.is_blank, inputs).items() if matched
    ] == blank


def test_cleaning_trims_only_leading_and_trailing_spaces(evaluate):
    expected = {"  a  b ": "a  b", "   ": None, "\ta": "\ta", "NA": "NA", None: None}

    assert evaluate(text.cleaned, list(expected)) == expected


def test_is_uuid_requires_full_match(evaluate):
    inputs = [
        uuid(1),
        uuid(1).upper(),
        None,
        f"{uuid(1)}\n",
        f"{{{uuid(1)}}}",
        uuid(1)[1:],
        uuid(1).replace("a", "g"),
    ]

    assert list(evaluate(text.is_uuid, inputs).values()) == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_glob_supports_only_star_and_question_mark_wildcards(evaluate):
    expected = {
        "a[1]_x.csv": True,
        "a[1]_\U0001f3e5 \n.csv": True,
        "a1_x.csv": False,
        "a[1]_.csv": False,
    }
    expected |= {"a[1]_xxcsv": False, "a[1]_x.csv\n": False}

    assert (
        evaluate(lambda name: text.matches_glob(name, "a[1]_?*.csv"), list(expected))
        == expected
    )


def test_split_record_matches_strict_csv_reader(evaluate):
    records = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('é,"', repeat=length)
    ]

    def parse_strict(record):
        try:
            return next(python_csv.reader([record], strict=True))
        except python_csv.Error:
            return None

    actual = {
        line: None if None in fields else fields
        for line, fields in evaluate(csv.split_record, records).items()
    }
    counts = evaluate(lambda record: csv.field_count(csv.split_record(record)), records)

    assert actual == {record: parse_strict(record) for record in records}
    assert counts == {
        record: fields and len(fields) for record, fields in actual.items()
    }


def test_split_record_handles_very_long_records(evaluate):
    record = '"' + 'line\n"" ' * 100_000 + '"' + ",x" * 50_000

    assert evaluate(csv.split_record, [record])[record] == [
        'line\n" ' * 100_000,
        *["x"] * 50_000,
    ]


def test_join_and_split_record_round_trip(evaluate):
    pairs = list(product([None, "", " ", '"', 'a,"b"', "two\nlines"], repeat=2))

    actual = evaluate(lambda *_: csv.split_record(csv.join_record(["a", "b"])), pairs)

    assert actual == {pair: [value or "" for value in pair] for pair in pairs}
