"""Safe numeric parsing and monetary aggregation.

A valid number has an optional sign, ASCII digits with an optional decimal point, and an optional exponent.
Invalid values and values that overflow the target type become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.columns import struct_of
from gatehouse.functions.text import matches

_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_WITHOUT_EXPONENT = rf" *{_MANTISSA} *"
_NUMBER = rf" *{_MANTISSA}(?:[eE][+-]?\d+)? *"
_NEGATIVE_NUMBER = rf"(?= *-[0.]*[1-9]){_NUMBER}"


def amount(text: Column) -> Column:
    """Parse a monetary amount to two decimal places, rounding half away from zero."""
    return _try_cast_decimal(text, "decimal(18, 2)")


def whole_count(text: Column) -> Column:
    """Parse an integer count, rounding half away from zero."""
    return _try_cast_decimal(text, "decimal(38, 0)")


def real_number(text: Column) -> Column:
    """Parse a measurement, such as a coordinate, as a finite double without rounding."""
    return F.when(F.abs(nearest_double(text)) < float("inf"), text.try_cast("double"))


def nearest_double(text: Column) -> Column:
    """Parse to the nearest double, overflowing to infinity. Unequal results preserve the exact numeric order."""
    return F.when(matches(text, _NUMBER), text.try_cast("double"))


def is_negative(text: Column) -> Column:
    """Check whether the string is a negative number, however small its magnitude."""
    return text.contains("-") & matches(text, _NEGATIVE_NUMBER)


def exceeds_exactly(first: Column, second: Column) -> Column:
    """Check whether `first` exceeds `second` at arbitrary precision. Both must be valid numeric strings.

    This compares digit strings and is slow; use it only for pairs that `nearest_double` cannot order.
    """
    first_sign, first_magnitude = _sign_and_magnitude(first)
    second_sign, second_magnitude = _sign_and_magnitude(second)
    return (
        F.when(first_sign != second_sign, first_sign > second_sign)
        .when(first_sign > 0, first_magnitude > second_magnitude)
        .when(first_sign < 0, first_magnitude < second_magnitude)
        .otherwise(False)
    )


def exact_sum(amount_col: str) -> Column:
    """Return the exact sum of an amount column as decimal(38, 2)."""
    return F.sum(F.col(amount_col).cast("decimal(28, 2)"))


def exact_mean(amount_col: str) -> Column:
    """Return the mean of an amount column, using the exact sum so the result is independent of row order."""
    return F.try_divide(exact_sum(amount_col).cast("double"), F.count(amount_col))


def coverage_ratio(covered: Column, claimed: Column) -> Column:
    """Return the ratio of the covered amount to the claimed amount, or 0 if the claimed amount is 0."""
    return F.when(claimed == 0, 0.0).otherwise(
        covered.cast("double") / claimed.cast("double")
    )


def _try_cast_decimal(text: Column, decimal_type: str) -> Column:
    # Check the magnitude first: rescaling a value like 1e-99999999 would stall a task for minutes.
    magnitude = F.abs(nearest_double(text))
    castable = (
        F.when(matches(text, _WITHOUT_EXPONENT), text)
        .when(magnitude < 1e-9, "0")
        .when(magnitude < 1e39, text)
    )
    return castable.try_cast(decimal_type)


def _sign_and_magnitude(text: Column) -> tuple[Column, Column]:
    """Return the sign (-1, 0 or 1) and a struct that sorts by absolute value."""
    digits = F.regexp_replace(text, r"\A[ +\-0.]+|[eE].*|[. ]", "")
    fraction = F.regexp_extract(text, r"\.(\d*)", 1)
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("decimal(30, 0)"),
        F.lit(0),
    )
    sign = F.when(digits == "", 0).when(F.ltrim(text).startswith("-"), -1).otherwise(1)
    return sign, struct_of(
        power=exponent + F.length(digits) - F.length(fraction),
        digits=F.rtrim(digits, F.lit("0")),
    )
