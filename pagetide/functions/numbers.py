"""Numeric parsing for untrusted strings, and small arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
DECIMAL_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def parse_count(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or null if it is invalid.

    Accepts ASCII digits with an optional sign and surrounding whitespace.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def positive_count(text: Column) -> Column:
    """Parse a count, returning 0 if it is null, invalid or negative."""
    return F.greatest(parse_count(text), F.lit(0))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or null if it is invalid or not finite.

    Accepts an optional sign, fraction, exponent and surrounding whitespace.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def or_zero(number: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def score_sort_key(score: Column) -> Column:
    """Build a sort key that compares scores to six decimal places, so floating-point noise does not affect ranks."""
    return F.rint(score * 1e6)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty. Even lengths average the two middle values."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
