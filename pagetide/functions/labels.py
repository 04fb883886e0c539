"""Label formatting for charts and summary metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators.

    Unlike ``round`` and ``bround``, ``format_number`` rounds the exact binary value half-even.
    """
    return F.replace(F.format_number(number, decimals), F.lit(","))


def compact_label(value: Column) -> Column:
    """Format a number as ``1.2M``, ``3.4K`` or ``567``, keeping its sign. Return ``N/A`` for null or NaN."""
    number = value.cast("double")
    return (
        F.when(number.isNull() | F.isnan(number), NOT_AVAILABLE)
        .when(
            F.abs(number) >= 1e6,
            F.concat(_format_fixed_point(number / 1e6, 1), F.lit("M")),
        )
        .when(
            F.abs(number) >= 1e3,
            F.concat(_format_fixed_point(number / 1e3, 1), F.lit("K")),
        )
        .otherwise(_format_fixed_point(number, 0))
    )


def score_label(score: Column) -> Column:
    """Format a score as an integer, rounded half-even, without separators or negative zero."""
    return _format_fixed_point(F.rint(score) + 0.0, 0)


def named_figure(name: Column, value: Column) -> Column:
    """Format a label as ``name (compact value)``, or ``N/A`` if the name is null."""
    label = F.concat(name.cast("string"), F.lit(" ("), compact_label(value), F.lit(")"))
    return F.coalesce(label, F.lit(NOT_AVAILABLE))
