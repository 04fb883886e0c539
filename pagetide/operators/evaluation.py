"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without recomputing them.

    When Spark pushes a predicate below ``withColumn``, it inlines the column's full expression at every
    reference. It cannot inline generator output, so a single-row generator acts as a pushdown barrier.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
