"""Column expressions for per-row text processing without Python UDFs or shuffles."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_SPACE_WHITESPACE = "\t\n\v\f\r"

# Java tests listed characters against a bitmap, which is much faster than testing ranges.
TERM_SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a single character is three times faster than on a regex."""
    for character in NON_SPACE_WHITESPACE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def split_terms(text: Column) -> Column:
    """Lowercase text and split it on non-alphanumeric ASCII characters."""
    return F.array_remove(F.split(F.lower(text), TERM_SEPARATORS), "")


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from each leftmost, non-overlapping match."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the leftmost, non-overlapping matches."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts; ``lit`` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(array, lambda _, i: i)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan. The stride doubles on each pass, so the cost is O(n log n)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value),
        )

    strides = nested_literal([2**power for power in range(31)], "array<int>")
    return let(
        values,
        lambda array: F.aggregate(
            F.filter(strides, lambda n: n < F.size(array)), array, scan_step
        ),
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in the open interval (0, 1), so task retries are deterministic."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any of the same name.

    The struct passes through a generator, which prevents Catalyst from inlining it into downstream filters and
    projections. It is therefore evaluated once per row, however often its fields are referenced.
    """
    temp_column = get_unused_column_name(df, "fields")
    df = df.withColumn(temp_column, F.explode(F.array(fields)))
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
