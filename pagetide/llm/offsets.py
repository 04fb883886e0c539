"""Distributed prefix sums in pseudo-random order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import or_zero


def with_cumulative_offsets(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over preceding rows in the group. The group key must not be null.

    The first sort key must be a 64-bit hash. Its high bits split each group evenly into at least as many buckets
    as there are shuffle partitions. Running sums are computed within each bucket, and only the bucket totals are
    combined per group. The offsets do not depend on the number of buckets.
    """
    bits = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
    bucketed = df.withColumn("_slice", F.shiftright(order_by[0], 64 - bits))

    def sum_preceding(
        value: Column, partition_keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return or_zero(F.sum(value).over(window))

    totals = bucketed.groupBy(group_col, "_slice").agg(F.sum(amount).alias("_total"))
    bucket_offsets = totals.select(
        group_col,
        "_slice",
        sum_preceding(F.col("_total"), [group_col], ["_slice"]).alias("_carried"),
    )
    offset = F.col("_carried") + sum_preceding(amount, [group_col, "_slice"], order_by)
    return (
        bucketed.join(bucket_offsets, [group_col, "_slice"])
        .withColumn(output_col, offset)
        .drop("_slice", "_carried")
    )
