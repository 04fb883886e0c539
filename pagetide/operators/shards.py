"""Repartitioning that keeps task size bounded as the input grows, to avoid spilling."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pagetide.operators.calendar import Calendar

# Use one task per core as long as the rows per task stay within these bounds.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 500_000

SHARD = "_shard"


def task_count(rows: DataFrame, row_count: int) -> int:
    """Return the number of tasks to use for ``row_count`` rows."""
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS
    )
    return max(1, parallelism, math.ceil(row_count / MAX_TASK_ROWS))


@dataclass(frozen=True)
class DateShards:
    """Range partitioning by date into equal-sized shards: small dates share a task and large ones span several.

    Rows partitioned this way can be grouped and then written to date partitions without another shuffle.
    The sizes affect only load balancing, never the result.
    """

    calendar: Calendar
    sizes: list[int]

    @classmethod
    def of(cls, rows: DataFrame, weight: Column | int = 1) -> DateShards:
        """Build shards for the non-null values of ``date``, counting each row as ``weight`` rows."""
        date_totals = rows.groupBy("date").agg(F.sum(F.lit(weight))).collect()
        sizes = dict(
            sorted((date, size) for date, size in date_totals if date is not None)
        )
        return cls(Calendar(list(sizes)), list(sizes.values()))

    def deal(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """Add the ``SHARD`` column and repartition by it. Rows with the same ``date`` and keys share a shard."""
        row_count = max(sum(self.sizes), 1)
        date_index = self.calendar.position(F.col("date"))
        num_tasks = task_count(rows, row_count)
        date_offsets = F.from_json(
            F.lit(str([0, *accumulate(self.sizes)])), "array<bigint>"
        )
        start = F.get(date_offsets, date_index)
        end = F.get(date_offsets, date_index + 1)
        offset = F.coalesce(
            start + F.pmod(F.xxhash64(*keys), end - start),
            F.pmod(F.xxhash64(*keys), F.lit(row_count)),
        )
        shard = F.coalesce((offset * num_tasks / row_count).cast("int"), F.lit(0))
        return rows.withColumn(SHARD, shard).repartitionById(num_tasks, SHARD)

    def group(self, rows: DataFrame, *keys: str) -> GroupedData:
        """Repartition the rows into shards and group them by ``date`` and the keys within each shard."""
        return self.deal(rows, *keys).groupBy(SHARD, "date", *keys)
