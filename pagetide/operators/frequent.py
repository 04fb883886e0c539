"""Find weighted frequent items per group using the mergeable Misra-Gries summary."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.sources.storage import materialize

# Number of new rows a task buffers before pruning its summary again.
BUFFER_ROWS = 500_000


def _prune_counters(entries: pa.Table, max_counters: int) -> pa.Table:
    """Keep at most ``max_counters`` items per group by decrementing all weights by that of the next-ranked item.

    The subtracted weight accumulates under a null item, so each group's total stays exact.
    """
    sums = entries.group_by(["group", "item"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    sums = sums.rename_columns({"weight_sum": "weight"}).select(entries.column_names)
    items = sums.filter(sums["item"].is_valid()).sort_by(
        [("group", "ascending"), ("weight", "descending")]
    )
    weights = items["weight"].to_numpy()
    _, starts, sizes = np.unique(
        items["group"].to_numpy(), return_index=True, return_counts=True
    )
    thresholds = np.where(
        sizes > max_counters, weights.take(starts + max_counters, mode="clip"), 0
    )
    decrements = np.minimum(weights, np.repeat(thresholds, sizes))
    retained = items.set_column(2, "weight", pa.array(weights - decrements)).filter(
        weights > decrements
    )
    remainder = [
        items["group"].take(starts),
        pa.nulls(len(starts), sums["item"].type),
        np.add.reduceat(decrements, starts),
    ]
    return pa.concat_tables(
        [
            retained,
            sums.filter(sums["item"].is_null()),
            pa.table(remainder, schema=sums.schema),
        ]
    )


def find_heavy_hitters(df: DataFrame, min_share: float, tolerance: float) -> DataFrame:
    """Find items with at least ``min_share`` of their group's weight, given non-null ``group``, ``item``, ``weight``.

    Returns ``group``, ``item``, the weight ``estimate`` and the group's exact ``total``. The estimate undercounts
    by less than ``tolerance * total``. Items with a share below ``min_share - tolerance`` are never returned.
    Each task emits only ``1 / tolerance`` counters per group, so the long tail of items is never shuffled.
    """
    max_counters = math.ceil(1 / tolerance)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, pending_rows = [], 0
        for batch in batches:
            buffer.append(pa.table(batch.columns, names=batch.column_names))
            pending_rows += len(batch)
            if pending_rows >= BUFFER_ROWS:
                buffer = [_prune_counters(pa.concat_tables(buffer), max_counters)]
                pending_rows = 0
        if pending_rows:
            buffer = [_prune_counters(pa.concat_tables(buffer), max_counters)]
        for summary in buffer:
            yield from summary.to_batches()

    weighted = df.filter(F.col("weight") > 0).select(
        "group", "item", F.col("weight").cast("long")
    )
    summaries = weighted.mapInArrow(summarize_partition, weighted.schema.toNullable())
    merged = materialize(
        summaries.groupBy("group", "item").agg(F.sum("weight").alias("estimate"))
    )
    totals = merged.groupBy("group").agg(F.sum("estimate").alias("total"))
    is_heavy_hitter = F.col("item").isNotNull() & (
        F.col("estimate") >= (min_share - tolerance) * F.col("total")
    )
    return merged.join(materialize(totals), "group").filter(is_heavy_hitter)
