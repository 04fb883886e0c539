"""Streaming job state, stored as a log of micro-batches partitioned by date or another low-cardinality key."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.partitioned import (
    WORKING_COMPRESSION,
    Partition,
    PartitionedTable,
)
from pagetide.sources.storage import materialize

# Number of batches kept in separate partitions before they are compacted into the base table.
FOLD_AFTER_BATCHES = 16

# Sentinel batch ID assigned to compacted rows on read; lower than any real batch ID.
COMPACTED_BATCH_ID = -1


class BatchLogTable:
    """A compacted base table plus a log of recent batches, each in its own partitions.

    Writes are idempotent: a batch writes only its own rows and overwrites them on retry. Recent batches are
    periodically compacted into the affected base partitions using ``combine``. Reading a set of keys therefore
    opens a bounded number of directories, however long the job has been running.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        key: str = "date date",
    ) -> None:
        key_col = key.split()[0]
        self.folded = PartitionedTable(spark, path, f"{columns}, {key}", (key_col,))
        self._recent = PartitionedTable(
            spark,
            f"{path}-recent",
            f"{columns}, {key}, batch bigint",
            (key_col, "batch"),
            compression=WORKING_COMPRESSION,
        )
        self._combine = combine

    def record(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch to the log. ``df`` must contain the table's columns and partition key."""
        first_uncompacted_id = self._first_recent()
        if batch_id >= first_uncompacted_id + FOLD_AFTER_BATCHES:
            # Materialize first, as the DataFrame may read from partitions that compaction deletes.
            df = materialize(df)
            self.fold(before=batch_id)
        if batch_id >= first_uncompacted_id:
            self._recent.replace_partitions(df.withColumn("batch", F.lit(batch_id)))

    def read(self, keys: Iterable[object] | None = None) -> DataFrame:
        """Return the rows for the given partition keys (all by default), each with its ``batch`` ID."""
        partitions = [()] if keys is None else [(key,) for key in sorted(set(keys))]
        compacted_df = self.folded.read_partitions(partitions).withColumn(
            "batch", F.lit(COMPACTED_BATCH_ID)
        )
        return self._unfolded(partitions).unionByName(compacted_df)

    def fold(self, before: int | None = None) -> None:
        """Compact logged batches into the base table. An interruption never loses or duplicates a batch.

        ``before`` is the ID of a batch about to be recorded; output from an interrupted attempt at it is excluded.
        """
        uncompacted_df = self._unfolded([()])
        if before is not None:
            uncompacted_df = uncompacted_df.filter(F.col("batch") < before)
        last_batch_id, keys = uncompacted_df.agg(
            F.max("batch"), F.collect_set(*self.folded.partition_by)
        ).first()
        if keys:
            partitions = [(key,) for key in keys]
            self.folded.merge_once(
                last_batch_id,
                uncompacted_df,
                lambda df: self._combine(df).drop("batch"),
                partitions,
            )
            self._recent.replace(self._recent.read_partitions([]))

    def _first_recent(self) -> int:
        return (
            max(map(int, self.folded.merged_batches()), default=COMPACTED_BATCH_ID) + 1
        )

    def _unfolded(self, partitions: list[Partition]) -> DataFrame:
        return self._recent.read_partitions(partitions).filter(
            F.col("batch") >= self._first_recent()
        )
