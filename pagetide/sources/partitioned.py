"""Plain Parquet tables with Hive-style ``name=value`` partitioning and partition-level overwrites."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.shards import SHARD
from pagetide.sources.storage import Location, empty_dataframe

# The values of a table's partition columns, or a prefix of them, such as (2026, 3).
Partition = Sequence[object]

# Codec for intermediate files that only the jobs read. Published tables use the session's setting.
WORKING_COMPRESSION = "zstd"


@dataclasses.dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table that any Parquet reader can open. Concurrent writers are not supported.

    Partition columns must have low cardinality, such as dates or bucket numbers, because they are listed on the driver.
    Each partition is written by at most ``files_per_partition`` tasks, one file each. Without that limit, the file
    count scales with partition size, and rows already distributed by ``DateShards`` are written without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ("date",)
    files_per_partition: int | None = None
    compression: str | None = None

    def read(self) -> DataFrame:
        """Read all rows, with columns in schema order. The result is empty if nothing has been written yet."""
        return self.read_partitions([()])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing any others."""
        empty_df = empty_dataframe(self.spark, self.schema)
        folders = [
            str(folder) for folder in map(self._folder, partitions) if folder.exists()
        ]
        if not folders:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*empty_df.columns)

    def has(self, partition: Partition) -> bool:
        """Return whether the partition's folder exists."""
        return self._folder(partition).exists()

    def leading_values(self) -> list[str]:
        """Return the sorted values of the first partition column, as they appear in the folder names."""
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in self._root.child_names()
            if name.startswith(prefix)
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(df.select(*self.partition_by).distinct().collect())

    def replace(self, df: DataFrame, *partition: object) -> None:
        """Overwrite the whole table, or everything under the given partition prefix, with ``df``.

        Partitions under that prefix with no new rows are deleted; partitions outside it are untouched.
        """
        prefix_cols = self.partition_by[: len(partition)]
        remaining_cols = self.partition_by[len(partition) :]
        self._write(
            self._gathered(df.drop(*prefix_cols), remaining_cols),
            str(self._folder(partition)),
            remaining_cols,
            "static",
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(
            self._gathered(df, self.partition_by),
            self.path,
            self.partition_by,
            "dynamic",
        )

    def merge_once(
        self,
        batch_id: object,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: list[Partition] | None = None,
    ) -> list[Partition]:
        """Merge a batch of changes into the table idempotently: each ``batch_id`` is applied exactly once.

        ``merge_fn`` receives the union of the changes and the existing rows of ``partitions`` (by default,
        those present in the changes) and returns the replacement rows. The result is fully staged before
        any partition is overwritten, so an interrupted merge is resumed rather than applied twice.

        Returns the partitions, even if the batch was already merged.
        """
        if partitions is None:
            changes.persist()
            try:
                return self.merge_once(
                    batch_id, changes, merge_fn, self.partitions_of(changes)
                )
            finally:
                changes.unpersist()

        self._publish_pending()
        if not self._journal(f"done/{batch_id}").exists():
            staging = self._stage()
            staging.replace(
                merge_fn(
                    changes.unionByName(
                        self.read_partitions(partitions), allowMissingColumns=True
                    )
                )
            )
            emptied_partitions = [
                partition
                for partition in partitions
                if not staging.has(partition) and self.has(partition)
            ]
            self._journal("pending").write_text(
                json.dumps([batch_id, emptied_partitions], default=str)
            )
            self._publish_pending()
        return partitions

    def merged_batches(self) -> list[str]:
        """Complete any interrupted merge, then return the IDs of all merged batches."""
        self._publish_pending()
        return self._journal("done").child_names()

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _folder(self, partition: Partition) -> Location:
        segments = (
            f"{name}={str(value).zfill(2)}"
            for name, value in zip(self.partition_by, partition)
        )
        return self._root / "/".join(segments)

    def _journal(self, name: str) -> Location:
        """Return a path in the merge journal, which Parquet readers ignore because of its leading underscore."""
        return self._root / f"_merges/{name}"

    def _stage(self) -> PartitionedTable:
        return dataclasses.replace(
            self, path=str(self._journal("staged")), compression=WORKING_COMPRESSION
        )

    def _gathered(self, df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
        if self.files_per_partition is None:
            return (
                df.drop(SHARD)
                if SHARD in df.columns
                else df.hint("rebalance", *partition_by)
            )
        df = df.drop(SHARD)
        if self.files_per_partition < 1:
            raise ValueError("A partition needs at least one file")
        if not partition_by:
            return df.repartition(self.files_per_partition)
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        file_index = F.pmod(F.xxhash64(*df.columns), F.lit(self.files_per_partition))
        return df.repartition(num_partitions, *partition_by, file_index)

    def _publish_pending(self) -> None:
        if pending := self._journal("pending").read_text():
            batch_id, emptied_partitions = json.loads(pending)
            if not self._journal(f"done/{batch_id}").exists():
                self._publish(self._stage().read(), emptied_partitions)
                self._journal(f"done/{batch_id}").write_text()

    def _publish(
        self, staged_df: DataFrame, emptied_partitions: list[Partition]
    ) -> None:
        """Copy staged data and clear emptied partitions. The staged file layout is final, so no shuffle is needed."""
        self._write(staged_df, self.path, self.partition_by, "dynamic")
        for partition in emptied_partitions:
            self.replace(staged_df.limit(0), *partition)

    def _write(
        self,
        df: DataFrame,
        path: str,
        partition_by: tuple[str, ...],
        overwrite_mode: str,
    ) -> None:
        writer = df.withColumns(
            {name: _format_partition_value(name) for name in partition_by}
        ).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *partition_by
        )
        writer.parquet(path, compression=self.compression)


def _format_partition_value(column: str) -> Column:
    """Zero-pad single-digit values so that folder names sort in date order."""
    value = F.col(column).cast("string")
    return F.when(F.length(value) == 1, F.lpad(value, 2, "0")).otherwise(value)
