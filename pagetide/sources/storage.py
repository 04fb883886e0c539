"""Shared scratch storage and small marker file utilities for any Spark-accessible file system."""

from __future__ import annotations

import copy
import json
import tempfile
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# File name prefixes in unpartitioned Spark output: data files, markers and checksums.
OUTPUT_PREFIXES = ("part-", "_", ".part-", "._")


class Location:
    """A Hadoop file system path that uses the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._path = self._hadoop_path(f"{self}/{name}")
        return child

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the encoded, fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        self._files.deleteOnExit(child._path)
        return child

    def move_to(self, target: Location) -> None:
        """Rename this file or directory within its file system."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small text file, creating parent directories as needed."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetide-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return str(
        Location(spark, _scratch_root(spark)).make_temporary_child(f"pagetide-{label}")
    )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a new Parquet dataset at ``path`` and read it back."""
    return _write_and_read_back(rows, path, "errorifexists")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write a job's output like ``save``, but overwrite the output of the previous run.

    Raises ``FileExistsError`` if the path contains anything else, to prevent data loss from a mistyped path.
    """
    if not all(
        name.startswith(OUTPUT_PREFIXES)
        for name in Location(rows.sparkSession, path).child_names()
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output; choose another folder"
        )
    return _write_and_read_back(rows, path, "overwrite")


def _write_and_read_back(rows: DataFrame, path: str, mode: str) -> DataFrame:
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_col: str,
    values: Iterable[object],
    **options: object,
) -> None:
    """Write a new Parquet dataset partitioned by a low-cardinality column with the given ``values``.

    Each partition is written in a separate pass to avoid the per-task sort that a multi-partition write requires.
    """
    for index, value in enumerate(values):
        writer = (
            rows.filter(F.col(partition_col) == value)
            .withColumn(partition_col, F.lit(value))
            .write.options(**options)
        )
        writer.mode("append" if index else "errorifexists").partitionBy(
            partition_col
        ).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared scratch storage and read them back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics, so a later
    join broadcasts the rows only if they are small and can split skewed keys otherwise.
    """
    return save(rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows")


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the materialized rows and an aggregate metric, observed during the write to avoid an extra job."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def input_files(rows: DataFrame) -> list[str]:
    """Return ``rows.inputFiles()``, fetched as one JSON string to avoid several JVM calls per file."""
    mapper = rows.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    return json.loads(mapper.writeValueAsString(rows._jdf.inputFiles()))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
