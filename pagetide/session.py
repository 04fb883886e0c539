"""Spark session builders for the command line and for local mode.

The library itself runs on any session: no result depends on the session's time zone. Keep ANSI mode enabled (the
default) so that a report whose sums overflow 64 bits fails with an error instead of wrapping around.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Unless this is lowered, Spark launches one listing task per new file in a stream.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

COMMON_SETTINGS = {
    # Unattended jobs do not need the Spark UI; the event log has the same metrics.
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many small plans and streams repeat them every micro-batch, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    LISTING_TASKS_SETTING: "200",
}

# Tuned for small inputs on local disk: use every core, and list folders without a Spark job.
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Every sort and aggregation zeroes a full memory page (up to 64 MB by default) before its first row.
    "spark.buffer.pageSize": "2m",
}

# Start with a small heap and reuse the young generation: first-touch page faults can be very slow on VMs.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -Xms768m -Xmn384m -XX:MetaspaceSize=256m"


def cluster_session(app_name: str = "pagetide") -> SparkSession:
    """Return a session whose master, memory and parallelism come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=COMMON_SETTINGS).getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core and a maximum heap size of ``memory``."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
    }
    return (
        SparkSession.builder.appName("pagetide")
        .master(f"local[{cores}]")
        .config(
            map=COMMON_SETTINGS | LOCAL_SETTINGS | resource_settings | (settings or {})
        )
        .getOrCreate()
    )


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a setting within a ``with`` block. Other threads see it too, so it must never affect results."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
