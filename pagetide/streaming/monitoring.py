"""Streaming jobs for pipeline monitoring: hourly traffic per site and file ingestion delays."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    utc_date,
    utc_time,
)
from pagetide.operators.calendar import Calendar
from pagetide.sources.bronze import (
    LINE_IDENTITY,
    filter_valid_file_time,
    with_positive_views,
)
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.storage import create_scratch_folder
from pagetide.sources.tables import read_table
from pagetide.streaming.ledger import BatchLogTable
from pagetide.streaming.running import (
    Destination,
    Replay,
    replay_in_landing_order,
    run_replays,
)

SITE_HOUR = ("date", "hour_start", "domain_code")
SITE_FIGURES = ("on_time_rows", "on_time_views", "late_rows", "late_views")


class SiteTraffic:
    """Track on-time and late rows and views per hour and site.

    A row is late if it lands more than ``allowed_lateness_hours`` after its hour starts. Lateness is computed
    per row rather than from a watermark, so results do not depend on ordering or batching. Two queries run
    concurrently: one updates the metrics, and the other copies late rows to a side table.
    """

    def __init__(
        self, spark: SparkSession, config: Destination, allowed_lateness_hours: int = 24
    ) -> None:
        self.destination = config
        self.open_hours = allowed_lateness_hours
        metric_fields = ", ".join(f"{name} bigint" for name in SITE_FIGURES)
        schema = f"date date, hour_start timestamp, domain_code string, {metric_fields}"
        self.figures = PartitionedTable(spark, config.path("figures"), schema)
        self.late_rows_path = config.path("late_rows")

    def start_figures(self, bronze_df: DataFrame) -> StreamingQuery:
        """Start or resume the query that updates the metrics."""
        return self.destination.start_batches(bronze_df, self.apply_batch)

    def apply_batch(self, bronze_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch of bronze rows into the metrics for its dates."""
        is_late, views = F.col("is_late"), F.col("views")
        deltas_df = (
            self._judged(bronze_df)
            .groupBy(*SITE_HOUR)
            .agg(
                F.count_if(~is_late).alias("on_time_rows"),
                F.sum(F.when(~is_late, views).otherwise(0)).alias("on_time_views"),
                F.count_if(is_late).alias("late_rows"),
                F.sum(F.when(is_late, views).otherwise(0)).alias("late_views"),
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in SITE_FIGURES]
        self.figures.merge_once(
            batch_id, deltas_df, lambda df: df.groupBy(*SITE_HOUR).agg(*sum_exprs)
        )

    def start_late_rows(self, bronze_df: DataFrame) -> StreamingQuery:
        """Start or resume the query that appends late rows to the side table."""
        late_df = (
            self._judged(bronze_df)
            .filter("is_late")
            .select("hour_start", *bronze_df.columns)
        )
        writer = late_df.writeStream.format("parquet").option(
            "path", self.late_rows_path
        )
        return self.destination.start(writer, "late_checkpoint")

    def result(self) -> DataFrame:
        """Return the current metrics, including the most recent hours."""
        return self.figures.read().drop("date")

    def _judged(self, bronze_df: DataFrame) -> DataFrame:
        cutoff = utc_time(F.col("date"), F.col("hour_of_day") + self.open_hours)
        return filter_valid_file_time(with_positive_views(bronze_df)).withColumn(
            "is_late", F.col("landed_at") > cutoff
        )


class IngestDelays:
    """Track each published file's ingestion status from upload attempts within ``deadline_hours`` of publication.

    Publication and attempt events are logged by date. Each batch recomputes the status of its URLs from the
    few partitions within the deadline, so either event may arrive first and no state is held in memory.
    """

    def __init__(
        self, spark: SparkSession, config: Destination, deadline_hours: int = 12
    ) -> None:
        self.destination = config
        self.deadline_hours = deadline_hours
        self.events = BatchLogTable(
            spark, config.path("events"), "url string, time timestamp, kind string"
        )
        schema = "url string, attempts bigint, delay_seconds bigint, status string, date date"
        self.statuses = PartitionedTable(spark, config.path("statuses"), schema)

    def start(self, files_df: DataFrame, attempts_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on streams of ``dump_files`` and ``upload_log`` rows."""
        publish_events_df = files_df.filter(F.col("http_status") < 400).select(
            "url", "modified_at", F.lit("published")
        )
        attempt_events_df = attempts_df.select(
            "url",
            "started_at",
            F.when(F.col("outcome") == "ok", "ok").otherwise("failed"),
        )
        events_df = (
            publish_events_df.union(attempt_events_df)
            .toDF("url", "time", "kind")
            .filter(F.col("time").isNotNull())
        )
        return self.destination.start_batches(
            events_df.withColumn("date", utc_date(F.col("time"))), self._apply_batch
        )

    def result(self) -> DataFrame:
        """Return the current status of every published file."""
        return self.statuses.read().drop("date")

    def _apply_batch(self, events_df: DataFrame, batch_id: int) -> None:
        batch_dates = Calendar.of(events_df)
        deadline_days = math.ceil(self.deadline_hours / 24)
        self.events.record(batch_id, events_df)
        log_df = self.events.read(batch_dates.widened(deadline_days, deadline_days))
        matched_df = log_df.join(
            log_df.filter(F.col("batch") == batch_id).select("url").distinct(),
            "url",
            "left_semi",
        )

        is_publication = F.col("kind") == "published"
        files_df = matched_df.filter(
            is_publication
            & Calendar(batch_dates.widened(deadline_days, 0)).contains(F.col("date"))
        )
        attempts_df = matched_df.filter(~is_publication).select(
            F.struct("url", "time", "kind").alias("attempt")
        )
        elapsed_micros = F.unix_micros("attempt.time") - F.unix_micros("time")
        within_deadline = elapsed_micros.between(
            0, self.deadline_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        delay_seconds = F.when(
            F.col("attempt.kind") == "ok", F.floor(elapsed_micros / MICROS_PER_SECOND)
        )
        updates_df = (
            files_df.select("date", "url", "time")
            .distinct()
            .join(
                attempts_df,
                (F.col("url") == F.col("attempt.url")) & within_deadline,
                "left",
            )
            .groupBy("date", "url")
            .agg(
                F.count("attempt").alias("attempts"),
                F.min(delay_seconds).alias("delay_seconds"),
            )
        )
        self.statuses.merge_once(batch_id, updates_df, self._newest)

    @staticmethod
    def _newest(statuses_df: DataFrame) -> DataFrame:
        """Return the latest status per date and URL.

        Attempts are append-only, so the maximum count and minimum delay are the current values.
        """
        attempt_count = F.max("attempts")
        delay_seconds = F.min("delay_seconds")
        status = (
            F.when(delay_seconds.isNotNull(), "landed")
            .when(attempt_count > 0, "failing")
            .otherwise("untried")
        )
        return statuses_df.groupBy("date", "url").agg(
            attempt_count.alias("attempts"),
            delay_seconds.alias("delay_seconds"),
            status.alias("status"),
        )


def stream_hourly_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``hourly_views`` and return on-time and late traffic per hour and site."""
    job = SiteTraffic(spark, Destination(create_scratch_folder(spark, "stream")))
    bronze_df = read_table(spark, data_dir, "hourly_views")
    run_replays(
        [job.start_figures, job.start_late_rows],
        replay_in_landing_order(bronze_df, *LINE_IDENTITY),
    )
    return job.result()


def stream_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``dump_files`` and ``upload_log`` and report whether each published file landed within 12 hours."""
    files_df = read_table(spark, data_dir, "dump_files").drop("body")
    attempts_df = read_table(spark, data_dir, "upload_log").drop("error_text")
    job = IngestDelays(spark, Destination(create_scratch_folder(spark, "stream")))
    run_replays(
        [job.start],
        Replay(files_df, F.unix_seconds("modified_at")),
        Replay(attempts_df, F.unix_seconds("started_at")),
    )
    return job.result()
