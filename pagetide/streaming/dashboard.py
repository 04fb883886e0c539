"""Streaming jobs that maintain the dashboard tables from out-of-order input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.trends import build_trend_columns
from pagetide.operators.ordering import argmax
from pagetide.plans.exports import parse_export_rows
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import DATE_PARTS, filter_valid_dates
from pagetide.sources.storage import create_scratch_folder
from pagetide.sources.tables import read_table
from pagetide.streaming.ledger import BatchLogTable
from pagetide.streaming.running import Destination, Replay, run_replays

# A large bucket is already written by many tasks. More buckets help only if a compaction updates very few titles.
SCORE_BUCKETS = 1

SCORE_SCHEMA = (
    "page_title string, date date, daily_views bigint, prev_date date, prev_day_views bigint, "
    "abs_change bigint, trend_score double, days_seen int"
)


class LatestScores:
    """Maintain each title's latest trend score, keeping only its two most recent days as state.

    A batch writes only its own titles, which are upserted into the table every few batches or by ``fold``.
    A redelivered day replaces its earlier total; within a batch, the larger total is kept. ``days_seen`` counts
    deliveries. The table is hash-partitioned by title, and ``buckets`` must not change once the table exists.
    """

    def __init__(
        self, spark: SparkSession, config: Destination, buckets: int = SCORE_BUCKETS
    ) -> None:
        self.destination, self.buckets = config, buckets
        self.scores = BatchLogTable(
            spark, config.path("scores"), SCORE_SCHEMA, self._latest_two, "bucket int"
        )

    def start(self, silver_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of silver rows."""
        return self.destination.start_batches(silver_df, self.apply_batch)

    def apply_batch(self, silver_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of silver rows idempotently."""
        state_columns = {
            "bucket": F.pmod(F.xxhash64("page_title"), F.lit(self.buckets)).cast("int"),
            "batch": F.lit(batch_id),
            "days_seen": F.lit(1),
            "prev_date": F.lit(None),
            "prev_day_views": F.lit(None),
        }
        self.scores.record(
            batch_id,
            self._latest_two(filter_valid_dates(silver_df).withColumns(state_columns)),
        )

    def fold(self) -> DataFrame:
        """Compact pending updates into the base table and return it. Call only while the job is stopped."""
        self.scores.fold()
        return self.scores.folded.read().drop("bucket")

    def result(self) -> DataFrame:
        """Return one row per title with its two latest days and trend score, including uncompacted updates."""
        return self._latest_two(self.scores.read()).drop("bucket")

    @staticmethod
    def _latest_two(df: DataFrame) -> DataFrame:
        """Reduce each title to its two latest days and compute its trend score.

        The collected list stays small: a title has one row per recent batch, or one per date within a batch.
        """
        previous_day = F.struct(
            F.col("prev_date").alias("date"),
            "batch",
            F.col("prev_day_views").alias("daily_views"),
        )
        candidate_days = F.flatten(
            F.collect_list(
                F.array(F.struct("date", "batch", "daily_views"), previous_day)
            )
        )
        latest = F.col("days")[0]
        second_latest = F.get(
            F.filter("days", lambda day: day["date"] < latest["date"]), 0
        )
        return (
            df.repartition("page_title")
            .groupBy("bucket", "page_title")
            .agg(
                F.sort_array(candidate_days, asc=False).alias("days"),
                F.sum("days_seen").alias("deliveries"),
            )
            .withColumns({"date": latest["date"], "daily_views": latest["daily_views"]})
            .withColumns(
                {
                    "prev_date": second_latest["date"],
                    "prev_day_views": second_latest["daily_views"],
                }
            )
            .withColumns(
                build_trend_columns() | {"days_seen": F.col("deliveries").cast("int")}
            )
            .drop("days", "deliveries")
        )


class CurrentFeed:
    """Upsert export rows by date and title, keeping the highest ``row_id``, and maintain daily metrics."""

    def __init__(self, spark: SparkSession, config: Destination) -> None:
        self.destination = config
        row_schema = "date date, page_title string, row_id bigint, daily_views double, versions bigint"
        self.current = PartitionedTable(spark, config.path("current"), row_schema)
        metrics_schema = "date date, articles bigint, total_views double, superseded_rows bigint, top_title string, top_views double"
        self.figures = PartitionedTable(spark, config.path("figures"), metrics_schema)

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of export rows."""
        return self.destination.start_batches(feed_df, self.apply_batch)

    def apply_batch(self, feed_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of export rows idempotently."""
        parsed_df = parse_export_rows(feed_df).withColumns(
            {"daily_views": F.col("daily_views").cast("double"), "versions": F.lit(1)}
        )
        affected_partitions = self.current.merge_once(
            batch_id, self._newest(parsed_df), self._newest
        )
        self.figures.replace_partitions(
            self.current.read_partitions(affected_partitions)
            .groupBy("date")
            .agg(
                F.count("*").alias("articles"),
                F.sum("daily_views").alias("total_views"),
                F.sum(F.col("versions") - 1).alias("superseded_rows"),
                argmax("page_title", "daily_views").alias("top_title"),
                F.max("daily_views").alias("top_views"),
            )
        )

    def result(self) -> DataFrame:
        """Return the daily metrics, computed from the latest version of each row."""
        return self.figures.read()

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return df.groupBy("date", "page_title").agg(
            F.max("row_id").alias("row_id"),
            F.max_by("daily_views", "row_id").alias("daily_views"),
            F.sum("versions").alias("versions"),
        )


def stream_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``daily_totals`` out of date order and return each article's latest trend score."""
    job = LatestScores(spark, Destination(create_scratch_folder(spark, "stream")))
    run_replays(
        [job.start],
        Replay(
            read_table(spark, data_dir, "daily_totals"), arrival=F.hash(*DATE_PARTS)
        ),
    )
    return job.fold()


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``dashboard_feed`` out of order and return the dashboard's daily metrics."""
    job = CurrentFeed(spark, Destination(create_scratch_folder(spark, "stream")))
    run_replays(
        [job.start],
        Replay(read_table(spark, data_dir, "dashboard_feed"), arrival=F.hash("row_id")),
    )
    return job.result()
