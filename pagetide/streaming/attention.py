"""Streaming jobs for top article rankings, traffic bursts and spike alerts.

Each job writes a micro-batch's view totals to its batch log, then updates its output table for the
affected dates. Totals only increase, so a date partition with rankings or alerts never becomes empty.
"""

from __future__ import annotations

import datetime
import math
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.dates import to_epoch_hour, utc_date, utc_time
from pagetide.functions.numbers import or_zero
from pagetide.functions.titles import ENGLISH_ARTICLES
from pagetide.functions.trends import MIN_PREVIOUS_VIEWS
from pagetide.operators.calendar import Calendar
from pagetide.operators.ordering import Desc, top_n_per_group
from pagetide.operators.shards import DateShards, task_count
from pagetide.operators.sieve import BloomFilter
from pagetide.sources.bronze import (
    article_traffic,
    shards_by_file_time,
    filter_valid_file_time,
    with_positive_views,
)
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import filter_valid_dates
from pagetide.sources.storage import materialize, create_scratch_folder
from pagetide.sources.tables import read_table
from pagetide.streaming.ledger import BatchLogTable
from pagetide.streaming.running import (
    Destination,
    Replay,
    replay_in_landing_order,
    run_replays,
)

MOST_READ_SCHEMA = "period_start timestamp, place int, page_title string, period_views bigint, date date"
BURST_SCHEMA = (
    "page_title string, first_hour timestamp, last_hour timestamp, "
    "busy_hours int, burst_views bigint, peak_views bigint, last_date date"
)
ALERT_SCHEMA = "date date, page_title string, prev_day_views bigint, alert_hour int, views_at_alert bigint, day_views bigint"


class _TitleHoursJob(ABC):
    """Base class for jobs that publish from ``views`` totals per ``date``, ``hour_of_day`` and ``page_title``."""

    def __init__(self, spark: SparkSession, config: Destination) -> None:
        self.destination = config
        self.sums = BatchLogTable(
            spark,
            config.path("sums"),
            "hour_of_day int, page_title string, views bigint",
            _add_up,
        )

    def start(self, rows: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of bronze rows."""
        return self.destination.start_batches(rows, self.apply_batch)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of bronze rows idempotently."""
        shards = shards_by_file_time(rows)
        if shards.calendar.dates:
            self.sums.record(batch_id, _add_up(self.additions(rows), shards))
            self.publish(shards.calendar, batch_id)

    @abstractmethod
    def additions(self, rows: DataFrame) -> DataFrame:
        """Return the bronze rows to aggregate, with their grouping keys and ``views``."""

    @abstractmethod
    def publish(self, batch_dates: Calendar, batch_id: int) -> None:
        """Update the output table after the batch's totals for ``batch_dates`` have been recorded."""


def _add_up(rows: DataFrame, shards: DateShards | None = None) -> DataFrame:
    return (
        (shards or DateShards.of(rows))
        .group(rows, "hour_of_day", "page_title")
        .agg(F.sum("views").alias("views"))
    )


class MostRead(_TitleHoursJob):
    """Rank the top articles in 24-hour windows that slide by ``step_hours``, aligned to midnight UTC."""

    def __init__(
        self,
        spark: SparkSession,
        config: Destination,
        step_hours: int = 6,
        limit: int = 20,
    ) -> None:
        if 24 % step_hours:
            raise ValueError("step_hours must divide 24")
        super().__init__(spark, config)
        self.step_hours, self.limit = step_hours, limit
        self.lists = PartitionedTable(spark, config.path("lists"), MOST_READ_SCHEMA)

    def additions(self, rows: DataFrame) -> DataFrame:
        """Bucket article views by step, so they are stored once instead of once per overlapping window."""
        step_start = F.col("hour_of_day") - F.col("hour_of_day") % self.step_hours
        return filter_valid_file_time(article_traffic(rows)).withColumn(
            "hour_of_day", step_start
        )

    def publish(self, batch_dates: Calendar, batch_id: int) -> None:
        """Recompute the rankings for windows that start on a batch date or the day before.

        Windows can extend into the next day, so one extra day is read on each side. Step totals are
        repartitioned by title before being exploded into windows, so each is shuffled only once.
        """
        date = F.col("date")
        steps_df = self.sums.read(batch_dates.widened(1, 1))
        num_partitions = task_count(steps_df, steps_df.count() * 24 // self.step_hours)
        window_starts = (
            utc_time(date, F.col("hour_of_day") - offset)
            for offset in range(0, 24, self.step_hours)
        )
        totals_df = (
            steps_df.repartition(num_partitions, "page_title")
            .select(
                F.explode(F.array(*window_starts)).alias("period_start"),
                "page_title",
                "views",
            )
            .withColumn("date", utc_date(F.col("period_start")))
            .filter(batch_dates.contains(date) | batch_dates.contains(date + 1))
            .groupBy("date", "period_start", "page_title")
            .agg(F.sum("views").alias("period_views"))
        )
        rank_order = [Desc("period_views"), "page_title"]
        self.lists.replace_partitions(
            top_n_per_group(totals_df, ["period_start"], rank_order, self.limit)
        )

    def result(self) -> DataFrame:
        """Return the published rankings."""
        return self.lists.read().drop("date")


class Bursts(_TitleHoursJob):
    """Sessionize each title's busy hours into bursts, with at most ``max_gap_hours`` between hour starts.

    A batch's delta for a busy hour is treated as a single-hour burst and merged with the stored bursts.
    The table is partitioned by end date, and only partitions with a changed burst are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Destination,
        busy_views: int = 500,
        max_gap_hours: int = 6,
    ) -> None:
        super().__init__(spark, config)
        self.busy_views = busy_views
        self.max_gap_hours = max_gap_hours
        self.bursts = PartitionedTable(
            spark, config.path("bursts"), BURST_SCHEMA, ("last_date",)
        )

    def additions(self, rows: DataFrame) -> DataFrame:
        return filter_valid_file_time(article_traffic(rows))

    def publish(self, batch_dates: Calendar, batch_id: int) -> None:
        deltas_df = materialize(self._gains(batch_dates, batch_id))
        if affected_dates := self._changing_dates(batch_dates, deltas_df):
            self.bursts.merge_once(
                batch_id, deltas_df, self._joined, [(date,) for date in affected_dates]
            )

    def result(self) -> DataFrame:
        """Return the current bursts, including those still open."""
        return self.bursts.read().drop("last_date")

    def _changing_dates(
        self, batch_dates: Calendar, deltas_df: DataFrame
    ) -> list[datetime.date]:
        """Return the dates of the deltas and the end dates of stored bursts that may merge with them."""
        min_date = batch_dates.widened(math.ceil(self.max_gap_hours / 24), 0)[
            0
        ].isoformat()
        stored_df = self.bursts.read_partitions(
            (date,) for date in self.bursts.leading_values() if date >= min_date
        )
        start = to_epoch_hour(F.col("first_hour"))
        end = to_epoch_hour(F.col("last_hour"))
        date = utc_date(F.col("last_hour")).alias("date")
        bounds_df = deltas_df.groupBy("page_title", date).agg(
            (F.min(start) - self.max_gap_hours).alias("low"),
            (F.max(end) + self.max_gap_hours).alias("high"),
        )
        candidates_df = stored_df.join(bounds_df, "page_title").filter(
            (end >= F.col("low")) & (start <= F.col("high"))
        )
        return Calendar.of(
            candidates_df.select(date).union(deltas_df.select(date))
        ).dates

    def _gains(self, batch_dates: Calendar, batch_id: int) -> DataFrame:
        """Return burst deltas: all views for newly busy hours, and only new views for hours already busy."""
        views = F.col("views")
        added_views = F.col("added")
        was_busy = views - added_views >= self.busy_views
        hour_start = utc_time(F.col("date"), F.col("hour_of_day"))
        totals_df = self.sums.read(batch_dates.dates)
        return (
            totals_df.repartition(
                task_count(totals_df, totals_df.count()), "date", "page_title"
            )
            .groupBy("date", "hour_of_day", "page_title")
            .agg(
                F.sum(views).alias("views"),
                F.sum(F.when(F.col("batch") == batch_id, views)).alias("added"),
            )
            .filter((added_views > 0) & (views >= self.busy_views))
            .select(
                "page_title",
                hour_start.alias("first_hour"),
                hour_start.alias("last_hour"),
                F.when(was_busy, 0).otherwise(1).alias("busy_hours"),
                F.when(was_busy, added_views).otherwise(views).alias("burst_views"),
                views.alias("peak_views"),
            )
        )

    def _joined(self, bursts_df: DataFrame) -> DataFrame:
        """Merge each title's bursts that overlap or are within ``max_gap_hours``. A title has at most two per hour."""
        title_window = Window.partitionBy("page_title").orderBy("first_hour")
        max_previous_end = F.max("last_hour").over(
            title_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_hours = or_zero(
            to_epoch_hour(F.col("first_hour")) - to_epoch_hour(max_previous_end)
        )
        return (
            bursts_df.withColumn("stands_apart", gap_hours > self.max_gap_hours)
            .withColumn("burst", F.count_if("stands_apart").over(title_window))
            .groupBy("page_title", "burst")
            .agg(
                F.min("first_hour").alias("first_hour"),
                F.max("last_hour").alias("last_hour"),
                F.sum("busy_hours").cast("int").alias("busy_hours"),
                F.sum("burst_views").alias("burst_views"),
                F.max("peak_views").alias("peak_views"),
                utc_date(F.max("last_hour")).alias("last_date"),
            )
            .drop("burst")
        )


class SpikeAlerts(_TitleHoursJob):
    """Alert once per date and title when cumulative views reach ``factor`` times the previous day's silver total.

    ``read_silver`` is called for every batch, so a running job picks up dates newly added to silver.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Destination,
        read_silver: Callable[[], DataFrame],
        factor: int = 3,
        min_previous_views: int = MIN_PREVIOUS_VIEWS,
    ) -> None:
        super().__init__(spark, config)
        self.read_silver = read_silver
        self.factor = factor
        self.min_previous_views = min_previous_views
        self.alerts = PartitionedTable(spark, config.path("alerts"), ALERT_SCHEMA)

    def additions(self, rows: DataFrame) -> DataFrame:
        """Keep all titles, because a day's first hours arrive before the previous day's silver data is built."""
        return filter_valid_file_time(
            with_positive_views(rows.filter(ENGLISH_ARTICLES.keeps_domain()))
        )

    def publish(self, batch_dates: Calendar, batch_id: int) -> None:
        """Recompute the alerts. Few titles qualify, so a Bloom filter drops most other rows before the join."""
        baseline_df = (
            filter_valid_dates(self.read_silver())
            .select(
                (F.col("date") + 1).alias("date"),
                "page_title",
                F.col("daily_views").alias("prev_day_views"),
            )
            .filter(
                batch_dates.contains(F.col("date"))
                & (F.col("prev_day_views") >= self.min_previous_views)
            )
        )
        cumulative_window = Window.partitionBy("date", "page_title").orderBy(
            "hour_of_day"
        )
        meets_threshold = F.col("views_so_far") >= self.factor * F.col("prev_day_views")
        self.alerts.replace_partitions(
            BloomFilter(baseline_df.select("date", "page_title"))
            .passed(self.sums.read(batch_dates.dates))
            .join(baseline_df, ["date", "page_title"])
            .withColumn("views_so_far", F.sum("views").over(cumulative_window))
            .groupBy("date", "page_title", "prev_day_views")
            .agg(
                F.min(F.when(meets_threshold, F.col("hour_of_day"))).alias(
                    "alert_hour"
                ),
                F.min(F.when(meets_threshold, F.col("views_so_far"))).alias(
                    "views_at_alert"
                ),
                F.sum("views").alias("day_views"),
            )
            .filter(F.col("alert_hour").isNotNull())
        )

    def result(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.alerts.read()


def _traffic_replay(spark: SparkSession, data_dir: str) -> Replay:
    bronze_df = read_table(spark, data_dir, "hourly_views")
    return replay_in_landing_order(
        bronze_df, "file_path", "domain_code", "page_title", "count_views"
    )


def stream_sliding_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``hourly_views`` and return the top articles per 24-hour window, sliding every six hours."""
    job = MostRead(spark, Destination(create_scratch_folder(spark, "stream")))
    run_replays([job.start], _traffic_replay(spark, data_dir))
    return job.result()


def stream_attention_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``hourly_views`` and return each article's periods of sustained high traffic."""
    job = Bursts(spark, Destination(create_scratch_folder(spark, "stream")))
    run_replays([job.start], _traffic_replay(spark, data_dir))
    return job.result()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``hourly_views`` and return spike alerts, using ``daily_totals`` as the baseline."""
    config = Destination(create_scratch_folder(spark, "stream"))
    job = SpikeAlerts(
        spark, config, lambda: read_table(spark, data_dir, "daily_totals")
    )
    run_replays([job.start], _traffic_replay(spark, data_dir))
    return job.result()
