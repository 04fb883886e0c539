"""Version history (SCD Type 2) of silver daily totals, used to reproduce the figures published on any past day."""

from __future__ import annotations

import datetime
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    utc_date,
    utc_time,
)
from pagetide.functions.numbers import parse_count
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules
from pagetide.plans.silver_upkeep import NIGHTLY_CUTOFF_HOURS
from pagetide.sources.bronze import LINE_IDENTITY, filter_valid_folder_date
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.storage import materialize, create_scratch_folder
from pagetide.sources.tables import read_table

VERSION_KEY = ("date", "page_title", "valid_from")
HISTORY_SCHEMA = "date date, page_title string, valid_from timestamp, valid_to timestamp, daily_views bigint, added_views bigint"
END_OF_MARCH = datetime.datetime(2026, 3, 31, 6, tzinfo=datetime.timezone.utc)


def valid_from_time() -> Column:
    """Return the time of the first nightly run after a row's ``date`` ends and at or after its ``landed_at``."""
    cutoff_micros = NIGHTLY_CUTOFF_HOURS * SECONDS_PER_HOUR * MICROS_PER_SECOND
    previous_run_date = utc_date(
        F.timestamp_micros(F.unix_micros("landed_at") - cutoff_micros - 1)
    )
    return utc_time(F.greatest("date", previous_run_date + 1), NIGHTLY_CUTOFF_HOURS)


class SilverHistory:
    """History table with one row per date, title and nightly run that updated them, valid until the next update."""

    def __init__(
        self, spark: SparkSession, path: str, rules: ArticleRules = ENGLISH_ARTICLES
    ) -> None:
        self.table = PartitionedTable(spark, path, HISTORY_SCHEMA)
        self.rules = rules

    def take_in(
        self, rows: DataFrame, end_time: datetime.datetime | None = None
    ) -> None:
        """Incrementally merge new bronze rows into the history, for runs up to and including ``end_time``.

        Redelivered rows are deduplicated, keeping the earliest landing time. Only files with new data are shuffled,
        and only the affected date partitions are rewritten.
        """
        is_pending = ~self._is_taken() & (
            valid_from_time() <= F.lit(end_time) if end_time else F.lit(True)
        )
        file_landings = filter_valid_folder_date(
            rows.select("file_path", "landed_at").distinct()
        )
        pending_files = materialize(
            file_landings.filter(is_pending).select("file_path", "date").distinct()
        )
        increments = materialize(
            rows.filter(self.rules.keeps_row())
            .join(pending_files, "file_path")
            .groupBy("date", *LINE_IDENTITY)
            .agg(F.min("landed_at").alias("landed_at"))
            .filter(is_pending)
            .groupBy("date", "page_title", valid_from_time().alias("valid_from"))
            .agg(
                F.try_sum(parse_count(F.col("count_views"))).alias("added_views"),
                F.max("landed_at").alias("landed"),
            )
        )
        watermark_exprs = (
            F.max(F.unix_micros(col_name)) for col_name in ("valid_from", "landed")
        )
        dates, run_watermark, landing_watermark = increments.agg(
            F.collect_set("date"), *watermark_exprs
        ).first()
        if dates:
            self.table.merge_once(
                f"{run_watermark}_{landing_watermark}",
                increments,
                _build_versions,
                [(date,) for date in dates],
            )

    def read(self) -> DataFrame:
        """Return all versions. Current versions have a null ``valid_to``."""
        return self.table.read().drop("added_views")

    def as_of(self, time: datetime.datetime) -> DataFrame:
        """Return a snapshot of the silver table as of ``time``."""
        is_valid = (F.col("valid_from") <= time) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > time)
        )
        return (
            self.read()
            .filter((F.col("date") < utc_date(F.lit(time))) & is_valid)
            .drop("valid_from", "valid_to")
        )

    def _is_taken(self) -> Column:
        """Build a predicate matching rows that have already been merged.

        Each batch ID holds two high-water marks: the batch's latest ``valid_from`` and latest landing time.
        Any row at or below both has been processed.
        """
        conditions, max_landing_watermark = [], None
        watermarks = (
            tuple(map(int, batch_id.split("_")))
            for batch_id in self.table.merged_batches()
        )
        for run_watermark, landing_watermark in sorted(watermarks, reverse=True):
            if (
                max_landing_watermark is None
                or landing_watermark > max_landing_watermark
            ):
                conditions.append(
                    (F.unix_micros(valid_from_time()) <= run_watermark)
                    & (F.unix_micros("landed_at") <= landing_watermark)
                )
                max_landing_watermark = landing_watermark
        return reduce(operator.or_, conditions, F.lit(False))


def _build_versions(rows: DataFrame) -> DataFrame:
    """Compute running totals and validity intervals from each run's added views.

    Window partitions stay small because each date and title gets at most one version per night.
    """
    version_window = Window.partitionBy("date", "page_title").orderBy("valid_from")
    versions = rows.repartition("date", "page_title").groupBy(*VERSION_KEY)
    return versions.agg(F.try_sum("added_views").alias("added_views")).withColumns(
        {
            "valid_to": F.lead("valid_from").over(version_window),
            "daily_views": F.try_sum("added_views").over(version_window),
        }
    )


def silver_revision_history(
    spark: SparkSession, data_dir: str, first_run: datetime.datetime = END_OF_MARCH
) -> DataFrame:
    """Return every version of each daily total in ``hourly_views``.

    Runs an initial load through ``first_run``, then an incremental load of the remaining rows.
    """
    rows = read_table(spark, data_dir, "hourly_views")
    history = SilverHistory(spark, create_scratch_folder(spark, "history"))
    history.take_in(rows, first_run)
    history.take_in(rows)
    return history.read()
