"""The silver table: at most one row of ``daily_views`` per article and day.

This grain bounds an article's row count by the number of days, so per-title windows and arrays
are safe throughout the library. The number of rows per date, in contrast, is unbounded.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pagetide.functions.dates import date_from_parts
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.storage import Location
from pagetide.sources.tables import read_table

SILVER_SCHEMA = "year int, month int, day int, page_title string, daily_views bigint"
DATE_PARTS = ("year", "month", "day")
SILVER_KEY = (*DATE_PARTS, "page_title")


def silver_table(
    spark: SparkSession, path: str, files_per_day: int | None = None
) -> PartitionedTable:
    """Return the silver table at ``path``, partitioned as ``year=YYYY/month=MM/day=DD``.

    Each day is written as at most ``files_per_day`` files. By default, the file count scales with partition size.
    """
    return PartitionedTable(spark, path, SILVER_SCHEMA, DATE_PARTS, files_per_day)


class BuildWatermarks:
    """High-water marks: the latest landing time processed for each month or day built from bronze.

    The late-data merge skips lines at or before the watermark, so builds and merges can run in any order.
    """

    def __init__(self, silver: PartitionedTable) -> None:
        self._file = Location(silver.spark, f"{silver.path}/_built_through")

    def record(
        self, landed_micros: int | None, year: int, month: int, day: int = 0
    ) -> None:
        """Record the watermark for one day, or for the whole month if ``day`` is 0."""
        if landed_micros is not None:
            watermarks = json.loads(self._text()) | {
                f"{year}-{month}-{day}": landed_micros
            }
            self._file.write_text(json.dumps(watermarks))

    def cover(self, date: Column, landed_at: Column) -> Column:
        """Check whether a build has already processed a line with this date and landing time.

        The watermark map stays small: it has at most one entry per day and one per month.
        """
        watermarks = F.from_json(F.lit(self._text()), "map<string, bigint>")
        period_keys = (
            F.concat_ws("-", F.year(date), F.month(date), day)
            for day in (F.lit(0), F.dayofmonth(date))
        )
        return F.coalesce(
            F.unix_micros(landed_at)
            <= F.greatest(*(watermarks[key] for key in period_keys)),
            F.lit(False),
        )

    def _text(self) -> str:
        return self._file.read_text() or "{}"


def import_daily_totals(
    spark: SparkSession, data_dir: str, path: str
) -> PartitionedTable:
    """Write the unpartitioned ``daily_totals`` input table as a date-partitioned silver table."""
    table = silver_table(spark, path)
    table.replace(read_table(spark, data_dir, "daily_totals"))
    return table


def stored_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns; null if they do not form a valid date."""
    return date_from_parts(*map(F.col, DATE_PARTS))


def filter_valid_dates(silver: DataFrame) -> DataFrame:
    """Keep rows with a valid partition date, and add it as ``date``."""
    return silver.withColumn("date", stored_date()).filter(F.col("date").isNotNull())


def active_days(silver: DataFrame) -> DataFrame:
    """Return ``date``, ``page_title`` and ``daily_views`` for rows with a valid date and at least one view."""
    return (
        filter_valid_dates(silver)
        .filter(F.col("daily_views") > 0)
        .select("date", "page_title", "daily_views")
    )


def load_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``active_days`` of the ``daily_totals`` input table, the starting point for most analyses."""
    return active_days(read_table(spark, data_dir, "daily_totals"))


def title_history_window() -> WindowSpec:
    """Return a window partitioned by title and ordered by date. Range frame offsets are in calendar days."""
    return Window.partitionBy("page_title").orderBy(F.unix_date("date"))


def with_previous_views(daily_df: DataFrame) -> DataFrame:
    """Add ``prev_day_views``: the views in the title's previous row, even across date gaps."""
    return daily_df.withColumn(
        "prev_day_views", F.lag("daily_views").over(title_history_window())
    )


def with_previous_views_in_month(daily_df: DataFrame) -> DataFrame:
    """Like ``with_previous_views``, but reset at each month boundary, as in the gold growth table."""
    month_window = Window.partitionBy("page_title", F.trunc("date", "month")).orderBy(
        "date"
    )
    return daily_df.drop(*DATE_PARTS).withColumn(
        "prev_day_views", F.lag("daily_views").over(month_window)
    )


def latest_views(daily_df: DataFrame, date: datetime.date | None) -> DataFrame:
    """Return each title's latest row as of ``date``, with ``prev_day_views`` from its latest row before ``date``.

    For rows on ``date`` this matches ``with_previous_views``, but it uses map-side aggregation and avoids a sort.
    """
    date_col = F.col("date")
    by_title = daily_df.filter(date_col <= F.lit(date)).groupBy("page_title")
    return by_title.agg(
        F.max(date_col).alias("date"),
        F.max_by("daily_views", date_col).alias("daily_views"),
        F.max_by("daily_views", F.when(date_col < F.lit(date), date_col)).alias(
            "prev_day_views"
        ),
    )


def title_series(daily_df: DataFrame) -> DataFrame:
    """Return one row per title with ``series``: an array of (``date``, ``daily_views``) structs sorted by date.

    Repartitions first, because partial aggregation of ``collect_list`` would not reduce the shuffle size.
    """
    series = F.sort_array(F.collect_list(F.struct("date", "daily_views")))
    return (
        daily_df.repartition("page_title")
        .groupBy("page_title")
        .agg(series.alias("series"))
    )
