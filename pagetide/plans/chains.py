"""Multi-layer pipelines in which each layer reads the output written by the previous one."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.exports import FALLBACK_PATHS, resolve_export_path, load_export
from pagetide.plans.gold import (
    GrowthRules,
    build_growth_gold,
    build_score_gold,
    growth_gold,
    save_single_file,
)
from pagetide.plans.ingest import ingest_month
from pagetide.plans.reports import (
    ALL_DATES,
    TOP_N,
    DateRange,
    date_bounds,
    publish_dashboard,
    top_trending,
)
from pagetide.plans.silver import (
    build_month_from_files,
    build_month_from_rows,
    to_silver,
)
from pagetide.sources.bronze import filter_valid_folder_date
from pagetide.sources.silver import DATE_PARTS, filter_valid_dates, silver_table
from pagetide.sources.storage import Location, create_scratch_folder
from pagetide.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Paths of the data lake's layers under a single root directory."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def score_gold(self) -> str:
        return f"{self.root}/gold/scores"

    @property
    def daily_gold(self) -> str:
        return f"{self.root}/gold/daily"

    @property
    def dashboard_sources(self) -> list[str]:
        """Dashboard fallback paths, used when none is configured. The monthly gold job publishes to the first."""
        return [f"{self.root}/{path}" for path in FALLBACK_PATHS]

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def silver_history(self) -> str:
        return f"{self.root}/silver_history"

    @property
    def live(self) -> str:
        return f"{self.root}/live"

    def growth_gold(self, year: int, month: int) -> str:
        return f"{self.root}/gold/growth-{year:04d}-{month:02d}"

    def dashboard(self, year: int, month: int) -> str:
        return f"{self.root}/dashboard/{year:04d}-{month:02d}"

    def progress(self, year: int, month: int) -> str:
        return f"{self.root}/progress/{year:04d}-{month:02d}"


def publish_month(
    spark: SparkSession,
    lake: Lake,
    year: int,
    month: int,
    rules: GrowthRules = GrowthRules(),
) -> DataFrame:
    """Build a month's growth gold from silver and publish it as the dashboard's default dataset."""
    gold = build_growth_gold(
        spark, lake.silver, lake.growth_gold(year, month), year, month, rules
    )
    save_single_file(gold, lake.dashboard_sources[0])
    return gold


def refresh_published_month(
    spark: SparkSession, lake: Lake, year: int, month: int
) -> None:
    """Republish a month's corrected gold if the dashboard currently shows that month."""
    published_path = lake.dashboard_sources[0]
    is_target_month = (F.col("year") == year) & (F.col("month") == month)
    if (
        Location(spark, published_path).exists()
        and not spark.read.parquet(published_path).filter(is_target_month).isEmpty()
    ):
        save_single_file(
            spark.read.parquet(lake.growth_gold(year, month)), published_path
        )


def run_dashboard(
    spark: SparkSession,
    lake: Lake,
    destination: str,
    configured: str | None = None,
    dates: DateRange = ALL_DATES,
    top_n: int = TOP_N,
) -> DataFrame:
    """Write the dashboard datasets from the ``configured`` path, falling back to the lake's published dataset."""
    export = spark.read.parquet(
        resolve_export_path(spark, configured, lake.dashboard_sources)
    )
    return publish_dashboard(export, destination, dates, top_n)


def rows_to_gold(rows: DataFrame, lake: Lake, year: int, month: int) -> DataFrame:
    """Build a month's silver and growth gold from bronze rows. Idempotent: both steps overwrite their output."""
    spark = rows.sparkSession
    build_month_from_rows(rows, silver_table(spark, lake.silver), year, month)
    return publish_month(spark, lake, year, month)


def rows_to_trending(rows: DataFrame, lake: Lake, top_n: int = TOP_N) -> DataFrame:
    """Build date-partitioned silver and score gold from bronze rows, and return the latest date's trending list."""
    spark = rows.sparkSession
    silver = silver_table(spark, lake.silver)
    silver.replace_partitions(to_silver(filter_valid_folder_date(rows)))
    build_score_gold(spark, lake.silver, lake.score_gold)
    # Silver is partitioned by date, so finding the latest date reads no data columns.
    latest_date = date_bounds(
        filter_valid_dates(silver.read().select(*DATE_PARTS).distinct())
    ).end
    return top_trending(load_export(spark, lake.score_gold), latest_date, top_n)


def run_month(
    pages: DataFrame,
    dumps: DataFrame,
    lake: Lake,
    year: int,
    month: int,
    from_scratch: bool = False,
) -> DataFrame:
    """Run one month's pipeline from listing pages to dashboard datasets and return the headline metrics.

    Completed steps are checkpointed in the lake, so a restart resumes at the first incomplete step.
    ``from_scratch`` reruns every step, for example after the site has published more files.
    """
    spark = pages.sparkSession
    gold_path = lake.growth_gold(year, month)
    dashboard_path = lake.dashboard(year, month)
    steps: dict[str, Callable[[], object]] = {
        "bronze": lambda: ingest_month(pages, dumps, year, month, lake.root),
        "silver": lambda: build_month_from_files(
            lake.root, silver_table(spark, lake.silver), year, month
        ),
        "gold": lambda: publish_month(spark, lake, year, month),
        "dashboard": lambda: publish_dashboard(
            spark.read.parquet(gold_path), dashboard_path
        ),
    }
    progress_file = Location(spark, lake.progress(year, month))
    if from_scratch:
        progress_file.write_text("")
    completed_steps = progress_file.read_text().split()
    for name, step in steps.items():
        if name in completed_steps:
            log.info("Step %s is already finished", name)
            continue
        step()
        completed_steps.append(name)
        progress_file.write_text("\n".join(completed_steps))
    return spark.read.parquet(f"{dashboard_path}/headline")


def bronze_to_gold_month(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3
) -> DataFrame:
    """Process one month of ``hourly_views`` through silver into the ranked gold dataset."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    return rows_to_gold(
        read_table(spark, data_dir, "hourly_views"), lake, year, month
    ).drop(*DATE_PARTS)


def daily_runs_to_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all of ``hourly_views`` through daily silver partitions and score gold into the latest trending list."""
    lake = Lake(create_scratch_folder(spark, "lake"))
    return rows_to_trending(read_table(spark, data_dir, "hourly_views"), lake).drop(
        "abs_change", "label"
    )


def listing_to_dashboard(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3
) -> DataFrame:
    """Run one month end to end, from ``listing_pages`` and ``dump_files`` to the dashboard's headline metrics."""
    pages = read_table(spark, data_dir, "listing_pages")
    dumps = read_table(spark, data_dir, "dump_files")
    return run_month(
        pages, dumps, Lake(create_scratch_folder(spark, "lake")), year, month
    )


def gold_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    year: int = 2026,
    month: int = 3,
    root: str | None = None,
) -> DataFrame:
    """Publish a month's gold from ``daily_totals`` to the default path and return the dashboard's detail table."""
    lake = Lake(root or create_scratch_folder(spark, "lake"))
    save_single_file(
        growth_gold(read_table(spark, data_dir, "daily_totals"), year, month),
        lake.dashboard_sources[0],
    )
    run_dashboard(spark, lake, lake.dashboard(year, month))
    metric_cols = (
        "daily_views",
        "prev_day_views",
        "view_delta_pct",
        "abs_change",
        "trend_score",
    )
    details = spark.read.parquet(f"{lake.dashboard(year, month)}/rows")
    return details.select(
        "place", "date", "page_title", *metric_cols, "rank_volume", "rank_trending"
    )
