"""Build the silver layer: filter hourly bronze rows to articles and aggregate views per article and day."""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import date_parts
from pagetide.functions.links import extract_dump_date_digits
from pagetide.functions.numbers import or_zero, parse_count
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules
from pagetide.sources.bronze import (
    RAW_FIELDS,
    bronze_folder,
    filter_valid_day_folder,
    filter_by_month,
    latest_landing_time,
    count_rows_per_date,
)
from pagetide.sources.dumps import scan_dumps
from pagetide.sources.landing import write_dumps_to_bronze
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import (
    DATE_PARTS,
    SILVER_KEY,
    BuildWatermarks,
    filter_valid_dates,
    silver_table,
)
from pagetide.sources.storage import materialize, create_scratch_folder
from pagetide.sources.tables import read_table

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10
SAMPLE_TITLES = 20


@dataclass(frozen=True)
class DayReport:
    """Row counts, corrupt files and samples from a daily run, for manual review."""

    raw_rows: int
    kept_rows: int
    silver_rows: int
    damaged_files: list[str]
    raw_sample: list[Row]
    kept_sample: list[Row]
    most_viewed: list[Row]


def _daily_views() -> Column:
    """Sum the view counts. The result is null if none can be parsed or the sum overflows 64 bits."""
    return F.try_sum(parse_count(F.col("count_views"))).alias("daily_views")


def aggregate_daily_views(articles_df: DataFrame) -> DataFrame:
    """Aggregate dated rows, already filtered to articles, into daily silver totals."""
    return (
        articles_df.groupBy("date", "page_title")
        .agg(_daily_views())
        .withColumns(date_parts(F.col("date")))
        .select(*SILVER_KEY, "daily_views")
    )


def to_silver(dated_df: DataFrame, rules: ArticleRules = ENGLISH_ARTICLES) -> DataFrame:
    """Filter dated bronze rows to articles and sum daily views across all hours and included domains."""
    return aggregate_daily_views(dated_df.filter(rules.keeps_row()))


def build_month_from_files(
    bronze_root: str,
    silver: PartitionedTable,
    year: int,
    month: int,
    rules: ArticleRules = ENGLISH_ARTICLES,
) -> list[str]:
    """Overwrite one month of silver from its gzip files. Skip corrupt files and return a capped list of them."""
    scan = scan_dumps(silver.spark, bronze_folder(bronze_root, year, month))
    BuildWatermarks(silver).record(scan.listed_at, year, month)
    silver.replace(
        to_silver(filter_valid_day_folder(scan.lines, year, month), rules), year, month
    )
    return scan.damaged_files


def build_month_from_rows(
    bronze_df: DataFrame,
    silver: PartitionedTable,
    year: int,
    month: int,
    rules: ArticleRules = ENGLISH_ARTICLES,
) -> None:
    """Overwrite one month of silver from bronze rows that are already split into fields."""
    BuildWatermarks(silver).record(latest_landing_time(bronze_df), year, month)
    silver.replace(
        to_silver(filter_by_month(bronze_df, year, month), rules), year, month
    )


def report_undated_rows(bronze_df: DataFrame) -> int:
    """Count and log the bronze rows that belong to no month because their partition date is invalid."""
    undated_count = (
        count_rows_per_date(bronze_df)
        .filter(F.col("date").isNull())
        .agg(or_zero(F.sum("row_count")))
        .first()[0]
    )
    log.info("%d bronze rows have no real date", undated_count)
    return undated_count


def build_day_from_files(
    bronze_root: str,
    silver: PartitionedTable,
    year: int,
    month: int,
    day: int,
    rules: ArticleRules = ENGLISH_ARTICLES,
) -> DayReport:
    """Overwrite one daily silver partition from its gzip files in the bronze layout."""
    folder = bronze_folder(bronze_root, year, month, day)
    return build_day_from_folder(folder, silver, datetime.date(year, month, day), rules)


def build_day_from_folder(
    folder: str,
    silver: PartitionedTable,
    date: datetime.date,
    rules: ArticleRules = ENGLISH_ARTICLES,
) -> DayReport:
    """Overwrite one daily silver partition from the gzip files in any folder, regardless of file names.

    Totals and row counts are computed in a single pass over the lines.
    """
    scan = scan_dumps(silver.spark, folder)
    lines_df = scan.lines.select(*RAW_FIELDS)
    # Group rejected lines under a null title so they are still counted.
    by_title = lines_df.groupBy(
        F.when(rules.keeps_row(), F.col("page_title")).alias("page_title")
    )
    stats_df = materialize(by_title.agg(_daily_views(), F.count("*").alias("lines")))
    is_article = F.col("page_title").isNotNull()
    totals_df = stats_df.filter(is_article).drop("lines")
    BuildWatermarks(silver).record(scan.listed_at, date.year, date.month, date.day)
    silver.replace(totals_df, date.year, date.month, date.day)

    counts_df = stats_df.agg(
        or_zero(F.sum("lines")),
        or_zero(F.sum(F.when(is_article, F.col("lines")))),
        F.count_if(is_article),
    )
    report = DayReport(
        *counts_df.first(),
        damaged_files=scan.damaged_files,
        raw_sample=lines_df.take(SAMPLE_ROWS),
        kept_sample=lines_df.filter(rules.keeps_row()).take(SAMPLE_ROWS),
        most_viewed=totals_df.orderBy(F.desc("daily_views"), "page_title").take(
            SAMPLE_TITLES
        ),
    )
    log.info("Silver for %s: %s", date, report)
    return report


def _stage_bronze_files(spark: SparkSession, data_dir: str, date_prefix: str) -> str:
    """Stage the dumps whose date starts with ``date_prefix`` as bronze files in a new scratch folder."""
    root = create_scratch_folder(spark, "lake")
    dumps_df = read_table(spark, data_dir, "dump_files")
    write_dumps_to_bronze(
        dumps_df.filter(extract_dump_date_digits(F.col("url")).startswith(date_prefix)),
        root,
    )
    return root


def silver_month_from_files(
    spark: SparkSession,
    data_dir: str,
    year: int = 2026,
    month: int = 3,
    files_per_day: int = 1,
) -> DataFrame:
    """Run the monthly silver job on the gzip payloads in ``dump_files`` and return the written table."""
    root = _stage_bronze_files(spark, data_dir, f"{year:04d}{month:02d}")
    silver = silver_table(spark, f"{root}/silver", files_per_day)
    build_month_from_files(root, silver, year, month)
    return silver.read()


def silver_month_from_rows(
    spark: SparkSession,
    data_dir: str,
    year: int = 2026,
    month: int = 3,
    files_per_day: int = 1,
) -> DataFrame:
    """Run the monthly silver job on ``hourly_views`` and return the written table."""
    bronze_df = read_table(spark, data_dir, "hourly_views")
    silver = silver_table(spark, create_scratch_folder(spark, "silver"), files_per_day)
    report_undated_rows(bronze_df)
    build_month_from_rows(bronze_df, silver, year, month)
    return silver.read()


def silver_single_day(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3, day: int = 1
) -> DataFrame:
    """Run the daily silver job on the gzip payloads in ``dump_files`` and return the written rows with ``date``."""
    root = _stage_bronze_files(spark, data_dir, f"{year:04d}{month:02d}{day:02d}")
    silver = silver_table(spark, f"{root}/silver")
    build_day_from_files(root, silver, year, month, day)
    return filter_valid_dates(silver.read()).select(
        *DATE_PARTS, "date", "page_title", "daily_views"
    )
