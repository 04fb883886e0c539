"""Bronze layer helpers: the four raw text fields, plus the date and hour parsed from the file path."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import date_from_number, date_from_parts, utc_time
from pagetide.functions.links import BRONZE_FOLDER
from pagetide.functions.numbers import positive_count
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules
from pagetide.operators.evaluation import computed_once
from pagetide.operators.shards import DateShards

RAW_FIELDS = ("domain_code", "page_title", "count_views", "response_size")

# Deduplication key: rows that match on all of these columns are duplicate deliveries of the same line.
LINE_IDENTITY = ("line_id", "file_path", *RAW_FIELDS)

DATE_FOLDERS = r"/year=(\d+/month=\d+/day=\d+)/"
DUMP_TIME = r"pageviews-(\d{8}-(?:[01]\d|2[0-3]))[0-5]\d[0-5]\d\.gz\z"


def bronze_folder(root: str, year: int, month: int, day: int | None = None) -> str:
    """Return the bronze partition path under ``root`` for a month or a single day."""
    folder = f"{root}/{BRONZE_FOLDER}/year={year:04d}/month={month:02d}"
    return folder if day is None else f"{folder}/day={day:02d}"


def _extract_from_path(pattern: str) -> Column:
    return F.nullif(F.regexp_extract("file_path", pattern, 1), F.lit(""))


def with_folder_date(df: DataFrame) -> DataFrame:
    """Add ``date`` parsed from ``/year=Y/month=M/day=D/`` in ``file_path`` (padding optional), or null if invalid."""
    partition_path = F.col("_folders")
    date_parts = {
        "_year": F.substring_index(partition_path, "/", 1),
        "_month": F.substring_index(F.substring_index(partition_path, "/", 2), "=", -1),
        "_day": F.substring_index(partition_path, "=", -1),
    }
    return (
        df.withColumn("_folders", _extract_from_path(DATE_FOLDERS))
        .withColumns({name: part.try_cast("int") for name, part in date_parts.items()})
        .transform(computed_once, date=date_from_parts(*map(F.col, date_parts)))
        .drop("_folders", *date_parts)
    )


def filter_valid_folder_date(df: DataFrame) -> DataFrame:
    """Keep rows whose partition path contains a valid date, and add it as ``date``."""
    return with_folder_date(df).filter(F.col("date").isNotNull())


def filter_valid_day_folder(df: DataFrame, year: int, month: int) -> DataFrame:
    """Like ``filter_valid_folder_date``, but cheaper. All rows must come from the given month's folder."""
    day = F.substring_index(
        F.substring_index("file_path", "/day=", -1), "/", 1
    ).try_cast("int")
    return (
        df.withColumn("_day", day)
        .transform(
            computed_once,
            date=date_from_parts(F.lit(year), F.lit(month), F.col("_day")),
        )
        .filter(F.col("date").isNotNull())
        .drop("_day")
    )


def filter_by_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Keep rows whose partition path contains a valid date in the given month, and add it as ``date``.

    The substring predicates match any zero padding and are pushed down to the Parquet scan, which skips other months.
    """
    path = F.col("file_path")
    month_start = F.lit(datetime.date(year, month, 1))
    candidates = df.filter(
        path.contains(f"{year}/month=") & path.contains(f"{month}/day=")
    )
    return with_folder_date(candidates).filter(
        F.col("date").between(month_start, F.last_day(month_start))
    )


def filter_by_date(df: DataFrame, date: datetime.date) -> DataFrame:
    """Keep rows whose partition path matches the given date, and add it as ``date``."""
    candidates = df.filter(F.col("file_path").contains(f"{date.day}/"))
    return filter_by_month(candidates, date.year, date.month).filter(
        F.col("date") == date
    )


def with_file_time(df: DataFrame) -> DataFrame:
    """Add the UTC ``date`` and ``hour_of_day`` parsed from the file name; the date is null unless both are valid."""
    date = date_from_number(F.col("_day_number"))
    hour = F.substring("_time", 10, 2).cast("int")
    return (
        df.withColumn("_time", _extract_from_path(DUMP_TIME))
        .withColumn("_day_number", F.substring("_time", 1, 8).cast("int"))
        .transform(computed_once, date=date, hour_of_day=hour)
        .drop("_time", "_day_number")
    )


def filter_valid_file_time(df: DataFrame) -> DataFrame:
    """Keep rows whose file name has a valid UTC timestamp, and add ``date``, ``hour_of_day`` and ``hour_start``."""
    valid_df = with_file_time(df).filter(F.col("date").isNotNull())
    return valid_df.withColumn(
        "hour_start", utc_time(F.col("date"), F.col("hour_of_day"))
    )


def file_hour_of_day() -> Column:
    """Extract the hour (0-23) from the file name without validating the date; null if there is no match."""
    return F.substring(_extract_from_path(DUMP_TIME), 10, 2).cast("int")


def with_positive_views(df: DataFrame) -> DataFrame:
    """Add ``views``: ``count_views`` if it parses as a positive count, otherwise 0."""
    return df.withColumn("views", positive_count(F.col("count_views")))


def article_traffic(df: DataFrame, rules: ArticleRules = ENGLISH_ARTICLES) -> DataFrame:
    """Keep article rows and add the ``views`` count used by the traffic analyses."""
    return with_positive_views(df.filter(rules.keeps_row()))


def count_rows_per_file(df: DataFrame) -> DataFrame:
    """Return ``row_count`` per ``file_path``."""
    return df.groupBy("file_path").agg(F.count("*").alias("row_count"))


def shards_by_file_time(df: DataFrame) -> DateShards:
    """Build ``DateShards`` from the dates in the file names, parsing each distinct path only once."""
    return DateShards.of(with_file_time(count_rows_per_file(df)), F.col("row_count"))


def count_rows_per_date(df: DataFrame) -> DataFrame:
    """Return ``row_count`` per partition ``date`` (null for undated rows), parsing each distinct path only once."""
    return (
        with_folder_date(count_rows_per_file(df))
        .groupBy("date")
        .agg(F.sum("row_count").alias("row_count"))
    )


def latest_landing_time(df: DataFrame) -> int | None:
    """Return the latest ``landed_at`` in microseconds since the Unix epoch."""
    return df.agg(F.unix_micros(F.max("landed_at"))).first()[0]
