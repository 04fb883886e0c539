"""A compact daily archive of bronze, for all sites, that preserves hourly detail after the raw files are deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import date_parts
from pagetide.functions.numbers import parse_count
from pagetide.operators.shards import SHARD, task_count
from pagetide.operators.sieve import BloomFilter
from pagetide.sources.bronze import LINE_IDENTITY, shards_by_file_time, with_file_time
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import DATE_PARTS, filter_valid_dates
from pagetide.sources.storage import Location, materialize, create_scratch_folder
from pagetide.sources.tables import read_table

ARCHIVE_KEY = ("date", "domain_code", "page_title")
ARCHIVE_SCHEMA = (
    "domain_code string, page_title string, hours array<int>, hour_views array<bigint>, "
    "daily_views bigint, line_count bigint, year int, month int, day int"
)


def _parse_lines(df: DataFrame) -> DataFrame:
    return with_file_time(df.select(*LINE_IDENTITY)).withColumn(
        "views", parse_count(F.col("count_views"))
    )


def _is_complete() -> Column:
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*ARCHIVE_KEY, "views"))
    )


def _deduplicate_complete_lines(df: DataFrame) -> DataFrame:
    """Deduplicate complete lines, sharded so that all lines of an archive row are colocated."""
    return (
        shards_by_file_time(df)
        .deal(_parse_lines(df).filter(_is_complete()), "domain_code", "page_title")
        .distinct()
    )


def _deduplicate_lines(df: DataFrame) -> DataFrame:
    """Deduplicate lines, using a Bloom filter to shuffle and compare only rows whose hash may be repeated."""
    hashed = df.select(*LINE_IDENTITY, F.xxhash64(*LINE_IDENTITY).alias("hash"))
    hashes = hashed.select("hash").repartition(task_count(df, df.count()), "hash")
    duplicate_filter = BloomFilter(
        hashes.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return (
        duplicate_filter.held_back(hashed)
        .unionByName(duplicate_filter.passed(hashed).distinct())
        .drop("hash")
    )


class DailyArchive:
    """A date-partitioned archive with one row per date, site and title, plus a quarantine table for invalid lines.

    Timestamps come from file names. Lines missing a valid timestamp, site, title or parseable count are quarantined.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.days = PartitionedTable(spark, f"{path}/days", ARCHIVE_SCHEMA, DATE_PARTS)
        self.set_aside_path = f"{path}/set_aside"

    def take_in(self, bronze: DataFrame) -> None:
        """Overwrite the date partitions covered by the bronze rows, leaving all others unchanged.

        Raises ``ValueError`` if the written totals do not reconcile with bronze, which must then be retained.
        """
        by_hour = F.array(
            *(
                F.try_sum(F.when(F.col("hour_of_day") == hour, F.col("views")))
                for hour in range(24)
            )
        )
        hours = F.transform(
            by_hour, lambda views, hour: F.when(views.isNotNull(), hour)
        )
        daily_totals = (
            _deduplicate_complete_lines(bronze)
            .groupBy(SHARD, *ARCHIVE_KEY)
            .agg(
                F.array_compact(hours).alias("hours"),
                F.array_compact(by_hour).alias("hour_views"),
                F.try_sum("views").alias("daily_views"),
                F.count("*").alias("line_count"),
            )
        )
        self.days.replace_partitions(
            daily_totals.withColumns(date_parts(F.col("date"))).drop("date")
        )
        self._set_aside(
            _parse_lines(bronze).filter(~_is_complete()).select(*LINE_IDENTITY)
        )
        if mismatch := self.differences(bronze).orderBy("date").first():
            raise ValueError(
                f"The archive does not match bronze, first on {mismatch.date}"
            )

    def read(self) -> DataFrame:
        """Read the archive, replacing its partition columns with a ``date`` column."""
        return filter_valid_dates(self.days.read()).select(
            *ARCHIVE_KEY, "hours", "hour_views", "daily_views", "line_count"
        )

    def differences(self, bronze: DataFrame) -> DataFrame:
        """Return the bronze dates whose line or view totals differ from the archive's, with both sets of totals."""

        def sum_by_date(
            df: DataFrame, lines: Column, views: Column, alias: str
        ) -> DataFrame:
            totals = F.struct(
                F.sum(lines).alias("lines"),
                F.sum(views.cast("decimal(20)")).alias("views"),
            )
            return df.groupBy("date").agg(totals.alias(alias))

        expected = sum_by_date(
            _parse_lines(_deduplicate_lines(bronze)).filter(_is_complete()),
            F.lit(1),
            F.col("views"),
            "bronze",
        )
        actual = sum_by_date(
            self.read(), F.col("line_count"), F.col("daily_views"), "archived"
        )
        return expected.join(actual, "date", "left").filter(
            ~F.col("bronze").eqNullSafe(F.col("archived"))
        )

    def _set_aside(self, invalid_lines: DataFrame) -> None:
        spark = invalid_lines.sparkSession
        Location(spark, self.set_aside_path).make_folder()
        quarantined = spark.read.schema(invalid_lines.schema).parquet(
            self.set_aside_path
        )
        materialize(invalid_lines.subtract(quarantined)).write.mode("append").parquet(
            self.set_aside_path
        )


def bronze_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all of ``hourly_views`` into one verified row per date, site and title, with views by hour."""
    archive = DailyArchive(spark, create_scratch_folder(spark, "archive"))
    archive.take_in(read_table(spark, data_dir, "hourly_views"))
    return archive.read()
