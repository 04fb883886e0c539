"""Silver table maintenance: partition rebuilds, upserts of late-arriving lines and backfills."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import utc_time
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules
from pagetide.operators.shards import SHARD, DateShards
from pagetide.operators.sieve import BloomFilter
from pagetide.plans.silver import (
    build_month_from_rows,
    aggregate_daily_views,
    to_silver,
)
from pagetide.sources.bronze import (
    LINE_IDENTITY,
    filter_valid_folder_date,
    latest_landing_time,
    filter_by_date,
    count_rows_per_date,
)
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import (
    SILVER_KEY,
    BuildWatermarks,
    filter_valid_dates,
    import_daily_totals,
    silver_table,
    stored_date,
)
from pagetide.sources.storage import Location, materialize, create_scratch_folder
from pagetide.sources.tables import read_table

log = logging.getLogger(__name__)

# The nightly run for a date processes data that landed by 06:00 UTC the next day.
NIGHTLY_CUTOFF_HOURS = 30

LATE_BATCH = "late-through-"


def rebuild_day(
    bronze_df: DataFrame,
    silver: PartitionedTable,
    date: datetime.date,
    rules: ArticleRules = ENGLISH_ARTICLES,
) -> None:
    """Recompute one day from bronze rows and overwrite its partition, even if the result is empty."""
    BuildWatermarks(silver).record(
        latest_landing_time(bronze_df), date.year, date.month, date.day
    )
    silver.replace(
        to_silver(filter_by_date(bronze_df, date), rules),
        date.year,
        date.month,
        date.day,
    )


def add_up(silver_rows: DataFrame) -> DataFrame:
    """Sum ``daily_views`` per article and day. The sum is null if all values are null or on overflow."""
    return silver_rows.groupBy(*SILVER_KEY).agg(
        F.try_sum("daily_views").alias("daily_views")
    )


def _aggregate_in_shards(silver_rows: DataFrame) -> DataFrame:
    """Aggregate full daily partitions like ``add_up``, using a single shuffle that also shards them for writing."""
    dated_df = silver_rows.withColumn("date", stored_date())
    sharded_df = DateShards.of(dated_df).deal(dated_df, "page_title")
    return sharded_df.groupBy(SHARD, *SILVER_KEY).agg(
        F.try_sum("daily_views").alias("daily_views")
    )


def find_late_lines(
    bronze_df: DataFrame, is_new: Column, rules: ArticleRules = ENGLISH_ARTICLES
) -> DataFrame:
    """Return deduplicated article lines whose first delivery missed the nightly cutoff and matches ``is_new``.

    Late deliveries are rare, so their file paths and line IDs are used to build a Bloom filter. Only the rows
    that pass it, including a few false positives, are shuffled to check for earlier deliveries.
    """

    def filter_late(deliveries_df: DataFrame) -> DataFrame:
        cutoff = utc_time(F.col("date"), NIGHTLY_CUTOFF_HOURS)
        return filter_valid_folder_date(deliveries_df.filter(is_new)).filter(
            F.col("landed_at") > cutoff
        )

    articles_df = bronze_df.filter(rules.keeps_row())
    candidates_df = BloomFilter(
        filter_late(articles_df).select("file_path", "line_id")
    ).passed(articles_df)
    first_deliveries_df = candidates_df.groupBy(*LINE_IDENTITY).agg(
        F.min("landed_at").alias("landed_at")
    )
    return filter_late(first_deliveries_df).select(
        "date", "page_title", "count_views", "landed_at"
    )


def merge_late_lines(
    bronze_df: DataFrame,
    silver: PartitionedTable,
    rules: ArticleRules = ENGLISH_ARTICLES,
) -> DataFrame:
    """Upsert unprocessed late-arriving lines into silver, reading and rewriting only the affected partitions.

    Each batch is named after its latest landing time, which is the watermark for the next merge. Lines
    already included in a partition build are skipped, so the job is safe to rerun on the full bronze table
    as it grows. Returns the merged keys, with ``change`` set to ``inserted`` or ``updated``.
    """
    landed_micros = F.unix_micros("landed_at")
    watermarks = [
        int(name.removeprefix(LATE_BATCH))
        for name in silver.merged_batches()
        if name.startswith(LATE_BATCH)
    ]
    unmerged_df = find_late_lines(
        bronze_df, landed_micros > max(watermarks) if watermarks else F.lit(True), rules
    )
    new_df = materialize(
        unmerged_df.filter(
            ~BuildWatermarks(silver).cover(F.col("date"), F.col("landed_at"))
        )
    )
    new_watermark, dates = new_df.agg(
        F.max(landed_micros), F.collect_set("date")
    ).first()
    increments_df = materialize(aggregate_daily_views(new_df))
    partitions = [(date.year, date.month, date.day) for date in dates]
    keys_df = increments_df.select(*SILVER_KEY)
    existing_df = (
        BloomFilter(keys_df)
        .passed(silver.read_partitions(partitions))
        .select(*SILVER_KEY, F.lit("updated").alias("change"))
    )
    changes_df = materialize(keys_df.join(existing_df, list(SILVER_KEY), "left"))
    if partitions:
        silver.merge_once(
            f"{LATE_BATCH}{new_watermark}",
            increments_df,
            _aggregate_in_shards,
            partitions,
        )
    return changes_df.fillna({"change": "inserted"})


def with_change_type(silver_rows: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add ``change`` from ``merge_late_lines``, defaulting to ``kept``. Most unchanged rows avoid the shuffle."""
    bloom_filter = BloomFilter(changes_df.select(*SILVER_KEY))
    joined_df = bloom_filter.passed(silver_rows).join(
        changes_df, list(SILVER_KEY), "left"
    )
    return joined_df.unionByName(
        bloom_filter.held_back(silver_rows), allowMissingColumns=True
    ).fillna({"change": "kept"})


def backfill(
    bronze_df: DataFrame,
    silver: PartitionedTable,
    max_months: int | None = None,
    rules: ArticleRules = ENGLISH_ARTICLES,
) -> list[datetime.date]:
    """Build silver for every bronze month without a completion marker, oldest first.

    A marker is created only after the month's write succeeds, and a month without one is fully overwritten.
    ``max_months`` limits the number of months per run. Returns the first day of each month that was built.
    """
    marker_dir = Location(silver.spark, f"{silver.path}/_backfill")
    completed_months = set(marker_dir.child_names())
    months = (
        count_rows_per_date(bronze_df)
        .agg(F.collect_set(F.trunc("date", "month")))
        .first()[0]
    )
    pending_months = [
        month for month in sorted(months) if f"{month:%Y-%m}" not in completed_months
    ][:max_months]
    for month in pending_months:
        build_month_from_rows(bronze_df, silver, month.year, month.month, rules)
        (marker_dir / f"{month:%Y-%m}").write_text()
        log.info("Backfilled %s", f"{month:%Y-%m}")
    return pending_months


def silver_day_overwrite(
    spark: SparkSession, data_dir: str, date: datetime.date = datetime.date(2026, 3, 15)
) -> DataFrame:
    """Return ``daily_totals`` after recomputing one day from ``hourly_views``."""
    silver = import_daily_totals(
        spark, data_dir, create_scratch_folder(spark, "silver")
    )
    rebuild_day(read_table(spark, data_dir, "hourly_views"), silver, date)
    return silver.read()


def silver_late_rows_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``daily_totals`` after upserting late lines from ``hourly_views``, with each row's change type."""
    silver = import_daily_totals(
        spark, data_dir, create_scratch_folder(spark, "silver")
    )
    changes_df = merge_late_lines(read_table(spark, data_dir, "hourly_views"), silver)
    return with_change_type(silver.read(), changes_df)


def silver_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after one month, resume it, and return row counts and total views per date."""
    bronze_df = read_table(spark, data_dir, "hourly_views")
    silver = silver_table(spark, create_scratch_folder(spark, "silver"))
    backfill(bronze_df, silver, max_months=1)
    backfill(bronze_df, silver)
    by_date = filter_valid_dates(silver.read()).groupBy("date")
    return by_date.agg(
        F.count("*").alias("silver_rows"), F.sum("daily_views").alias("total_views")
    )
