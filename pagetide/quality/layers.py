"""Completeness, freshness and reconciliation checks across layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import to_epoch_hour, leading_date, from_epoch_hour
from pagetide.functions.numbers import or_zero, parse_count, safe_ratio
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules
from pagetide.plans.gold import GrowthRules, growth_gold, gold_days_for_month
from pagetide.sources.bronze import (
    filter_valid_folder_date,
    count_rows_per_date,
    filter_valid_file_time,
)
from pagetide.sources.silver import filter_valid_dates, stored_date
from pagetide.sources.tables import read_table

LOW_VOLUME_RATIO = 0.5
LATE_AFTER_HOURS = 3


def check_hourly_completeness(
    bronze_df: DataFrame,
    low_volume_ratio: float = LOW_VOLUME_RATIO,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> DataFrame:
    """Return every hour in the observed range, with a ``status`` of missing, thin, late or ok.

    An hour is ``thin`` if its line count is below ``low_volume_ratio`` times the median for that hour of day.
    """
    hour = F.col("hour")
    observed_df = (
        filter_valid_file_time(bronze_df)
        .groupBy(to_epoch_hour(F.col("hour_start")).alias("hour"))
        .agg(
            F.count_distinct("line_id").alias("line_count"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    # The window sees only one row per hour. Fill gaps by exploding each row up to the next observed hour.
    gap_end = F.coalesce(F.lead(hour).over(Window.orderBy(hour)) - 1, hour)
    has_rows = F.col("hours_later") == 0
    all_hours_df = (
        observed_df.withColumn("gap", gap_end - hour)
        .withColumn("hours_later", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            (hour + F.col("hours_later")).alias("hour"),
            F.when(has_rows, F.col("line_count")).alias("line_count"),
            F.when(has_rows, F.col("first_landed_at")).alias("first_landed_at"),
        )
        .withColumn(
            "typical_lines",
            F.median("line_count").over(Window.partitionBy(F.pmod(hour, 24))),
        )
    )
    status = (
        F.when(F.col("line_count").isNull(), "missing")
        .when(F.col("line_count") < low_volume_ratio * F.col("typical_lines"), "thin")
        .when(
            F.col("first_landed_at") > from_epoch_hour(hour + late_after_hours), "late"
        )
        .otherwise("ok")
    )
    return all_hours_df.select(
        from_epoch_hour(hour).alias("hour_start"),
        or_zero(F.col("line_count")).alias("line_count"),
        "first_landed_at",
        "typical_lines",
        status.alias("status"),
    )


def reconcile(
    bronze_df: DataFrame, silver_df: DataFrame, rules: ArticleRules = ENGLISH_ARTICLES
) -> DataFrame:
    """Compare stored silver totals with totals recomputed from bronze, per date.

    Both sides are unioned and aggregated together to avoid the extra shuffle of a join.
    """
    bronze_views_df = filter_valid_folder_date(
        bronze_df.filter(rules.keeps_row())
    ).select(
        "date",
        "page_title",
        F.lit(False).alias("is_stored"),
        parse_count(F.col("count_views")).alias("views"),
    )
    silver_views_df = filter_valid_dates(silver_df).select(
        "date",
        "page_title",
        F.lit(True).alias("is_stored"),
        F.col("daily_views").alias("views"),
    )
    is_stored = F.col("is_stored")
    views = F.col("views")
    comparison_df = (
        bronze_views_df.unionByName(silver_views_df)
        .groupBy("date", "page_title")
        .agg(
            F.bool_or(is_stored).alias("in_silver"),
            F.bool_or(~is_stored).alias("in_bronze"),
            F.sum(F.when(is_stored, views)).alias("stored"),
            F.sum(F.when(~is_stored, views)).alias("recomputed"),
        )
    )
    in_both = F.col("in_silver") & F.col("in_bronze")
    totals_match = F.col("stored").eqNullSafe(F.col("recomputed"))
    return comparison_df.groupBy("date").agg(
        F.count_if(in_both & totals_match).alias("equal_titles"),
        F.count_if(in_both & ~totals_match).alias("differing_titles"),
        F.count_if(~F.col("in_bronze")).alias("stored_only"),
        F.count_if(~F.col("in_silver")).alias("recomputed_only"),
        or_zero(F.sum("stored")).alias("stored_views"),
        or_zero(F.sum("recomputed")).alias("recomputed_views"),
    )


def check_freshness(layers: dict[str, DataFrame]) -> DataFrame:
    """Compute each layer's date bounds, gaps and lag from its ``row_count`` per nullable ``date``."""
    summaries = (
        counts_df.agg(
            F.lit(name).alias("layer"),
            or_zero(F.sum("row_count")).alias("row_count"),
            or_zero(F.sum(F.when(F.col("date").isNull(), F.col("row_count")))).alias(
                "undated_rows"
            ),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("date").cast("int").alias("dates_present"),
        )
        for name, counts_df in layers.items()
    )
    return reduce(DataFrame.unionByName, summaries).withColumns(
        {
            "dates_missing": F.datediff("last_date", "first_date")
            + 1
            - F.col("dates_present"),
            "days_behind": F.datediff(
                F.max("last_date").over(Window.partitionBy()), "last_date"
            ),
        }
    )


def compute_gold_coverage(
    silver_df: DataFrame, year: int, month: int, rules: GrowthRules = GrowthRules()
) -> DataFrame:
    """Compute how many silver rows and views are retained in growth gold, per date."""
    views_sum = or_zero(F.sum("daily_views"))
    silver_by_date = gold_days_for_month(silver_df, year, month).groupBy("date")
    gold_by_date = growth_gold(silver_df, year, month, rules).groupBy("date")
    gold_stats_df = gold_by_date.agg(
        F.count("*").alias("gold_rows"),
        views_sum.alias("gold_views"),
        F.count_if(F.col("rank_volume") > rules.rank_limit).alias("trending_only_rows"),
    )
    return (
        silver_by_date.agg(
            F.count("*").alias("silver_rows"), views_sum.alias("silver_views")
        )
        .join(gold_stats_df, "date")
        .withColumn("coverage", safe_ratio(F.col("gold_views"), F.col("silver_views")))
    )


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in ``hourly_views`` whose dump is missing, unusually small or late."""
    return check_hourly_completeness(read_table(spark, data_dir, "hourly_views"))


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``daily_totals`` against ``hourly_views`` to find days that need a rerun."""
    return reconcile(
        read_table(spark, data_dir, "hourly_views"),
        read_table(spark, data_dir, "daily_totals"),
    )


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date bounds, gaps and lag for the bronze, silver and dashboard layers."""
    row_count = F.count("*").alias("row_count")
    silver_df = read_table(spark, data_dir, "daily_totals")
    feed_df = read_table(spark, data_dir, "dashboard_feed")
    return check_freshness(
        {
            "bronze": count_rows_per_date(read_table(spark, data_dir, "hourly_views")),
            "silver": silver_df.groupBy(stored_date().alias("date")).agg(row_count),
            "dashboard": feed_df.groupBy(leading_date(F.col("date")).alias("date")).agg(
                row_count
            ),
        }
    )


def gold_traffic_coverage(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3
) -> DataFrame:
    """Report the share of each day's traffic retained by the top-500 filter."""
    return compute_gold_coverage(
        read_table(spark, data_dir, "daily_totals"), year, month
    )
