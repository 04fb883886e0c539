"""Audience breakdowns by platform, language, site and hour, which the silver layer aggregates or filters out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import or_zero, safe_ratio
from pagetide.functions.titles import DESKTOP_DOMAIN, ENGLISH_ARTICLES, MOBILE_DOMAIN
from pagetide.operators.ordering import top_n_per_group
from pagetide.plans.gold import BY_VOLUME
from pagetide.sources.bronze import (
    article_traffic,
    filter_valid_folder_date,
    filter_valid_file_time,
    with_positive_views,
)
from pagetide.sources.storage import materialize
from pagetide.sources.tables import read_table

TOP_PER_LANGUAGE = 20
SITE_ROLLUP_COLUMNS = ("site_kind", "lang", "platform")


def compute_platform_split(hourly_df: DataFrame) -> DataFrame:
    """Compute monthly desktop views, mobile views and mobile share for each English article."""

    def sum_domain_views(domain: str) -> Column:
        return or_zero(F.sum(F.when(F.col("domain_code") == domain, F.col("views"))))

    return (
        filter_valid_folder_date(article_traffic(hourly_df))
        .groupBy(F.trunc("date", "month").alias("month_start"), "page_title")
        .agg(
            sum_domain_views(DESKTOP_DOMAIN).alias("desktop_views"),
            sum_domain_views(MOBILE_DOMAIN).alias("mobile_views"),
        )
        .withColumn(
            "mobile_share",
            safe_ratio(
                F.col("mobile_views"), F.col("desktop_views") + F.col("mobile_views")
            ),
        )
    )


def rank_articles_by_language(
    hourly_df: DataFrame, sites_df: DataFrame, limit: int = TOP_PER_LANGUAGE
) -> DataFrame:
    """Return the most viewed articles per date in each language edition of the encyclopedia."""
    editions_df = sites_df.filter(
        (F.col("site_kind") == "encyclopedia") & F.col("lang").isNotNull()
    )
    totals_df = (
        with_positive_views(
            filter_valid_folder_date(hourly_df.filter(ENGLISH_ARTICLES.keeps_title()))
        )
        .join(editions_df, "domain_code")
        .groupBy("lang", "date", "page_title")
        .agg(F.sum("views").alias("daily_views"))
    )
    top_df = top_n_per_group(
        totals_df, ["lang", "date"], BY_VOLUME, limit, "rank_volume"
    )
    return top_df.select("lang", "date", "rank_volume", "page_title", "daily_views")


def build_site_rollup(hourly_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Roll up monthly row counts, views and exact distinct titles by site kind, language and platform.

    Pre-aggregating by site and title greatly reduces the number of rows that the grouping sets expand.
    """
    title_totals_df = (
        with_positive_views(filter_valid_folder_date(hourly_df))
        .groupBy(
            F.trunc("date", "month").alias("month_start"), "domain_code", "page_title"
        )
        .agg(F.count("*").alias("row_count"), F.sum("views").alias("views"))
        .join(sites_df, "domain_code", "left")
        .fillna("unknown", list(SITE_ROLLUP_COLUMNS))
    )
    grouping_sets = [
        ["month_start", *SITE_ROLLUP_COLUMNS[:depth]]
        for depth in range(len(SITE_ROLLUP_COLUMNS) + 1)
    ]
    return (
        title_totals_df.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            (len(SITE_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("row_count").alias("row_count"),
            F.sum("views").alias("total_views"),
            F.count_distinct("page_title").alias("titles"),
        )
        .fillna("all", list(SITE_ROLLUP_COLUMNS))
        .select(
            "month_start",
            "depth",
            *SITE_ROLLUP_COLUMNS,
            "row_count",
            "total_views",
            "titles",
        )
    )


def build_weekly_profile(hourly_df: DataFrame) -> DataFrame:
    """Aggregate English article views by site, weekday (1 is Monday) and UTC hour, with each slot's weekly share."""
    week_total = F.sum("avg_views").over(Window.partitionBy("domain_code"))
    file_totals_df = (
        article_traffic(hourly_df)
        .groupBy("domain_code", "file_path")
        .agg(F.sum("views").alias("views"))
    )
    return (
        filter_valid_file_time(file_totals_df)
        .groupBy("domain_code", (F.weekday("date") + 1).alias("weekday"), "hour_of_day")
        .agg(
            F.sum("views").alias("total_views"),
            F.count_distinct("date").cast("int").alias("days_seen"),
        )
        .withColumn("avg_views", F.col("total_views") / F.col("days_seen"))
        .withColumn("week_share", safe_ratio(F.col("avg_views"), week_total))
    )


def adjust_for_outages(hourly_df: DataFrame) -> DataFrame:
    """Scale up daily English article views by the share of a typical day's traffic that the available hours cover.

    Each hour of the day is weighted by its median views on the dates where it is present, so a missing
    peak hour counts more than an off-peak one. The output has a row for every date in the range. Dates
    with zero coverage, e.g. when all dumps are missing, are imputed with a typical day's total.
    """
    file_totals_df = (
        article_traffic(hourly_df)
        .groupBy("file_path")
        .agg(F.sum("views").alias("views"))
    )
    hour_totals_df = (
        filter_valid_file_time(file_totals_df)
        .groupBy("date", "hour_of_day")
        .agg(F.sum("views").alias("views"))
    )
    # The data is now reduced to one row per date and hour.
    hour_totals_df = materialize(hour_totals_df)
    baseline_df = hour_totals_df.groupBy("hour_of_day").agg(
        F.median("views").alias("typical")
    )
    date_spine_df = hour_totals_df.select(
        F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")
    )
    return (
        date_spine_df.join(
            hour_totals_df.join(baseline_df, "hour_of_day"), "date", "left"
        )
        .groupBy("date")
        .agg(
            F.count("hour_of_day").cast("int").alias("hours_present"),
            or_zero(F.sum("views")).alias("total_views"),
            or_zero(F.sum("typical")).alias("covered"),
        )
        .withColumn("whole_day", baseline_df.agg(F.sum("typical")).scalar())
        .withColumn("day_covered", safe_ratio(F.col("covered"), F.col("whole_day")))
        .withColumn(
            "adjusted_views",
            F.coalesce(
                safe_ratio(F.col("total_views"), F.col("day_covered")), "whole_day"
            ),
        )
        .drop("covered", "whole_day")
    )


def desktop_mobile_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return desktop and mobile views per article and month."""
    return compute_platform_split(read_table(spark, data_dir, "hourly_views"))


def top_articles_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 20 articles in each language edition."""
    return rank_articles_by_language(
        read_table(spark, data_dir, "hourly_views"),
        read_table(spark, data_dir, "site_codes"),
    )


def site_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traffic and distinct title counts by site kind, language and platform, with subtotals."""
    return build_site_rollup(
        read_table(spark, data_dir, "hourly_views"),
        read_table(spark, data_dir, "site_codes"),
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English article traffic by weekday and hour, for desktop and mobile."""
    return build_weekly_profile(read_table(spark, data_dir, "hourly_views"))


def outage_adjusted_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic adjusted for missing hourly dumps, so outages do not look like drops in traffic."""
    return adjust_for_outages(read_table(spark, data_dir, "hourly_views"))
