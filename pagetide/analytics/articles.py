"""Article lifecycle analytics: per-article profiles and weekly cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import or_zero, sorted_median
from pagetide.operators.ordering import argmax
from pagetide.plans.gold import BY_VOLUME, with_daily_ranks
from pagetide.plans.reports import date_bounds, silver_days
from pagetide.sources.silver import load_active_days
from pagetide.sources.tables import read_table


def build_article_profiles(daily_df: DataFrame) -> DataFrame:
    """Summarize each title's lifetime, totals, peak, best daily rank and views over the table's last seven days."""
    days_ago = F.datediff(F.lit(date_bounds(daily_df).end), "date")
    last_week_views = [
        or_zero(F.sum(F.when(days_ago == offset, F.col("daily_views"))))
        for offset in range(6, -1, -1)
    ]
    return (
        with_daily_ranks(daily_df, rank=BY_VOLUME)
        .repartition("page_title")
        .groupBy("page_title")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("active_days"),
            F.sum("daily_views").alias("total_views"),
            sorted_median(F.sort_array(F.collect_list("daily_views"))).alias(
                "median_views"
            ),
            argmax("date", "daily_views").alias("peak_date"),
            F.max("daily_views").alias("peak_views"),
            F.min("rank").alias("best_rank"),
            F.array(*last_week_views).alias("last_week_views"),
        )
    )


def compute_cohort_retention(daily_df: DataFrame) -> DataFrame:
    """Group titles into cohorts by first active week and compute each cohort's weekly retention and views."""
    activity_df = (
        daily_df.groupBy("page_title", F.trunc("date", "week").alias("week"))
        .agg(F.sum("daily_views").alias("views"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("page_title")))
        .groupBy("cohort_week", "week")
        .agg(
            F.struct(F.count("*").alias("titles"), F.sum("views").alias("views")).alias(
                "figures"
            )
        )
    )
    # One row per cohort, so both the map size and the unpartitioned window are bounded by the number of weeks.
    cohorts_df = activity_df.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "figures"))).alias("weeks"),
        F.max("week").alias("last_week"),
    )
    weeks_observed = (
        F.datediff(F.max("last_week").over(Window.partitionBy()), "cohort_week") / 7
    ).cast("int")
    initial_metrics = F.try_element_at("weeks", "cohort_week")
    week_metrics = F.try_element_at(
        "weeks", F.date_add("cohort_week", F.col("week_number") * 7)
    )
    return (
        cohorts_df.withColumn("weeks_observed", weeks_observed)
        .withColumn("week_number", F.explode(F.sequence(F.lit(0), "weeks_observed")))
        .select(
            "cohort_week",
            "week_number",
            initial_metrics["titles"].alias("cohort_titles"),
            or_zero(week_metrics["titles"]).alias("active_titles"),
            or_zero(week_metrics["views"]).alias("total_views"),
            (or_zero(week_metrics["titles"]) / initial_metrics["titles"]).alias(
                "retention"
            ),
        )
    )


def article_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per article for a detail view."""
    return build_article_profiles(
        silver_days(read_table(spark, data_dir, "daily_totals"))
    )


def article_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for articles grouped by their first week with traffic."""
    return compute_cohort_retention(load_active_days(spark, data_dir))
