"""Approximate metrics with known error, computed from compact sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.operators.frequent import find_heavy_hitters
from pagetide.sources.bronze import article_traffic, filter_valid_folder_date
from pagetide.sources.silver import filter_valid_dates, load_active_days
from pagetide.sources.storage import materialize, save, create_scratch_folder
from pagetide.sources.tables import read_table

# 2 ** 14 registers or entries per sketch give a standard error of about 0.8%.
SKETCH_BITS = 14

# Start of each window, in calendar days relative to its end date.
WINDOW_START_OFFSETS = {
    "day": 0,
    "week": -6,
    "four_weeks": -27,
    "to_date": Window.unboundedPreceding,
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_MIN_SHARE = 0.001
HEAVY_HITTER_TOLERANCE = 0.0002

SAMPLE_THRESHOLD = 5000
SAMPLE_SEED = 1


def build_title_sketches(daily_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of titles per date, each at most 16 KB."""
    # Hash the titles first because the sketch ignores empty strings.
    return daily_df.groupBy("date").agg(
        F.hll_sketch_agg(F.xxhash64("page_title"), SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_titles(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct titles over the windows ending on each date, using only ``build_title_sketches`` output."""
    # The unpartitioned windows only process one sketch per date.
    windows = {
        span: Window.orderBy(F.unix_date("date")).rangeBetween(start, 0)
        for span, start in WINDOW_START_OFFSETS.items()
    }
    estimates = (
        F.struct(
            F.lit(span).alias("span"),
            F.count("*").over(window).cast("int").alias("days_present"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
                "unique_articles"
            ),
        )
        for span, window in windows.items()
    )
    return sketches_df.withColumn("spans", F.array(*estimates)).select(
        F.col("date").alias("end_date"), F.inline("spans")
    )


def estimate_view_quantiles(daily_df: DataFrame) -> DataFrame:
    """Estimate daily quantiles of views per article. Each is an observed value within 0.01% of the true rank."""
    estimates = F.percentile_approx(
        "daily_views", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    date_groups = daily_df.filter(F.col("daily_views").isNotNull()).groupBy("date")
    return date_groups.agg(
        F.count("*").alias("articles"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def find_heavy_hitter_articles(
    hourly_df: DataFrame,
    min_share: float = HEAVY_HITTER_MIN_SHARE,
    tolerance: float = HEAVY_HITTER_TOLERANCE,
) -> DataFrame:
    """Find titles in bronze with at least ``min_share`` of a date's views, within ``tolerance`` of the daily total."""
    traffic_df = filter_valid_folder_date(article_traffic(hourly_df))
    items_df = traffic_df.select("date", "page_title", "views").toDF(
        "group", "item", "weight"
    )
    return find_heavy_hitters(items_df, min_share, tolerance).toDF(
        "date", "page_title", "estimated_views", "day_views"
    )


def estimate_site_overlap(hourly_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Estimate title union and intersection sizes for each pair of sites in ``sites_df`` that have traffic.

    A single scan builds one theta sketch per site, so the self-join only involves the sketches.
    """
    sketches_df = materialize(
        hourly_df.filter(F.col("page_title").isNotNull())
        .join(sites_df, "domain_code", "left_semi")
        .groupBy("domain_code")
        .agg(F.theta_sketch_agg(F.xxhash64("page_title"), SKETCH_BITS).alias("sketch"))
        .withColumn("number", F.row_number().over(Window.orderBy("domain_code")))
    )
    preceding_row_numbers = F.sequence(F.lit(1), F.col("number") - 1)
    right_df = sketches_df.filter(F.col("number") > 1).withColumn(
        "number", F.explode(preceding_row_numbers)
    )
    pairs_df = sketches_df.toDF("site_a", "a", "number").join(
        right_df.toDF("site_b", "b", "number"), "number"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs_df.select(
        "site_a",
        "site_b",
        union_size.alias("union_titles"),
        intersection_size.alias("shared_titles"),
    )


def draw_weighted_sample(
    daily_df: DataFrame, threshold: int = SAMPLE_THRESHOLD, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample rows with probability ``min(views / threshold, 1)``, weighted so that view totals stay unbiased.

    Sampling uses a hash of the seed, date and title, so it is independent of input order and partitioning.
    """
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "date", "page_title"), 11
    ) / float(2**53)
    inclusion_probability = F.least(F.col("daily_views") / threshold, F.lit(1.0))
    return daily_df.filter(uniform_hash < inclusion_probability).withColumn(
        "weight", 1 / inclusion_probability
    )


def approx_unique_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article counts over daily, weekly and longer windows from persisted daily sketches."""
    sketches_df = build_title_sketches(
        filter_valid_dates(read_table(spark, data_dir, "daily_totals"))
    )
    return estimate_distinct_titles(
        save(sketches_df, f"{create_scratch_folder(spark, 'sketches')}/titles")
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of views per article."""
    return estimate_view_quantiles(
        filter_valid_dates(read_table(spark, data_dir, "daily_totals"))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily heavy-hitter articles with bounded error, without requiring the silver layer."""
    return find_heavy_hitter_articles(read_table(spark, data_dir, "hourly_views"))


def approx_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of titles shared by each pair of sites."""
    return estimate_site_overlap(
        read_table(spark, data_dir, "hourly_views"),
        read_table(spark, data_dir, "site_codes"),
    )


def weighted_traffic_sample(
    spark: SparkSession,
    data_dir: str,
    threshold: int = SAMPLE_THRESHOLD,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a weighted sample of the silver table for estimating population totals."""
    return draw_weighted_sample(load_active_days(spark, data_dir), threshold, seed)
