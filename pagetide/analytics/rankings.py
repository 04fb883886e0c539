"""Daily top-N rankings: membership, streaks, churn and agreement between the two trend metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import safe_ratio, score_sort_key
from pagetide.functions.trends import MIN_PREVIOUS_VIEWS, growth_percent, trend_score
from pagetide.operators.calendar import Calendar
from pagetide.operators.ordering import Desc, argmax, with_row_numbers, top_n_per_group
from pagetide.plans.gold import BY_GROWTH, BY_VOLUME, RANK_LIMIT
from pagetide.sources.silver import (
    filter_valid_dates,
    load_active_days,
    title_history_window,
    with_previous_views,
    with_previous_views_in_month,
)
from pagetide.sources.tables import read_table

SHORTLIST_SIZE = 20
SWEEP_THRESHOLDS = (1, 50, 100, MIN_PREVIOUS_VIEWS, 1000, 5000)


def get_daily_top_titles(daily_df: DataFrame, limit: int = SHORTLIST_SIZE) -> DataFrame:
    """Return the most viewed titles per date, with their share of that date's views as ``day_share``."""
    top_df = top_n_per_group(
        daily_df.select("date", "page_title", "daily_views"),
        ["date"],
        BY_VOLUME,
        limit,
        "rank_volume",
    )
    totals_df = daily_df.groupBy("date").agg(F.sum("daily_views").alias("day_views"))
    day_share = safe_ratio(F.col("daily_views"), F.col("day_views")).alias("day_share")
    return top_df.join(totals_df, "date").select(
        "date", "rank_volume", "page_title", "daily_views", day_share
    )


def _rank_daily_titles(
    daily_df: DataFrame, calendar: Calendar, limit: int
) -> DataFrame:
    return top_n_per_group(daily_df, ["date"], BY_VOLUME, limit, "rank").withColumn(
        "position", calendar.position(F.col("date"))
    )


def find_top_list_streaks(daily_df: DataFrame, limit: int = RANK_LIMIT) -> DataFrame:
    """Find each title's streaks of consecutive dates in the top N. Dates absent from the input do not break a streak."""
    calendar = Calendar.of(daily_df)
    streak_id = F.col("position") - F.row_number().over(title_history_window())
    return (
        _rank_daily_titles(daily_df, calendar, limit)
        .withColumn("dates_missed", streak_id)
        .groupBy("page_title", "dates_missed")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("listed_days"),
            F.min("rank").alias("best_rank"),
            F.sum("daily_views").alias("streak_views"),
            (F.max("position") == len(calendar) - 1).alias("ongoing"),
        )
        .drop("dates_missed")
    )


def compute_top_list_churn(daily_df: DataFrame, limit: int = RANK_LIMIT) -> DataFrame:
    """Compare each date's top N with the previous one: retained, new, returning and dropped titles, and top rank gain."""
    prev_position = F.lag("position").over(title_history_window())
    is_retained = prev_position == F.col("position") - 1
    transition = (
        F.when(prev_position.isNull(), "debut")
        .when(is_retained, "stay")
        .otherwise("comeback")
    )
    transitions_df = _rank_daily_titles(
        daily_df, Calendar.of(daily_df), limit
    ).withColumns(
        {
            "move": transition,
            "rank_change": F.col("rank") - F.lag("rank").over(title_history_window()),
        }
    )
    rank_improved = (F.col("move") == "stay") & (F.col("rank_change") < 0)
    daily_stats_df = transitions_df.groupBy("date").agg(
        F.count("*").alias("listed"),
        F.count_if(F.col("move") == "stay").alias("stayed"),
        F.count_if(F.col("move") == "debut").alias("debuts"),
        F.count_if(F.col("move") == "comeback").alias("comebacks"),
        F.min(F.when(rank_improved, F.struct("rank_change", "page_title"))).alias(
            "best"
        ),
    )
    # The unpartitioned window only processes one row per date.
    churn_df = daily_stats_df.withColumn(
        "exits", F.lag("listed").over(Window.orderBy("date")) - F.col("stayed")
    )
    return churn_df.filter(F.col("exits").isNotNull()).select(
        "date",
        *(
            F.col(name).cast("int")
            for name in ("stayed", "debuts", "comebacks", "exits")
        ),
        F.col("best.page_title").alias("top_climber"),
        (-F.col("best.rank_change")).alias("climb"),
    )


def compute_metric_agreement(
    daily_df: DataFrame, min_previous_views: int = MIN_PREVIOUS_VIEWS
) -> DataFrame:
    """Measure daily rank agreement between percent growth and trend score, over the titles eligible for both."""
    views = F.col("daily_views")
    prev_views = F.col("prev_day_views")
    ranked_df = with_row_numbers(
        with_previous_views(daily_df).filter(prev_views >= min_previous_views),
        ["date"],
        by_growth=[
            Desc(growth_percent(views, prev_views, min_previous_views)),
            "page_title",
        ],
        by_score=[Desc(score_sort_key(trend_score(views, prev_views))), "page_title"],
    )
    worst_rank = F.greatest("by_growth", "by_score")
    title_count = F.count("*").cast("double")
    sum_squared_diffs = F.sum(F.pow(F.col("by_growth") - F.col("by_score"), 2))
    return ranked_df.groupBy("date").agg(
        F.count("*").alias("eligible_titles"),
        F.count_if(worst_rank <= SHORTLIST_SIZE).cast("int").alias("shared_top_twenty"),
        F.bool_or(worst_rank == 1).alias("same_leader"),
        (
            1
            - safe_ratio(
                6 * sum_squared_diffs, title_count * (title_count * title_count - 1)
            )
        ).alias("rank_correlation"),
    )


def sweep_thresholds(
    silver_df: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """For each date and threshold, count eligible titles and report the top title and views of the gold growth top 20.

    As in the gold layer, previous views come from the same month, and ineligible rows are ranked with 0 growth.
    Rows are bucketed by the highest threshold they meet. Only a bucket's top rows by growth or by title order can
    reach any top 20, so only those are replicated per threshold, which makes additional thresholds cheap.
    """
    views = F.col("daily_views")
    prev_views = F.col("prev_day_views")
    keys = ["date", "min_previous_views"]
    bucket = F.array_max(
        F.array(
            *(F.when((prev_views >= max(n, 1)) & (views > 0), n) for n in thresholds)
        )
    )
    growth = growth_percent(views, prev_views, 1)
    is_eligible = F.col("reached") >= F.col("min_previous_views")
    df = with_previous_views_in_month(filter_valid_dates(silver_df)).withColumns(
        {"reached": bucket, "view_delta_pct": growth}
    )

    def explode_thresholds(small_df: DataFrame) -> DataFrame:
        return small_df.withColumn(
            "min_previous_views", F.explode(F.lit(sorted(set(thresholds))))
        )

    by_growth_df, by_title_df = (
        top_n_per_group(df, ["date", "reached"], order, SHORTLIST_SIZE)
        for order in (BY_GROWTH, ["page_title"])
    )
    ineligible_df = (
        explode_thresholds(by_title_df)
        .filter(~is_eligible.eqNullSafe(True))
        .withColumn("view_delta_pct", F.lit(0.0))
    )
    top_stats_df = (
        top_n_per_group(
            explode_thresholds(by_growth_df).filter(is_eligible).union(ineligible_df),
            keys,
            BY_GROWTH,
            SHORTLIST_SIZE,
        )
        .groupBy(*keys)
        .agg(
            argmax("page_title", "view_delta_pct").alias("top_title"),
            F.max("view_delta_pct").alias("top_growth_pct"),
            F.sum(views).alias("list_views"),
        )
    )
    counts = explode_thresholds(df.groupBy("date", "reached").count()).groupBy(*keys)
    return counts.agg(
        F.sum(F.when(is_eligible, F.col("count")).otherwise(0)).alias("eligible_titles")
    ).join(top_stats_df, keys)


def daily_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 most viewed articles and their share of the day's traffic."""
    return get_daily_top_titles(
        filter_valid_dates(read_table(spark, data_dir, "daily_totals"))
    )


def top_list_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's streaks of consecutive days in the daily top 500."""
    return find_top_list_streaks(load_active_days(spark, data_dir))


def top_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily churn of the top 500."""
    return compute_top_list_churn(load_active_days(spark, data_dir))


def trend_metric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily agreement between the percent growth and trend score rankings."""
    return compute_metric_agreement(load_active_days(spark, data_dir))


def growth_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily growth rankings across thresholds, to help tune the default of 500 previous views."""
    return sweep_thresholds(read_table(spark, data_dir, "daily_totals"))
