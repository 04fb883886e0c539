"""Period-over-period traffic changes at hourly, daily, weekly and monthly granularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import utc_time
from pagetide.functions.numbers import or_zero, score_sort_key
from pagetide.functions.trends import trend_score
from pagetide.operators.calendar import Calendar
from pagetide.operators.ordering import Desc, top_n_per_group
from pagetide.plans.gold import by_score, with_daily_ranks
from pagetide.sources.bronze import article_traffic, filter_valid_file_time
from pagetide.sources.silver import load_active_days, title_history_window
from pagetide.sources.tables import read_table

MOVERS_PER_DIRECTION = 50
TRENDING_PER_HOUR = 5


def compute_period_changes(daily_df: DataFrame) -> DataFrame:
    """Compute view changes from exactly one and seven days earlier, adding a row on the day a title drops to zero.

    A missing row counts as 0 views if its date was loaded, and as null otherwise.
    """
    calendar = Calendar.of(daily_df)
    date = F.col("date")

    def lag_views(lag_days: int) -> Column:
        return F.max("daily_views").over(
            title_history_window().rangeBetween(-lag_days, -lag_days)
        )

    def build_day_struct(
        row_date: Column, views: Column, prev_day_views: Column, prev_week_views: Column
    ) -> Column:
        fields = {
            "date": row_date,
            "daily_views": views,
            "day_before": prev_day_views,
            "week_before": prev_week_views,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def compute_change(baseline_col: str, lag_days: int) -> Column:
        return F.when(
            calendar.contains(date - lag_days),
            F.col("daily_views") - or_zero(F.col(baseline_col)),
        )

    has_gap_after = ~F.lead(date).over(title_history_window()).eqNullSafe(date + 1)
    current_day = build_day_struct(
        date, F.col("daily_views"), lag_views(1), lag_views(7)
    )
    gap_day = build_day_struct(
        F.when(has_gap_after, date + 1),
        F.lit(0).cast("long"),
        F.col("daily_views"),
        lag_views(6),
    )
    return (
        daily_df.select("page_title", F.array(current_day, gap_day).alias("days"))
        .select("page_title", F.inline("days"))
        .filter(calendar.contains(date))
        .withColumns(
            {
                "day_change": compute_change("day_before", 1),
                "week_change": compute_change("week_before", 7),
            }
        )
        .select("date", "page_title", "daily_views", "day_change", "week_change")
    )


def find_monthly_movers(
    daily_df: DataFrame, limit: int = MOVERS_PER_DIRECTION
) -> DataFrame:
    """Find the titles with the largest month-over-month gains and losses in average views per loaded day."""
    month = F.trunc("date", "month")
    views = F.col("daily_views")
    day_counts_df = (
        daily_df.select("date")
        .distinct()
        .groupBy(month.alias("month_start"))
        .agg(F.count("*").alias("days"))
    )
    prev_counts_df = day_counts_df.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("days").alias("prev_days"),
    )
    is_current_month = F.col("months_later") == 0
    totals_df = (
        daily_df.groupBy("page_title", month.alias("month"))
        .agg(F.sum(views).alias("daily_views"))
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(
            "page_title",
            F.add_months("month", F.col("months_later")).alias("month_start"),
        )
        .agg(
            F.sum(F.when(is_current_month, views)).alias("views"),
            F.sum(F.when(~is_current_month, views)).alias("prev_views"),
        )
    )
    change = F.col("change")
    # The day counts have one row per month, so they are safe to broadcast.
    movers_df = (
        totals_df.join(
            F.broadcast(day_counts_df.join(prev_counts_df, "month_start")),
            "month_start",
        )
        .withColumn("avg_views", or_zero(F.col("views")) / F.col("days"))
        .withColumn("prev_avg_views", or_zero(F.col("prev_views")) / F.col("prev_days"))
        .withColumn("change", F.col("avg_views") - F.col("prev_avg_views"))
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    top_df = top_n_per_group(
        movers_df,
        ["month_start", "direction"],
        [Desc(score_sort_key(F.abs(change))), "page_title"],
        limit,
    )
    return top_df.select(
        "month_start",
        "direction",
        "place",
        "page_title",
        "avg_views",
        "prev_avg_views",
        "change",
    )


def compute_rolling_views(daily_df: DataFrame) -> DataFrame:
    """Add each title's rolling view totals over 7 and 28 calendar days, and a daily rank by the 7-day total."""
    window_7d = title_history_window().rangeBetween(-6, 0)
    window_28d = title_history_window().rangeBetween(-27, 0)
    rolling_df = daily_df.withColumns(
        {
            "views_7d": F.sum("daily_views").over(window_7d),
            "views_28d": F.sum("daily_views").over(window_28d),
            "active_days_7d": F.count("*").over(window_7d).cast("int"),
        }
    )
    return with_daily_ranks(rolling_df, rank_7d=[Desc("views_7d"), "page_title"])


def rank_hourly_trends(
    hourly_df: DataFrame, limit: int = TRENDING_PER_HOUR
) -> DataFrame:
    """Return each hour's top titles by positive trend score, relative to the same hour of the previous day.

    Hours whose baseline hour has no data are excluded, since every title would appear to spike.
    """
    prev_day_window = Window.orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    hourly_groups = filter_valid_file_time(article_traffic(hourly_df)).groupBy(
        "date", "hour_of_day", "page_title"
    )
    prev_views = F.max("hour_views").over(
        prev_day_window.partitionBy("page_title", "hour_of_day")
    )
    scored_df = (
        hourly_groups.agg(F.sum("views").alias("hour_views"))
        .withColumn("prev_views", or_zero(prev_views))
        .withColumn(
            "trend_score", trend_score(F.col("hour_views"), F.col("prev_views"))
        )
    )
    # Every hour with data appears in the top-N result, so it is enough for checking that the baseline hour exists.
    top_df = top_n_per_group(scored_df, ["date", "hour_of_day"], by_score(), limit)
    return (
        top_df.withColumn(
            "comparable",
            F.count("*").over(prev_day_window.partitionBy("hour_of_day")) > 0,
        )
        .filter(F.col("comparable") & (F.col("trend_score") > 0))
        .withColumn("hour_start", utc_time(F.col("date"), F.col("hour_of_day")))
        .select(
            "hour_start",
            "place",
            "page_title",
            "hour_views",
            "prev_views",
            "trend_score",
        )
    )


def calendar_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day and week-over-week changes per article, using exact calendar offsets even across gaps."""
    return compute_period_changes(load_active_days(spark, data_dir))


def month_over_month_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles with the largest month-over-month traffic gains and losses."""
    return find_monthly_movers(load_active_days(spark, data_dir))


def rolling_week_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 28-day traffic per article, with a rank that smooths out day-of-week effects."""
    return compute_rolling_views(load_active_days(spark, data_dir))


def hourly_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top trending articles per hour, for detecting intraday trends."""
    return rank_hourly_trends(read_table(spark, data_dir, "hourly_views"))
