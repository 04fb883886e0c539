"""Metrics for the concentration of traffic across articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.ordering import Desc, with_running_totals
from pagetide.plans.reports import title_totals
from pagetide.sources.silver import load_active_days

# The head band ends at 80% of cumulative views and the middle band at 95%.
HEAD_PERCENT = 80
MIDDLE_PERCENT = 95


def compute_pareto_curve(daily_df: DataFrame) -> DataFrame:
    """Rank all titles by descending views, with cumulative views, cumulative share and Pareto band."""
    views = F.col("total_views")
    cum_views = F.col("cumulative_views")
    curve_df = with_running_totals(
        title_totals(daily_df),
        [],
        [Desc(views), "page_title"],
        place=F.lit(1),
        cumulative_views=views,
    )

    def starts_below(percent: int) -> Column:
        return (cum_views - views).cast("decimal(20,0)") * 100 < F.col(
            "all_views"
        ).cast("decimal(20,0)") * percent

    band = (
        F.when(starts_below(HEAD_PERCENT), "head")
        .when(starts_below(MIDDLE_PERCENT), "middle")
        .otherwise("tail")
    )
    return (
        curve_df.withColumn("all_views", daily_df.agg(F.sum("daily_views")).scalar())
        .withColumns({"cumulative_share": cum_views / F.col("all_views"), "band": band})
        .select("place", "page_title", views, cum_views, "cumulative_share", "band")
    )


def compute_concentration_metrics(daily_df: DataFrame) -> DataFrame:
    """Compute the daily Gini coefficient, top-20 and top-1% shares, and number of titles covering half the views.

    These metrics depend only on the distribution of views, so they are computed from each date's
    histogram, which is much smaller than the input.
    """
    views, frequency, article_count, total_views = map(
        F.col, ("daily_views", "tied", "articles", "total_views")
    )
    histogram_df = daily_df.groupBy("date", views).agg(F.count("*").alias("tied"))
    cum_df = with_running_totals(
        histogram_df,
        ["date"],
        [Desc(views)],
        titles_so_far=frequency,
        views_so_far=frequency * views,
    )
    totals_df = daily_df.groupBy("date").agg(
        F.count("*").alias("articles"), F.sum(views).alias("total_views")
    )
    titles_above = F.col("titles_so_far") - frequency
    views_above = F.col("views_so_far") - frequency * views
    titles_below = article_count - F.col("titles_so_far")

    def ceil_div(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend + divisor - 1, divisor)

    def compute_top_n_share(n: Column) -> Column:
        return (
            F.sum(F.least(frequency, F.greatest(n - titles_above, F.lit(0))) * views)
            / total_views
        )

    half_total = ceil_div(total_views, F.lit(2))
    reaches_half = (views_above < half_total) & (F.col("views_so_far") >= half_total)
    titles_for_half = titles_above + ceil_div(half_total - views_above, views)
    # The totals have one row per date, so they are safe to broadcast.
    return (
        cum_df.join(F.broadcast(totals_df), "date")
        .groupBy("date", article_count, total_views)
        .agg(
            (
                F.sum(
                    (frequency * views).cast("double") * (titles_below - titles_above)
                )
                / article_count
                / total_views
            ).alias("gini"),
            compute_top_n_share(F.lit(20)).alias("top_twenty_share"),
            compute_top_n_share(ceil_div(article_count, F.lit(100))).alias(
                "top_percent_share"
            ),
            F.max(F.when(reaches_half, titles_for_half)).alias("articles_for_half"),
        )
    )


def pareto_full_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto curve over all articles, classifying each as head, middle or tail."""
    return compute_pareto_curve(load_active_days(spark, data_dir))


def daily_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic concentration metrics."""
    return compute_concentration_metrics(load_active_days(spark, data_dir))
