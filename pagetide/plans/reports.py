"""Build the datasets for the dashboard's KPIs, charts and detail table.

Input rows have ``date``, ``page_title`` and a non-null ``daily_views``. Totals cover only the
input rows: each day's top-ranked articles for growth gold, or all traffic for silver.
"""

from __future__ import annotations

import datetime
import logging
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.labels import compact_label, named_figure, score_label
from pagetide.functions.numbers import or_zero, safe_ratio, score_sort_key
from pagetide.functions.trends import build_trend_columns
from pagetide.operators.ordering import Desc, Order, argmax, top_n_per_group
from pagetide.plans.exports import missing_ranks, repair_export, duplicate_sort_keys
from pagetide.plans.gold import BY_VOLUME, with_daily_ranks
from pagetide.sources.silver import (
    DATE_PARTS,
    filter_valid_dates,
    latest_views,
    with_previous_views,
)
from pagetide.sources.storage import materialize, publish, create_scratch_folder
from pagetide.sources.tables import read_table

log = logging.getLogger(__name__)

TOP_N = 20
ALLOWED_TOP_N = range(5, 51, 5)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. A ``None`` bound leaves that side open."""

    start: datetime.date | None = None
    end: datetime.date | None = None

    @classmethod
    def of(cls, selection: DateRange | datetime.date) -> DateRange:
        """Convert a single date to a one-day range, or return an existing range unchanged."""
        return (
            selection if isinstance(selection, DateRange) else cls(selection, selection)
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter to rows whose ``date`` is in the range."""
        if self.start:
            rows = rows.filter(F.col("date") >= self.start)
        return rows.filter(F.col("date") <= self.end) if self.end else rows

    def prune(self, silver_df: DataFrame) -> DataFrame:
        """Filter to the range on ``year``, ``month`` and ``day``, since a derived date would prevent pushdown."""
        year, month, day = map(F.col, DATE_PARTS)
        for bound, compare in ((self.start, operator.gt), (self.end, operator.lt)):
            if bound:
                same_month_filter = (month == bound.month) & (
                    compare(day, bound.day) | (day == bound.day)
                )
                same_year_filter = (year == bound.year) & (
                    compare(month, bound.month) | same_month_filter
                )
                silver_df = silver_df.filter(
                    compare(year, bound.year) | same_year_filter
                )
        return silver_df


ALL_DATES = DateRange()
MARCH_2026 = DateRange(datetime.date(2026, 3, 1), datetime.date(2026, 3, 31))


def validate_top_n(top_n: int) -> int:
    """Return ``top_n`` if it is a supported chart size (5 to 50 in steps of 5), otherwise raise ``ValueError``."""
    if top_n not in ALLOWED_TOP_N:
        raise ValueError(f"N must be one of {list(ALLOWED_TOP_N)}, not {top_n}")
    return top_n


def warn_if_empty(rows: DataFrame, dates: DateRange) -> None:
    """Log a warning if the date range matched no rows."""
    if rows.isEmpty():
        log.warning(
            "No rows from %s to %s",
            dates.start or "the beginning",
            dates.end or "the end",
        )


def title_totals(rows: DataFrame) -> DataFrame:
    """Return ``total_views`` per title."""
    return rows.groupBy("page_title").agg(F.sum("daily_views").alias("total_views"))


def daily_traffic(rows: DataFrame) -> DataFrame:
    """Return ``total_views`` per date, sorted by date."""
    return (
        rows.groupBy("date")
        .agg(F.sum("daily_views").alias("total_views"))
        .orderBy("date")
    )


def top_articles(totals_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the most viewed articles from ``title_totals``, with a compact chart label."""
    top_df = top_n_per_group(
        totals_df, [], [Desc("total_views"), "page_title"], validate_top_n(top_n)
    )
    return top_df.select(
        "place",
        "page_title",
        "total_views",
        compact_label(F.col("total_views")).alias("label"),
    )


def pareto(top_df: DataFrame, all_views: Column) -> DataFrame:
    """Add cumulative views and their share of all views to ``top_articles``. The share is 0 if there are no views."""
    # The unpartitioned window is safe because it covers at most 50 charted articles.
    running_total = F.sum("total_views").over(Window.orderBy("place"))
    return top_df.drop("label").withColumns(
        {
            "cumulative_views": running_total,
            "cumulative_share": or_zero(safe_ratio(running_total, all_views)),
        }
    )


def top_trending(
    scored_df: DataFrame, date: datetime.date | None, top_n: int = TOP_N
) -> DataFrame:
    """Return the top rows by trend score for one date, with a chart label. Null scores are excluded."""
    score = F.col("trend_score")
    candidates_df = scored_df.filter((F.col("date") == F.lit(date)) & score.isNotNull())
    sort_keys = [Desc(score_sort_key(score)), "page_title", Desc("daily_views")]
    top_df = top_n_per_group(
        candidates_df, [], sort_keys, validate_top_n(top_n)
    ).withColumn("label", score_label(score))
    return top_df.select(
        "place",
        "date",
        "page_title",
        "daily_views",
        "prev_day_views",
        "abs_change",
        score,
        "label",
    )


def date_bounds(rows: DataFrame) -> DateRange:
    """Return the minimum and maximum date; both are ``None`` for empty input."""
    return DateRange(*rows.agg(F.min("date"), F.max("date")).first())


def build_detail_table(rows: DataFrame, **ranks: Order) -> DataFrame:
    """Add the daily ``ranks`` and a row number ``place`` for pagination, ordered by date then views, descending."""
    newer_dates_window = Window.orderBy(F.desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts_df = rows.groupBy("date").count()
    offsets_df = counts_df.select(
        "date", or_zero(F.sum("count").over(newer_dates_window)).alias("newer_rows")
    )
    sort_keys = [*BY_VOLUME, *duplicate_sort_keys(rows)]
    # There is only one offset per date, so the unpartitioned window and the broadcast stay small.
    ranked_df = with_daily_ranks(rows, place_in_date=sort_keys, **ranks).join(
        F.broadcast(offsets_df), "date"
    )
    return ranked_df.select(
        (F.col("newer_rows") + F.col("place_in_date")).alias("place"),
        *rows.columns,
        *ranks,
    )


def compute_kpis(totals_df: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """Return one row with the four KPIs and their display text, from ``title_totals`` and ``daily_traffic``."""
    peak_df = traffic_df.agg(
        F.struct(
            argmax("date", "total_views").alias("date"),
            F.max("total_views").alias("views"),
        )
    )
    kpis_df = totals_df.agg(
        or_zero(F.sum("total_views")).alias("all_views"),
        F.count("*").alias("unique_articles"),
        argmax("page_title", "total_views").alias("top_title"),
        F.max("total_views").alias("top_views"),
    ).withColumn("peak", peak_df.scalar())
    return kpis_df.select(
        F.col("all_views").alias("total_views"),
        "unique_articles",
        F.col("peak.date").alias("peak_date"),
        F.col("peak.views").alias("peak_views"),
        "top_title",
        "top_views",
        compact_label(F.col("all_views")).alias("total_text"),
        F.format_number("unique_articles", 0).alias("articles_text"),
        named_figure(F.col("peak.date"), F.col("peak.views")).alias("peak_text"),
        named_figure(F.col("top_title"), F.col("top_views")).alias("top_text"),
    )


def publish_dashboard(
    export_df: DataFrame,
    destination: str,
    dates: DateRange | datetime.date = ALL_DATES,
    top_n: int = TOP_N,
) -> DataFrame:
    """Write all dashboard datasets for a date range under ``destination`` and return the KPIs.

    The output folders are ``traffic``, ``top_articles``, ``pareto``, ``trending``, ``rows`` and ``headline``.
    The detail rows include both daily ranks, which are computed if missing from the export.
    """
    validate_top_n(top_n)
    dates = DateRange.of(dates)
    cleaned_df = materialize(dates.select(repair_export(export_df)))
    totals_df = materialize(title_totals(cleaned_df))
    traffic_df = publish(daily_traffic(cleaned_df), f"{destination}/traffic")
    warn_if_empty(traffic_df, dates)
    top_df = publish(top_articles(totals_df, top_n), f"{destination}/top_articles")
    publish(
        pareto(top_df, traffic_df.agg(F.sum("total_views")).scalar()),
        f"{destination}/pareto",
    )
    publish(
        top_trending(cleaned_df, date_bounds(traffic_df).end, top_n),
        f"{destination}/trending",
    )
    publish(
        build_detail_table(cleaned_df, **missing_ranks(cleaned_df)).orderBy("place"),
        f"{destination}/rows",
    )
    return publish(compute_kpis(totals_df, traffic_df), f"{destination}/headline")


def compute_kpis_by_period(daily_df: DataFrame) -> DataFrame:
    """Compute KPIs from daily silver rows at day, week, month and all-time grain."""
    first_date = F.lit(date_bounds(daily_df).start).cast("date")
    week = F.trunc("date", "week").alias("week")
    month = F.trunc("date", "month").alias("month")

    def explode_periods(**starts: Column) -> Column:
        structs = (
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in starts.items()
        )
        return F.inline(F.array(*structs))

    period_keys = ["grain", "period_start"]
    views_sum = F.sum("daily_views").alias("daily_views")
    peaks_df = (
        daily_df.groupBy("date")
        .agg(views_sum)
        .select(
            "date",
            "daily_views",
            explode_periods(day=F.col("date"), week=week, month=month, all=first_date),
        )
        .groupBy(*period_keys)
        .agg(
            argmax("date", "daily_views").alias("peak_date"),
            F.max("daily_views").alias("peak_views"),
        )
    )
    # Silver is already at daily grain. Coarser grains roll up from (week, month) subtotals, as weeks can span months.
    rollups_df = (
        daily_df.groupBy("page_title", week, month)
        .agg(views_sum)
        .select(
            "page_title",
            "daily_views",
            explode_periods(week=F.col("week"), month=F.col("month"), all=first_date),
        )
        .groupBy(*period_keys, "page_title")
        .agg(views_sum)
    )
    title_kpis_df = (
        rollups_df.unionByName(
            daily_df.select(
                "page_title", "daily_views", explode_periods(day=F.col("date"))
            )
        )
        .groupBy(*period_keys)
        .agg(
            F.sum("daily_views").alias("total_views"),
            F.count("*").alias("unique_articles"),
            argmax("page_title", "daily_views").alias("top_title"),
            F.max("daily_views").alias("top_views"),
        )
    )
    kpi_columns = [
        "total_views",
        "unique_articles",
        "peak_date",
        "peak_views",
        "top_title",
        "top_views",
    ]
    return title_kpis_df.join(peaks_df, period_keys).select(*period_keys, *kpi_columns)


def silver_days(silver_df: DataFrame) -> DataFrame:
    """Prepare silver for reporting: drop rows with invalid dates and replace null views with 0."""
    return filter_valid_dates(silver_df).select(
        "date", "page_title", or_zero(F.col("daily_views")).alias("daily_views")
    )


def _load_silver_days(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    return silver_days(dates.prune(read_table(spark, data_dir, "daily_totals")))


def dashboard_report(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES, top_n: int = TOP_N
) -> DataFrame:
    """Publish all dashboard datasets from ``dashboard_feed`` and return the KPIs."""
    feed_df = read_table(spark, data_dir, "dashboard_feed")
    return publish_dashboard(
        feed_df, create_scratch_folder(spark, "dashboard"), dates, top_n
    )


def report_top_articles(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = MARCH_2026,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return the most viewed articles in a date range, with compact chart labels."""
    return top_articles(title_totals(_load_silver_days(spark, data_dir, dates)), top_n)


def report_trending(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = MARCH_2026,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return the top trending articles for the latest date with data in a date range."""
    latest_date = date_bounds(_load_silver_days(spark, data_dir, dates)).end
    # Omit the start bound because previous views may predate the range.
    daily_df = _load_silver_days(spark, data_dir, DateRange(end=latest_date))
    return top_trending(
        latest_views(daily_df, latest_date).withColumns(build_trend_columns()),
        latest_date,
        top_n,
    )


def report_daily_traffic(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Total article traffic per day, in date order."""
    return daily_traffic(_load_silver_days(spark, data_dir, dates))


def report_pareto(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES, top_n: int = TOP_N
) -> DataFrame:
    """Return the top articles' cumulative share of traffic in a date range."""
    daily_df = _load_silver_days(spark, data_dir, dates)
    return pareto(
        top_articles(title_totals(daily_df), top_n),
        daily_df.agg(F.sum("daily_views")).scalar(),
    )


def report_kpis_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute KPIs at day, week, month and all-time grain."""
    return compute_kpis_by_period(_load_silver_days(spark, data_dir))


def report_detail_rows(
    spark: SparkSession, data_dir: str, dates: DateRange | datetime.date = MARCH_2026
) -> DataFrame:
    """Return the detail rows for a date range or a single date, numbered for pagination."""
    dates = DateRange.of(dates)
    warn_if_empty(_load_silver_days(spark, data_dir, dates), dates)
    # Omit the start bound because previous views may predate the range.
    return build_detail_table(
        dates.select(
            with_previous_views(
                _load_silver_days(spark, data_dir, DateRange(end=dates.end))
            )
        )
    )
