"""Traffic correlation between articles. Each title's series covers every loaded date, with missing rows as 0."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.calendar import Calendar
from pagetide.operators.matrix import (
    to_sparse_rows,
    standardize_rows,
    to_dense,
    is_non_constant,
)
from pagetide.operators.neighbours import SearchConfig, nearest_neighbours
from pagetide.operators.ordering import Desc, top_n_per_group
from pagetide.plans.reports import title_totals
from pagetide.sources.silver import load_active_days

TOP_TITLES = 500
MIN_CORRELATION = 0.8
TITLES_PER_BLOCK = 256

# An article needs at least four weeks' worth of days with views to count as regularly viewed.
MIN_ACTIVE_DAYS = 28


def build_log_series(
    daily_df: DataFrame, calendar: Calendar, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Build sparse ``cells`` of ``ln(1 + views)`` by calendar position for titles active on at least ``min_days`` days."""
    series_df = to_sparse_rows(
        daily_df, "page_title", calendar.position(F.col("date")), F.log1p("daily_views")
    )
    return series_df.filter(F.size("cells") >= min_days)


def find_correlated_pairs(
    daily_df: DataFrame,
    top_n: int = TOP_TITLES,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Find strongly correlated pairs among the most viewed titles.

    The correlation matrix is computed tile by tile, and tasks only emit entries of at least ``min_correlation``.
    """
    calendar = Calendar.of(daily_df)
    num_dates = len(calendar)
    num_blocks = math.ceil(top_n / TITLES_PER_BLOCK)

    def correlate_tile(tile: pa.Table) -> pa.Table:
        views = to_dense(tile["cells"], num_dates)
        block_ids = tile["block"].to_numpy()
        vectors = standardize_rows(views)
        has_views = (views > 0).astype(float)
        correlation = (vectors @ vectors.T).clip(-1, 1)
        is_diagonal = tile["low"][0] == tile["high"][0]
        pair_mask = (
            np.triu(np.ones_like(correlation, dtype=bool), 1)
            if is_diagonal
            else block_ids[:, None] < block_ids
        )
        left_idx, right_idx = np.nonzero(
            pair_mask & (correlation.round(6) >= min_correlation)
        )
        return pa.table(
            {
                "one": tile["page_title"].take(left_idx),
                "other": tile["page_title"].take(right_idx),
                "correlation": correlation[left_idx, right_idx],
                "shared_days": (has_views @ has_views.T)[left_idx, right_idx].astype(
                    np.int32
                ),
            }
        )

    top_df = top_n_per_group(
        title_totals(daily_df), [], [Desc("total_views"), "page_title"], top_n
    )
    top_daily_df = daily_df.join(top_df, "page_title", "left_semi")
    return (
        to_sparse_rows(
            top_daily_df,
            "page_title",
            calendar.position(F.col("date")),
            F.col("daily_views"),
        )
        .filter(is_non_constant(F.col("cells"), num_dates))
        .withColumn("block", F.pmod(F.hash("page_title"), F.lit(num_blocks)))
        .withColumn(
            "partner_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .withColumns(
            {
                "low": F.least("block", "partner_block"),
                "high": F.greatest("block", "partner_block"),
            }
        )
        .groupBy("low", "high")
        .applyInArrow(
            correlate_tile,
            "one string, other string, correlation double, shared_days int",
        )
        .withColumns(
            {"title_a": F.least("one", "other"), "title_b": F.greatest("one", "other")}
        )
        .select("title_a", "title_b", "correlation", "shared_days")
    )


def find_similar_articles(
    daily_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Find the approximate nearest neighbours of each regularly viewed title by correlation of log views."""
    calendar = Calendar.of(daily_df)
    series_df = build_log_series(daily_df, calendar, min_days).filter(
        is_non_constant(F.col("cells"), len(calendar))
    )
    neighbours_df = nearest_neighbours(
        series_df.withColumnRenamed("page_title", "key"), len(calendar), config
    )
    renamed_df = neighbours_df.withColumnsRenamed(
        {"key": "page_title", "neighbour": "similar_title"}
    )
    return renamed_df.select("page_title", "place", "similar_title", "correlation")


def correlated_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs with strongly correlated daily traffic among the 500 most viewed articles."""
    return find_correlated_pairs(load_active_days(spark, data_dir))


def approx_similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by traffic pattern for each regularly viewed article."""
    return find_similar_articles(load_active_days(spark, data_dir))
