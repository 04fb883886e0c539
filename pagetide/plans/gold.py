"""Gold layer: silver enriched with each article's change since its previous day and two ranks per date.

There are two variants. Growth gold ranks by percent growth and keeps only each day's top rows; score
gold ranks by the trend score and keeps every row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.numbers import score_sort_key
from pagetide.functions.trends import (
    MIN_PREVIOUS_VIEWS,
    build_trend_columns,
    growth_percent,
)
from pagetide.operators.ordering import (
    Desc,
    Order,
    with_row_numbers,
    top_n_by_any_order,
)
from pagetide.sources.silver import (
    DATE_PARTS,
    filter_valid_dates,
    import_daily_totals,
    silver_table,
    with_previous_views,
)
from pagetide.sources.storage import publish, create_scratch_folder

log = logging.getLogger(__name__)

RANK_LIMIT = 500
SAMPLE_ROWS = 20

BY_VOLUME = (Desc("daily_views"), "page_title")
BY_GROWTH = (Desc("view_delta_pct"), "page_title")


@dataclass(frozen=True)
class GrowthRules:
    """Growth requires at least ``min_previous_views``; rows are kept if either rank is within ``rank_limit``."""

    min_previous_views: int = MIN_PREVIOUS_VIEWS
    rank_limit: int = RANK_LIMIT


def by_score() -> Order:
    """Return a sort order of ``trend_score`` descending, compared to six decimals, with ties broken by title."""
    return Desc(score_sort_key(F.col("trend_score"))), "page_title"


def with_daily_ranks(rows: DataFrame, **sort_orders: Order) -> DataFrame:
    """Add one int column per keyword argument, ranking each date's rows from 1 in the given sort order."""
    return with_row_numbers(rows, ["date"], **sort_orders).withColumns(
        {name: F.col(name).cast("int") for name in sort_orders}
    )


def to_gold_days(silver: DataFrame) -> DataFrame:
    """Return the silver rows with a valid date, in gold's column order."""
    return filter_valid_dates(silver).select(
        "date", "page_title", *DATE_PARTS, "daily_views"
    )


def gold_days_for_month(silver: DataFrame, year: int, month: int) -> DataFrame:
    """Apply ``to_gold_days`` to one month. Filtering on the partition columns prunes all other months."""
    return to_gold_days(
        silver.filter((F.col("year") == year) & (F.col("month") == month))
    )


def top_by_volume_or_growth(
    lagged: DataFrame, rules: GrowthRules = GrowthRules()
) -> DataFrame:
    """Return each date's top rows by volume or growth, with both ranks. Requires ``prev_day_views``."""
    growth_pct = growth_percent(
        F.col("daily_views"), F.col("prev_day_views"), rules.min_previous_views
    )
    with_growth = lagged.withColumn("view_delta_pct", growth_pct)
    return top_n_by_any_order(
        with_growth,
        ["date"],
        rules.rank_limit,
        rank_volume=BY_VOLUME,
        rank_trending=BY_GROWTH,
    )


def growth_gold(
    silver: DataFrame, year: int, month: int, rules: GrowthRules = GrowthRules()
) -> DataFrame:
    """Compute growth gold for one month in isolation, so each title's first row has no previous views."""
    return top_by_volume_or_growth(
        with_previous_views(gold_days_for_month(silver, year, month)), rules
    )


def score_gold(silver: DataFrame) -> DataFrame:
    """Compute the change, trend score and both ranks for every silver row with a valid date."""
    scored = with_previous_views(to_gold_days(silver)).withColumns(
        build_trend_columns()
    )
    return with_daily_ranks(scored, rank_volume=BY_VOLUME, rank_trending=by_score())


def save_single_file(gold: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset with one sorted file. Growth gold is small: at most twice the rank limit per date."""
    return publish(
        gold.repartition(1).sortWithinPartitions("date", "rank_volume"), path
    )


def build_growth_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    year: int,
    month: int,
    rules: GrowthRules = GrowthRules(),
) -> DataFrame:
    """Run the monthly gold job: overwrite the dataset at ``gold_path`` and return it."""
    silver = silver_table(spark, silver_path).read()
    return save_single_file(growth_gold(silver, year, month, rules), gold_path)


def build_score_gold(
    spark: SparkSession, silver_path: str, gold_path: str
) -> DataFrame:
    """Run the full gold job: overwrite the dataset at ``gold_path``, log a sample and return the dataset."""
    gold = publish(score_gold(silver_table(spark, silver_path).read()), gold_path)
    log.info("Gold sample:\n%s", "\n".join(map(str, gold.take(SAMPLE_ROWS))))
    return gold


def gold_growth_month(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3
) -> DataFrame:
    """Return each day's top 500 articles by volume or percent growth for one month of ``daily_totals``."""
    root = create_scratch_folder(spark, "lake")
    silver = import_daily_totals(spark, data_dir, f"{root}/silver")
    return build_growth_gold(spark, silver.path, f"{root}/gold", year, month)


def gold_trend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change, trend score and both ranks for every article and day in ``daily_totals``."""
    root = create_scratch_folder(spark, "lake")
    silver = import_daily_totals(spark, data_dir, f"{root}/silver")
    return build_score_gold(spark, silver.path, f"{root}/gold")
