"""Maintain published growth gold: incremental daily loads, and restatements after late-arriving rows or a purge."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.calendar import Calendar
from pagetide.plans.gold import (
    GrowthRules,
    to_gold_days,
    growth_gold,
    top_by_volume_or_growth,
    gold_days_for_month,
    save_single_file,
)
from pagetide.plans.silver_upkeep import merge_late_lines
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import (
    DATE_PARTS,
    filter_valid_dates,
    import_daily_totals,
    latest_views,
    with_previous_views_in_month,
)
from pagetide.sources.storage import (
    Location,
    materialize,
    publish,
    create_scratch_folder,
)
from pagetide.sources.tables import read_table

GOLD_KEY = ["date", "page_title"]
RANKS = ("rank_volume", "rank_trending")

DAILY_GOLD_SCHEMA = (
    "date date, page_title string, daily_views bigint, prev_day_views bigint, "
    "view_delta_pct double, rank_volume int, rank_trending int"
)
LATEST_VIEWS_SCHEMA = "date date, page_title string, daily_views bigint"

# Pointer file naming the latest-views snapshot that is complete and up to date, if any.
CURRENT = "current"


class DailyGold:
    """Date-partitioned growth gold, extended incrementally as a month's silver partitions arrive.

    A new day needs the most recent prior views of every title, including titles filtered out of gold. Each run
    saves these in a snapshot, so the next day's run reads one silver partition instead of the whole month.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: GrowthRules = GrowthRules()
    ) -> None:
        self.table = PartitionedTable(spark, path, DAILY_GOLD_SCHEMA)
        self.rules = rules

    def build_all(self, silver: DataFrame) -> None:
        """Backfill every silver date in one run. Months are computed independently, as in the monthly job."""
        self._build(with_previous_views_in_month(to_gold_days(silver)), lambda _: True)

    def build_through(self, silver: DataFrame, date: datetime.date) -> None:
        """Write all of the month's partitions up to and including ``date``."""
        month_to_date = gold_days_for_month(silver, date.year, date.month).filter(
            F.col("date") <= date
        )
        self._build(
            with_previous_views_in_month(month_to_date),
            lambda day: date.replace(day=1) <= day <= date,
        )

    def restate(
        self, silver: DataFrame, changed_dates: Iterable[datetime.date]
    ) -> DataFrame:
        """Rewrite the partitions that corrections to these silver dates may affect, and return the rewritten rows.

        Previous views carry across date gaps, so each month is rewritten from its first changed date onward.
        Dates with no remaining silver rows have their gold rows deleted.
        """
        date_col, changed_dates = F.col("date"), sorted(changed_dates)
        start_dates = [
            next(dates)
            for _, dates in groupby(
                changed_dates, key=lambda day: (day.year, day.month)
            )
        ]

        def is_in_rest_of_month(range_starts: Iterable[datetime.date]) -> Column:
            conditions = (
                date_col.between(start, F.last_day(F.lit(start)))
                for start in range_starts
            )
            return reduce(operator.or_, conditions, F.lit(False))

        month_rows = to_gold_days(silver).filter(
            is_in_rest_of_month(start.replace(day=1) for start in start_dates)
        )
        lagged = with_previous_views_in_month(month_rows).filter(
            is_in_rest_of_month(start_dates)
        )
        self._build(
            lagged,
            lambda day: any(
                day.replace(day=1) <= start <= day for start in start_dates
            ),
        )
        return self.table.read().filter(is_in_rest_of_month(start_dates))

    def add_day(self, silver: DataFrame, date: datetime.date) -> None:
        """Write or overwrite one date partition. If earlier silver dates have changed, ``restate`` them first."""
        month_rows = gold_days_for_month(silver, date.year, date.month).drop(
            *DATE_PARTS
        )
        previous_date = date - datetime.timedelta(days=1)
        if date.day > 1 and self._snapshots(CURRENT).read_text() == str(previous_date):
            prior_views = self.table.spark.read.schema(LATEST_VIEWS_SCHEMA).parquet(
                str(self._snapshots(previous_date))
            )
        else:
            prior_views = month_rows.filter(F.col("date") < date)
        self._snapshots(CURRENT).write_text("")
        snapshot = latest_views(
            prior_views.unionByName(month_rows.filter(F.col("date") == date)), date
        )
        new_rows = publish(snapshot, str(self._snapshots(date))).filter(
            F.col("date") == date
        )
        self.table.replace(top_by_volume_or_growth(new_rows, self.rules), date)
        self._snapshots(CURRENT).write_text(str(date))

    def _build(
        self, lagged: DataFrame, should_rebuild: Callable[[datetime.date], bool]
    ) -> None:
        """Rebuild the selected partitions and invalidate the last snapshot, since silver may have changed."""
        self._snapshots(CURRENT).write_text("")
        top_rows = top_by_volume_or_growth(lagged, self.rules)
        if existing_dates := set(
            filter(
                should_rebuild,
                map(datetime.date.fromisoformat, self.table.leading_values()),
            )
        ):
            top_rows = materialize(top_rows)
            for stale_date in existing_dates.difference(Calendar.of(top_rows).dates):
                self.table.replace(top_rows.limit(0), stale_date)
        self.table.replace_partitions(top_rows)

    def _snapshots(self, name: object) -> Location:
        return Location(self.table.spark, f"{self.table.path}/_latest_views/{name}")


def exclude_automated_titles(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop all rows for titles that have ever been labeled as automated."""
    automated_titles = (
        labels.filter(F.col("is_automated") == 1).select("page_title").distinct()
    )
    return silver.join(automated_titles, "page_title", "left_anti")


def diff_gold(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per changed date and title, with the ``change`` type and the full ``old`` and ``new`` values."""
    values = F.struct(*(name for name in new.columns if name not in GOLD_KEY))
    joined = old.select(*GOLD_KEY, values.alias("old")).join(
        new.select(*GOLD_KEY, values.alias("new")), GOLD_KEY, "full"
    )
    change_type = (
        F.when(F.col("new").isNull(), "delete")
        .when(F.col("old").isNull(), "insert")
        .otherwise("update")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "change", change_type
    )


def merge_changes(changes: DataFrame, gold_path: str) -> DataFrame:
    """Apply the output of ``diff_gold`` to the stored dataset. Changes hold full rows, so the merge is idempotent."""
    unchanged = changes.sparkSession.read.parquet(gold_path).join(
        changes, GOLD_KEY, "left_anti"
    )
    upserts = changes.filter(F.col("change") != "delete").select(*GOLD_KEY, "new.*")
    return save_single_file(materialize(unchanged.unionByName(upserts)), gold_path)


def purge_automated(
    silver: DataFrame,
    labels: DataFrame,
    gold_path: str,
    year: int,
    month: int,
    rules: GrowthRules = GrowthRules(),
) -> DataFrame:
    """Re-rank the month without automated titles, merge the changes into gold and return them."""
    published = silver.sparkSession.read.parquet(gold_path).filter(
        (F.col("year") == year) & (F.col("month") == month)
    )
    changes = materialize(
        diff_gold(
            published,
            growth_gold(exclude_automated_titles(silver, labels), year, month, rules),
        )
    )
    merge_changes(changes, gold_path)
    return changes


def gold_daily_increment(
    spark: SparkSession,
    data_dir: str,
    built_through: datetime.date = datetime.date(2026, 3, 28),
    new_days: int = 3,
) -> DataFrame:
    """Load additional days of ``daily_totals`` one at a time and return the added gold rows."""
    silver = read_table(spark, data_dir, "daily_totals")
    gold = DailyGold(spark, create_scratch_folder(spark, "gold"))
    gold.build_through(silver, built_through)
    for day_offset in range(1, new_days + 1):
        gold.add_day(silver, built_through + datetime.timedelta(days=day_offset))
    return gold.table.read().filter(F.col("date") > built_through)


def gold_growth_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill date-partitioned growth gold for every month of ``daily_totals`` in a single run."""
    gold = DailyGold(spark, create_scratch_folder(spark, "gold"))
    gold.build_all(read_table(spark, data_dir, "daily_totals"))
    return gold.table.read()


def gold_restate_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving ``hourly_views`` lines into silver and return the restated gold rows."""
    root = create_scratch_folder(spark, "lake")
    silver = import_daily_totals(spark, data_dir, f"{root}/silver")
    gold = DailyGold(spark, f"{root}/gold")
    gold.build_all(silver.read())
    changes = merge_late_lines(read_table(spark, data_dir, "hourly_views"), silver)
    return gold.restate(silver.read(), Calendar.of(filter_valid_dates(changes)).dates)


def gold_purge_merge(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3
) -> DataFrame:
    """Purge titles flagged in ``traffic_labels`` from gold and return the resulting deletes, inserts and updates."""
    silver = read_table(spark, data_dir, "daily_totals")
    gold_path = f"{create_scratch_folder(spark, 'lake')}/gold"
    save_single_file(growth_gold(silver, year, month), gold_path)
    changes = purge_automated(
        silver, read_table(spark, data_dir, "traffic_labels"), gold_path, year, month
    )
    rank_cols = (
        F.col(version)[rank].alias(f"{version}_{rank}")
        for version in ("old", "new")
        for rank in RANKS
    )
    return changes.select(*GOLD_KEY, "change", *rank_cols)
