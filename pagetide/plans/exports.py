"""Load a dashboard dataset from gold, silver or another tool's export, regardless of its column types."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from pagetide.functions.dates import date_from_parts, leading_date, utc_date
from pagetide.functions.numbers import (
    finite_or_null,
    or_zero,
    parse_decimal,
    score_sort_key,
)
from pagetide.functions.trends import build_trend_columns
from pagetide.operators.ordering import Desc, Order, with_previous_value
from pagetide.plans.gold import with_daily_ranks
from pagetide.sources.silver import DATE_PARTS
from pagetide.sources.storage import Location
from pagetide.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("page_title", "daily_views")
DASHBOARD_COLUMNS = (
    "date",
    "page_title",
    "daily_views",
    "prev_day_views",
    "abs_change",
    "trend_score",
    "rank_volume",
    "rank_trending",
)

# Paths searched in order for the dashboard dataset when no path is configured.
FALLBACK_PATHS = (
    "gold/final_dashboard_data.parquet",
    "data/final_dashboard_data.parquet",
    "final_dashboard_data.parquet",
)


def resolve_export_path(
    spark: SparkSession,
    configured_path: str | None,
    fallbacks: Sequence[str] = FALLBACK_PATHS,
) -> str:
    """Return the configured path or the first existing fallback; raise ``FileNotFoundError`` if there is neither."""
    path = configured_path or next(
        (path for path in fallbacks if Location(spark, path).exists()), None
    )
    if path is None:
        raise FileNotFoundError(
            f"No dashboard dataset: no path is configured and none of {list(fallbacks)} exists"
        )
    log.info("Dashboard dataset: %s", path)
    return path


def validate_columns(export: DataFrame) -> None:
    """Raise ``ValueError`` unless the export has the required columns and either ``date`` or year, month and day."""
    columns = set(export.columns)
    if "date" not in columns and not columns.issuperset(DATE_PARTS):
        raise ValueError(
            "The dataset has neither a date column nor year, month and day"
        )
    if missing := sorted(set(REQUIRED_COLUMNS) - columns):
        raise ValueError(f"The dataset lacks required columns: {', '.join(missing)}")


def parse_export_number(export: DataFrame, col_name: str) -> Column:
    """Parse a column as a number. Integer columns stay exact; anything else becomes a finite double or null."""
    data_type = export.schema[col_name].dataType
    if isinstance(data_type, IntegralType):
        return F.col(col_name).cast("long")
    if isinstance(data_type, NumericType):
        return finite_or_null(F.col(col_name).cast("double"))
    return parse_decimal(F.col(col_name).cast("string"))


def parse_export_date(export: DataFrame) -> Column:
    """Parse a ``date`` column of any type, or year, month and day if it is absent. Invalid dates become null."""
    if "date" not in export.columns:
        return date_from_parts(*(F.col(part).try_cast("int") for part in DATE_PARTS))
    data_type = export.schema["date"].dataType
    if isinstance(data_type, TimestampType):
        return utc_date(F.col("date"))
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return F.col("date").cast("date")
    return leading_date(F.col("date").cast("string"))


def duplicate_sort_keys(df: DataFrame) -> list[str]:
    """Return tie-breaker columns for rows with the same title and date: ``row_id`` if present, else the view counts."""
    if "row_id" in df.columns:
        return ["row_id"]
    return [name for name in ("daily_views", "prev_day_views") if name in df.columns]


def parse_export_rows(export: DataFrame) -> DataFrame:
    """Return parsed rows with a valid date and a title. Unparseable views become 0; other columns pass through."""
    validate_columns(export)
    parsed_cols = {
        "date": parse_export_date(export),
        "page_title": F.col("page_title").cast("string"),
        "daily_views": or_zero(parse_export_number(export, "daily_views")),
    }
    return export.withColumns(parsed_cols).filter(
        F.col("date").isNotNull() & F.col("page_title").isNotNull()
    )


def repair_export(export: DataFrame) -> DataFrame:
    """Apply ``parse_export_rows``, add previous views and recompute ``abs_change`` and ``trend_score``.

    ``prev_day_views`` is taken from the export, with unparseable values set to null. It is derived from
    the title's preceding row only if the column is absent.
    """
    parsed = parse_export_rows(export)
    if "prev_day_views" in export.columns:
        lagged = parsed.withColumn(
            "prev_day_views", parse_export_number(export, "prev_day_views")
        )
    else:
        lagged = with_previous_value(
            parsed,
            ["page_title"],
            ["date", *duplicate_sort_keys(export)],
            "daily_views",
            "prev_day_views",
        )
    return lagged.withColumns(build_trend_columns())


def missing_ranks(repaired: DataFrame) -> dict[str, Order]:
    """Return the sort order for each daily rank column missing from a repaired export."""
    by_volume = [Desc("daily_views"), "page_title", *duplicate_sort_keys(repaired)]
    sort_orders = {
        "rank_volume": by_volume,
        "rank_trending": [Desc(score_sort_key(F.col("trend_score"))), *by_volume],
    }
    return {
        name: order
        for name, order in sort_orders.items()
        if name not in repaired.columns
    }


def normalize_export(export: DataFrame) -> DataFrame:
    """Repair the export and add any missing daily rank columns, preserving existing ones."""
    repaired = repair_export(export)
    ranks_to_add = missing_ranks(repaired)
    return with_daily_ranks(repaired, **ranks_to_add) if ranks_to_add else repaired


def load_export(
    spark: SparkSession,
    configured_path: str | None,
    fallbacks: Sequence[str] = FALLBACK_PATHS,
) -> DataFrame:
    """Locate, read and normalize the dataset, which is a Parquet file or directory."""
    return normalize_export(
        spark.read.parquet(resolve_export_path(spark, configured_path, fallbacks))
    )


def dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the all-string ``dashboard_feed`` with parsed types, a recomputed trend score and both ranks."""
    return load_export(spark, table_path(data_dir, "dashboard_feed")).select(
        "row_id", *DASHBOARD_COLUMNS
    )


def dashboard_derived_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ``dashboard_feed``, deriving previous views from its rows instead of using the exported values."""
    feed = read_table(spark, data_dir, "dashboard_feed").select(
        "row_id", "page_title", "date", "daily_views"
    )
    return normalize_export(feed).select("row_id", *DASHBOARD_COLUMNS)


def dashboard_from_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ``daily_totals`` so the dashboard shows all traffic rather than only gold's top-ranked rows."""
    return normalize_export(read_table(spark, data_dir, "daily_totals")).select(
        *DASHBOARD_COLUMNS
    )
