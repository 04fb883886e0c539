"""Audit the dashboard dataset for rows that the loader silently drops or repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.exports import (
    validate_columns,
    parse_export_date,
    parse_export_number,
)
from pagetide.sources.tables import read_table


def count_repairs(export_df: DataFrame) -> DataFrame:
    """Count dropped rows and data quality issues per date, grouping undated rows under null.

    The loader drops rows without a date or title. In the remaining rows, unparseable views become 0, unparseable
    previous views result in a null trend score, and duplicate titles on a date all count towards the totals.
    """
    validate_columns(export_df)
    has_prev_column = "prev_day_views" in export_df.columns
    is_prev_null = (
        parse_export_number(export_df, "prev_day_views").isNull()
        if has_prev_column
        else F.lit(False)
    )
    title = F.col("page_title")
    is_retained = F.col("date").isNotNull() & title.isNotNull()
    return (
        export_df.withColumn("date", parse_export_date(export_df))
        .groupBy("date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_retained).alias("dropped_rows"),
            F.count_if(title.isNull()).alias("untitled_rows"),
            F.count_if(
                is_retained & parse_export_number(export_df, "daily_views").isNull()
            ).alias("zeroed_rows"),
            F.count_if(is_retained & is_prev_null).alias("unscored_rows"),
            (
                F.count_if(is_retained) - F.count_distinct(F.when(is_retained, title))
            ).alias("repeated_rows"),
        )
    )


def dashboard_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``dashboard_feed`` rows that the loader drops, zero-fills or double-counts, per date."""
    return count_repairs(read_table(spark, data_dir, "dashboard_feed"))
