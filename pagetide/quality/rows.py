"""Row-level bronze checks: quarantine invalid rows and track where rows are filtered out before silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.links import extract_dump_date_digits
from pagetide.functions.numbers import or_zero, parse_count, safe_ratio
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules
from pagetide.operators.evaluation import computed_once
from pagetide.sources.bronze import (
    LINE_IDENTITY,
    filter_valid_folder_date,
    with_folder_date,
    with_positive_views,
)
from pagetide.sources.storage import write_partitioned, create_scratch_folder
from pagetide.sources.tables import read_table

log = logging.getLogger(__name__)

# No real article's hourly view count exceeds the range of a signed 32-bit integer.
MAX_PLAUSIBLE_VIEWS = 2**31 - 1


def validate_rows(bronze_df: DataFrame) -> DataFrame:
    """Add typed ``date`` and ``views`` columns and the first validation failure as ``reason``, null if valid."""
    date, views = F.col("date"), F.col("views")
    in_correct_partition = (
        extract_dump_date_digits(F.col("file_path"))
        .cast("int")
        .eqNullSafe(F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date))
    )
    reason = (
        F.when(date.isNull(), "no_date")
        .when(~in_correct_partition, "misfiled")
        .when(F.coalesce("domain_code", F.lit("")) == "", "no_domain")
        .when(F.coalesce("page_title", F.lit("")) == "", "no_title")
        .when(views.isNull(), "bad_count")
        .when(views < 0, "negative_count")
        .when(views > MAX_PLAUSIBLE_VIEWS, "huge_count")
    )
    return (
        with_folder_date(bronze_df)
        .withColumn("views", parse_count(F.col("count_views")))
        .withColumn("reason", reason)
    )


def quarantine(bronze_df: DataFrame, destination: str) -> DataFrame:
    """Write rows to ``verdict=valid`` and ``verdict=quarantined`` partitions under a new folder.

    Logs the count per reason and returns the quarantined rows.
    """
    verdict = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    validated_df = computed_once(validate_rows(bronze_df), verdict=verdict)
    write_partitioned(validated_df, destination, "verdict", ("valid", "quarantined"))
    written_df = bronze_df.sparkSession.read.schema(validated_df.schema).parquet(
        destination
    )
    quarantined_df = written_df.filter(F.col("verdict") == "quarantined").drop(
        "verdict"
    )
    log.info(
        "Quarantined rows: %s", dict(quarantined_df.groupBy("reason").count().collect())
    )
    return quarantined_df


def count_rows_by_layer(
    bronze_df: DataFrame, rules: ArticleRules = ENGLISH_ARTICLES
) -> DataFrame:
    """Count the rows remaining per date after each step from raw to silver, grouping undated rows under null."""
    is_article = F.col("kept")
    flagged_df = with_folder_date(bronze_df).withColumn("kept", rules.keeps_row())
    return (
        flagged_df.withColumn(
            "views", F.when(is_article, parse_count(F.col("count_views")))
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(rules.keeps_domain()).alias("english_rows"),
            F.count_if(is_article).alias("clean_rows"),
            F.count_if(is_article & F.col("views").isNull()).alias("null_view_rows"),
            F.count_distinct(F.when(is_article, F.col("page_title"))).alias(
                "silver_rows"
            ),
            or_zero(F.sum("views")).alias("clean_views"),
        )
    )


def traffic_by_title_class(
    bronze_df: DataFrame, rules: ArticleRules = ENGLISH_ARTICLES
) -> DataFrame:
    """Aggregate daily traffic by title class: each rejected prefix, null, or retained with or without a colon."""
    title = F.col("page_title")
    fallback_class = (
        F.when(title.isNull(), "no_title")
        .when(title.contains(":"), "kept_with_colon")
        .otherwise("kept")
    )
    return (
        with_positive_views(
            filter_valid_folder_date(bronze_df.filter(rules.keeps_domain()))
        )
        .groupBy(
            "date",
            F.coalesce(rules.rejected_prefix(), fallback_class).alias("title_class"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(title).alias("titles"),
            F.sum("views").alias("total_views"),
        )
        .withColumn(
            "day_share",
            safe_ratio(
                F.col("total_views"),
                F.sum("total_views").over(Window.partitionBy("date")),
            ),
        )
    )


def summarize_duplicate_deliveries(
    bronze_df: DataFrame, rules: ArticleRules = ENGLISH_ARTICLES
) -> DataFrame:
    """Compute daily deduplicated totals and inflation from duplicates for article lines with positive views."""
    deduplicated_df = (
        bronze_df.filter(rules.keeps_row())
        .groupBy(*LINE_IDENTITY)
        .agg((F.count("*") - 1).alias("repeats"))
    )
    return (
        with_positive_views(filter_valid_folder_date(deduplicated_df))
        .groupBy("date")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("repeats").alias("repeated_rows"),
            F.sum("views").alias("true_views"),
            F.sum(F.col("views") * F.col("repeats")).alias("repeated_views"),
        )
        .withColumn(
            "inflation", safe_ratio(F.col("repeated_views"), F.col("true_views"))
        )
    )


def raw_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid or suspect rows in ``hourly_views``, each with its quarantine reason."""
    destination = f"{create_scratch_folder(spark, 'checked')}/rows"
    quarantined_df = quarantine(
        read_table(spark, data_dir, "hourly_views"), destination
    )
    return quarantined_df.select(
        "line_id", "file_path", "domain_code", "page_title", "count_views", "reason"
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts at each step from ``hourly_views`` to silver."""
    return count_rows_by_layer(read_table(spark, data_dir, "hourly_views"))


def namespace_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily English traffic removed by each title rule, and the traffic of retained titles with a colon."""
    return traffic_by_title_class(read_table(spark, data_dir, "hourly_views"))


def redelivery_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much silver overstates daily traffic because the batch jobs do not deduplicate redelivered lines."""
    return summarize_duplicate_deliveries(read_table(spark, data_dir, "hourly_views"))
