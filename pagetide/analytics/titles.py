"""Merge an article's traffic across spelling variants and redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.titles import canonical_title
from pagetide.operators.graph import resolve_pointer_chains
from pagetide.operators.ordering import argmax
from pagetide.plans.reports import title_totals
from pagetide.sources.silver import load_active_days
from pagetide.sources.storage import materialize
from pagetide.sources.tables import read_table


def find_spelling_variants(daily_df: DataFrame) -> DataFrame:
    """Return articles that have multiple spellings, with the most viewed spelling and the views of the rest."""
    return (
        title_totals(daily_df)
        .withColumnRenamed("total_views", "views")
        .withColumn("canonical_title", canonical_title(F.col("page_title")))
        .groupBy("canonical_title")
        .agg(
            F.count("*").cast("int").alias("spellings"),
            F.sum("views").alias("total_views"),
            argmax("page_title", "views").alias("main_spelling"),
            (F.sum("views") - F.max("views")).alias("stray_views"),
        )
        .filter(F.col("spellings") > 1)
    )


def get_latest_redirects(history: DataFrame) -> DataFrame:
    """Return the latest ``to_title`` for each ``from_title``, excluding removed redirects.

    Timestamp ties are broken by the smallest target, with removals (null targets) ordered last.
    """
    sort_key = F.struct(
        -F.unix_micros("changed_at"), F.col("to_title").isNull(), "to_title"
    )
    latest_df = history.groupBy("from_title").agg(
        F.min(sort_key)["to_title"].alias("to_title")
    )
    return latest_df.filter(F.col("to_title").isNotNull())


def resolve_redirects(daily_df: DataFrame, history: DataFrame) -> DataFrame:
    """Resolve each title to its ``final_title`` and add the total views of all titles that resolve to it.

    A title whose redirect chain leads into a cycle keeps its own views.
    """
    resolved_df = resolve_pointer_chains(
        get_latest_redirects(history).toDF("node", "target")
    )
    status = (
        F.when(F.col("node").isNull(), "direct")
        .when(F.col("end").isNull(), "loop")
        .otherwise("redirected")
    )
    titles_df = materialize(
        title_totals(daily_df)
        .join(resolved_df, F.col("page_title") == F.col("node"), "left")
        .select(
            "page_title",
            F.coalesce("end", "page_title").alias("final_title"),
            F.when(F.col("node").isNull(), 0)
            .otherwise(F.col("hops"))
            .cast("int")
            .alias("hops"),
            status.alias("status"),
            F.col("total_views").alias("own_views"),
        )
    )
    # Aggregate and join to avoid a skewed window partition: any number of titles may share a final title.
    merged_views_df = materialize(
        titles_df.groupBy("final_title").agg(F.sum("own_views").alias("merged_views"))
    )
    return titles_df.join(merged_views_df, "final_title").select(
        *titles_df.columns, "merged_views"
    )


def title_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic split across percent-encoded and other spelling variants of a title."""
    return find_spelling_variants(load_active_days(spark, data_dir))


def redirect_resolved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the views of renamed articles to their final title."""
    return resolve_redirects(
        load_active_days(spark, data_dir),
        read_table(spark, data_dir, "title_redirects"),
    )
