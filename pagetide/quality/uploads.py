"""Ingestion audits: missing files, upload attempt outcomes and the integrity of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import utc_date
from pagetide.functions.numbers import or_zero
from pagetide.operators.ordering import argmax
from pagetide.plans.ingest import (
    catalog_links,
    ingest_month,
    is_current,
    is_served,
    summarize_upload_attempts,
)
from pagetide.sources.landing import with_stored_file_stats
from pagetide.sources.storage import create_scratch_folder
from pagetide.sources.tables import read_table


def build_inventory(
    pages: DataFrame, dumps: DataFrame, upload_log: DataFrame
) -> DataFrame:
    """Return every URL in the listing pages or on the download site, with the first ``finding`` that applies.

    ``current``: landed since it was last published. ``not_served``: the site has no body for it.
    ``unlisted``: no page links to it, so a monthly ingest never finds it. ``never_tried``: no upload attempts.
    ``republished``: modified after it landed. ``failing``: its latest attempt did not succeed.
    """
    listed_urls = catalog_links(pages).select("url", "last_listed")
    site_files = dumps.select("url", "modified_at", is_served().alias("is_served"))
    finding = (
        F.when(is_current(), "current")
        .when(~F.col("is_served").eqNullSafe(True), "not_served")
        .when(F.col("last_listed").isNull(), "unlisted")
        .when(F.col("attempts").isNull(), "never_tried")
        .when(F.col("latest.outcome") == "ok", "republished")
        .otherwise("failing")
    )
    files = listed_urls.join(site_files, "url", "full").join(
        summarize_upload_attempts(upload_log), "url", "left"
    )
    return files.select(
        "url",
        "last_listed",
        or_zero(F.col("attempts")).alias("attempts"),
        finding.alias("finding"),
    )


def attempts_by_day(upload_log: DataFrame) -> DataFrame:
    """Count upload attempts by outcome for each UTC date, and report the most frequent error (first line only).

    An attempt that recorded neither ``ok`` nor ``failed`` counts as ``cut_off``.
    """
    outcome = F.col("outcome")
    error = F.when(
        F.col("outcome") == "failed", F.substring_index("error_text", "\n", 1)
    )
    attempts = upload_log.select(
        utc_date(F.col("started_at")).alias("date"), outcome, error.alias("error")
    )
    outcome_counts = attempts.groupBy("date").agg(
        F.count("*").alias("attempts"),
        F.count_if(outcome == "ok").alias("succeeded"),
        F.count_if(outcome == "failed").alias("failed"),
        F.count_if(outcome.isNull() | ~outcome.isin("ok", "failed")).alias("cut_off"),
    )
    top_errors = (
        attempts.filter(F.col("error").isNotNull())
        .groupBy("date", "error")
        .count()
        .groupBy("date")
        .agg(
            argmax("error", "count").alias("top_error"),
            F.max("count").alias("top_error_attempts"),
        )
    )
    return outcome_counts.join(top_errors, "date", "left")


def verify_landed(manifest: DataFrame, root: str) -> DataFrame:
    """Verify landed files against the manifest checksums, marking each key ``intact``, ``missing`` or ``altered``.

    If several URLs landed under the same key, the file is expected to match the URL that sorts last.
    """
    landed_by_key = manifest.filter(F.col("status") == "landed").groupBy("bronze_key")
    expected = landed_by_key.agg(
        F.max("url").alias("url"), F.max_by("sha256", "url").alias("sha256")
    )
    is_match = F.col("stored_sha256") == F.col("sha256")
    status = (
        F.when(is_match.isNull(), "missing")
        .when(is_match, "intact")
        .otherwise("altered")
        .alias("status")
    )
    return with_stored_file_stats(expected, root).select(
        "bronze_key", "url", "stored_bytes", status
    )


def dump_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the listing pages, the download site and the upload log to find files missing from bronze."""
    return build_inventory(
        *(
            read_table(spark, data_dir, name)
            for name in ("listing_pages", "dump_files", "upload_log")
        )
    )


def upload_attempts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's upload outcomes and most frequent error, to distinguish outages from sporadic failures."""
    return attempts_by_day(read_table(spark, data_dir, "upload_log"))


def bronze_integrity_audit(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3
) -> DataFrame:
    """Ingest a month's dumps, then check every stored file against the checksum in the manifest."""
    pages = read_table(spark, data_dir, "listing_pages")
    dumps = read_table(spark, data_dir, "dump_files")
    root = create_scratch_folder(spark, "ingest")
    return verify_landed(ingest_month(pages, dumps, year, month, root), root)
