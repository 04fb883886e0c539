"""Ingest: find hourly dumps on the download site's listing pages and land them, unchanged, in bronze.

The site is represented by two tables: its saved listing pages and its HTTP response for each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.links import (
    bronze_key,
    split_date_digits,
    extract_dump_date_digits,
    extract_dump_links,
    file_name,
    build_listing_url,
)
from pagetide.functions.numbers import or_zero
from pagetide.operators.ordering import top_n_per_group
from pagetide.sources.landing import write_bodies
from pagetide.sources.storage import materialize, publish, save, create_scratch_folder
from pagetide.sources.tables import SCHEMAS, read_table

SAMPLE_FILES = 5


def is_served() -> Column:
    """Return whether a ``dump_files`` row has a non-error HTTP status and a body. The body is not validated."""
    return (F.col("http_status") < 400) & F.col("body").isNotNull()


def catalog_links(pages: DataFrame) -> DataFrame:
    """Return one row per dump URL linked from any page, with its bronze key and when it was first and last listed."""
    links = pages.select(
        "fetched_at",
        F.inline_outer(extract_dump_links(F.col("page_url"), F.col("html"))),
    )
    date_digits = F.col("digits")
    name = file_name(F.col("url"))
    return (
        links.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.min("digits").alias("digits"),
            F.min("fetched_at").alias("first_listed"),
            F.max("fetched_at").alias("last_listed"),
        )
        .withColumns(
            {
                "file_name": name,
                **split_date_digits(date_digits),
                "bronze_key": bronze_key(date_digits, name),
            }
        )
        .select(
            "url",
            "file_name",
            "year",
            "month",
            "day",
            "bronze_key",
            "first_listed",
            "last_listed",
        )
    )


def get_month_links(pages: DataFrame, year: int, month: int) -> DataFrame:
    """Return the ``url`` and ``bronze_key`` of each dump linked from the month's directory listing."""
    month_pages = pages.filter(
        F.col("page_url").endswith(build_listing_url(year, month))
    )
    return materialize(catalog_links(month_pages).select("url", "bronze_key"))


def ingest_links(links: DataFrame, dumps: DataFrame, destination: str) -> DataFrame:
    """Land each link's file at its ``bronze_key``; add ``status``, ``size_bytes``, ``sha256`` and ``error_text``.

    Download and write failures affect only that link. If several served links share a key, only the
    URL that sorts last is written, so no two tasks race for a file. Files are written as a side effect of
    evaluating the result, so callers should save it once. ``links`` should be materialized or small, so that
    Spark can estimate its size and broadcast it instead of shuffling the file bodies.
    """
    # The URL range is pushed down to the Parquet scan, which skips the bodies in row groups outside it.
    min_url, max_url = links.agg(F.min("url"), F.max("url")).first()
    responses = dumps.filter(
        F.col("url").between(F.lit(min_url), F.lit(max_url)) & is_served()
    ).select("url", "body")
    duplicate_keys = links.groupBy("bronze_key").count().filter(F.col("count") > 1)
    conflicting_links = links.join(duplicate_keys, "bronze_key", "left_semi").join(
        responses.select("url"), "url"
    )
    selected_urls = conflicting_links.groupBy("bronze_key").agg(
        F.max("url").alias("winner")
    )
    targets = links.join(selected_urls, "bronze_key", "left").select(
        "url",
        F.when(F.col("url") == F.coalesce("winner", "url"), F.col("bronze_key")).alias(
            "bronze_key"
        ),
    )
    files = responses.join(materialize(targets), "url").withColumns(
        {"size_bytes": F.length("body").cast("long"), "sha256": F.sha2("body", 256)}
    )
    write_results = write_bodies(files, destination).drop("bronze_key")
    error = F.when(
        F.col("sha256").isNull(), "the site did not serve the file"
    ).otherwise(F.col("error_text"))
    return links.join(write_results, "url", "left").select(
        *links.columns,
        F.when(error.isNull(), "landed").otherwise("failed").alias("status"),
        *(
            F.when(error.isNull(), F.col(name)).alias(name)
            for name in ("size_bytes", "sha256")
        ),
        error.alias("error_text"),
    )


def manifest_path(destination: str, year: int, month: int) -> str:
    """Return the path of a month's ingest manifest, stored alongside bronze."""
    return f"{destination}/manifests/{year:04d}-{month:02d}"


def ingest_month(
    pages: DataFrame, dumps: DataFrame, year: int, month: int, destination: str
) -> DataFrame:
    """Ingest all files listed for a month and return the manifest, which is saved alongside bronze."""
    manifest = ingest_links(get_month_links(pages, year, month), dumps, destination)
    return publish(manifest, manifest_path(destination, year, month))


def ingest_sample(
    pages: DataFrame,
    dumps: DataFrame,
    year: int,
    month: int,
    limit: int,
    destination: str,
) -> DataFrame:
    """Smoke-test a destination with the first ``limit`` files by URL. Failed files keep their ``place`` rank."""
    links = get_month_links(pages, year, month)
    sample_links = top_n_per_group(links, [], ["url"], limit)
    manifest = ingest_links(sample_links, dumps, destination).withColumn(
        "links_found", links.agg(F.count("*")).scalar()
    )
    return publish(manifest, f"{manifest_path(destination, year, month)}-sample")


def summarize_upload_attempts(upload_log: DataFrame) -> DataFrame:
    """Return the number of ``attempts`` per ``url`` and the ``latest`` one, by start time and then attempt ID."""
    latest_attempt = F.max(F.struct("started_at", "attempt_id", "outcome"))
    return upload_log.groupBy("url").agg(
        F.count("*").alias("attempts"), latest_attempt.alias("latest")
    )


def is_current() -> Column:
    """Return whether a file's ``latest`` attempt succeeded and the site has not republished the file since."""
    is_republished = F.coalesce(
        F.col("modified_at") > F.col("latest.started_at"), F.lit(False)
    )
    return F.col("latest.outcome").eqNullSafe("ok") & ~is_republished


def resume_ingest(dumps: DataFrame, log_path: str, destination: str) -> DataFrame:
    """Ingest the files that the upload log does not show as landed and up to date, and log the new attempts.

    Returns each dump's previous ``attempts``, its ``last_outcome`` and the ``action`` taken in this run.
    """
    upload_log = dumps.sparkSession.read.schema(SCHEMAS["upload_log"]).parquet(log_path)
    key = bronze_key(extract_dump_date_digits(F.col("url")), file_name(F.col("url")))
    files = materialize(
        dumps.select("url", "modified_at", key.alias("bronze_key"))
        .filter(F.col("bronze_key").isNotNull())
        .join(summarize_upload_attempts(upload_log), "url", "left")
        .select(
            "url",
            "bronze_key",
            or_zero(F.col("attempts")).alias("attempts"),
            F.col("latest.outcome").alias("last_outcome"),
            is_current().alias("is_current"),
            # Guard against clock skew between machines: the new attempt must still sort as the latest.
            F.greatest(F.current_timestamp(), "modified_at", "latest.started_at").alias(
                "started_at"
            ),
        )
    )
    new_attempts = materialize(
        ingest_links(files.filter(~F.col("is_current")), dumps, destination)
    )
    max_attempt_id = upload_log.agg(or_zero(F.max("attempt_id"))).first()[0]
    new_attempts.select(
        (F.monotonically_increasing_id() + max_attempt_id + 1).alias("attempt_id"),
        "url",
        "started_at",
        F.when(F.col("status") == "landed", "ok").otherwise("failed").alias("outcome"),
        "error_text",
    ).write.mode("append").parquet(log_path)

    output_cols = ["url", "bronze_key", "attempts", "last_outcome"]
    skipped = files.filter("is_current").select(
        *output_cols, F.lit("skipped").alias("action")
    )
    return skipped.unionByName(
        new_attempts.select(*output_cols, F.col("status").alias("action"))
    )


def listing_link_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a catalog of all dump files linked from the saved listing pages."""
    return catalog_links(read_table(spark, data_dir, "listing_pages"))


def ingest_month_to_bronze(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 3
) -> DataFrame:
    """Ingest a month's listed dumps and return the status of each."""
    pages = read_table(spark, data_dir, "listing_pages")
    dumps = read_table(spark, data_dir, "dump_files")
    return ingest_month(
        pages, dumps, year, month, create_scratch_folder(spark, "ingest")
    ).drop("error_text")


def ingest_sample_to_bronze(
    spark: SparkSession,
    data_dir: str,
    year: int = 2026,
    month: int = 3,
    limit: int = SAMPLE_FILES,
) -> DataFrame:
    """Ingest only the first ``limit`` dumps listed for a month, as a smoke test."""
    pages = read_table(spark, data_dir, "listing_pages")
    dumps = read_table(spark, data_dir, "dump_files")
    manifest = ingest_sample(
        pages, dumps, year, month, limit, create_scratch_folder(spark, "ingest")
    )
    return manifest.select(
        "place", "url", "bronze_key", "status", "size_bytes", "links_found"
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the ingest recorded in ``upload_log``, working on a copy of that log."""
    destination = create_scratch_folder(spark, "ingest")
    log_path = f"{destination}/upload_log"
    save(read_table(spark, data_dir, "upload_log"), log_path)
    return resume_ingest(
        read_table(spark, data_dir, "dump_files"), log_path, destination
    )
