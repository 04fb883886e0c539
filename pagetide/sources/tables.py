"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "hourly_views": (
        "line_id bigint, file_path string, domain_code string, page_title string, "
        "count_views string, response_size string, landed_at timestamp"
    ),
    "daily_totals": "page_title string, daily_views bigint, year int, month int, day int",
    "dump_files": "url string, http_status int, modified_at timestamp, body binary",
    "listing_pages": "page_url string, fetched_at timestamp, html string",
    "upload_log": "attempt_id bigint, url string, started_at timestamp, outcome string, error_text string",
    "dashboard_feed": "row_id bigint, page_title string, date string, daily_views string, prev_day_views string",
    "title_redirects": "from_title string, to_title string, changed_at timestamp",
    "traffic_labels": "page_title string, is_automated int, labelled_at timestamp",
    "site_codes": "domain_code string, lang string, platform string, site_kind string",
}

# By default, the file stream source ignores files more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table. The schema is explicit, so no file is opened until the query runs."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_table_stream(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Stream Parquet files as they arrive in ``source_dir``, using the named input table's schema.

    Missing ``year``, ``month`` and ``day`` values are parsed from the partition path, so silver can be streamed too.
    """
    df = (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
        .parquet(source_dir)
    )
    for date_part in {"year", "month", "day"}.intersection(df.columns):
        partition_value = F.regexp_extract(
            "_metadata.file_path", rf"^.*/{date_part}=(\d+)/", 1
        ).try_cast("int")
        df = df.withColumn(date_part, F.coalesce(date_part, partition_value))
    return df
