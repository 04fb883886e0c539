"""Convert raw rows between tables and gzip text files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import date_parts
from pagetide.functions.links import BRONZE_FOLDER, file_name
from pagetide.sources.bronze import RAW_FIELDS, with_folder_date
from pagetide.sources.dumps import is_writable_line, read_lines, scan_dumps, write_lines
from pagetide.sources.landing import write_dumps_to_bronze
from pagetide.sources.silver import DATE_PARTS
from pagetide.sources.storage import create_scratch_folder
from pagetide.sources.tables import read_table

log = logging.getLogger(__name__)


def write_bronze_rows(bronze_df: DataFrame, destination: str) -> int:
    """Write bronze rows as date-partitioned gzip text under ``destination``.

    Returns the number of skipped rows: those without a valid date, and those that would not
    round-trip through the unquoted line format.
    """
    is_writable = F.col("date").isNotNull() & is_writable_line()
    dated_df = with_folder_date(bronze_df)
    write_lines(dated_df.filter(is_writable), f"{destination}/{BRONZE_FOLDER}")
    skipped_count = dated_df.filter(~is_writable).count()
    log.info("Left out %d rows that cannot be written as dated lines", skipped_count)
    return skipped_count


def raw_landing_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``hourly_views`` as date-partitioned gzip text and read it back."""
    destination = create_scratch_folder(spark, "bronze")
    write_bronze_rows(read_table(spark, data_dir, "hourly_views"), destination)
    lines_df = with_folder_date(read_lines(spark, [destination]))
    return lines_df.withColumns(date_parts(F.col("date"))).select(
        *DATE_PARTS, *RAW_FIELDS
    )


def raw_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source URL and four raw fields of every dump line, skipping corrupt files."""
    destination = create_scratch_folder(spark, "bronze")
    urls_df = write_dumps_to_bronze(
        read_table(spark, data_dir, "dump_files"), destination
    )
    lines_df = scan_dumps(spark, destination).lines.withColumn(
        "file_name", file_name(F.col("file_path"))
    )
    return lines_df.join(urls_df, "file_name").select("url", *RAW_FIELDS)
