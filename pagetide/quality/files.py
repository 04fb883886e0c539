"""Health checks for downloaded files, run before downstream processing."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.ingest import is_served
from pagetide.sources.bronze import RAW_FIELDS
from pagetide.sources.dumps import iter_line_chunks
from pagetide.sources.tables import read_table

GZIP_MAGIC = b"\x1f\x8b"
TAB, LF, CR, SPACE = b"\t\n\r "


def _count_chunk_lines(piece: bytes) -> np.ndarray:
    """Return the non-blank and malformed line counts for a chunk that ends with a line terminator."""
    data = np.frombuffer(piece, np.uint8)
    # Only whitespace matters, so the remaining steps process a fraction of the bytes.
    whitespace_offsets = np.flatnonzero(
        (data == SPACE) | ((data >= TAB) & (data <= CR))
    )
    whitespace_bytes = data[whitespace_offsets]
    is_line_end = (whitespace_bytes == LF) | (whitespace_bytes == CR)
    is_blank = np.diff(whitespace_offsets[is_line_end], prepend=-1) == np.diff(
        np.flatnonzero(is_line_end), prepend=-1
    )

    is_field_end = is_line_end | (whitespace_bytes == SPACE)
    last_field_indices = np.flatnonzero(is_line_end[is_field_end])
    is_malformed = np.diff(last_field_indices, prepend=-1) != len(RAW_FIELDS)
    empty_field_indices = np.flatnonzero(
        np.diff(whitespace_offsets[is_field_end], prepend=-1) == 1
    )
    is_malformed[np.searchsorted(last_field_indices, empty_field_indices)] = True
    return np.count_nonzero([~is_blank, is_malformed & ~is_blank], axis=1)


def _count_lines(body: bytes | None) -> tuple[int | None, int | None]:
    """Return the non-blank and malformed line counts, or ``(None, None)`` if ``body`` is not valid gzip."""
    try:
        return tuple(
            sum(
                map(_count_chunk_lines, iter_line_chunks(io.BytesIO(body or b"")))
            ).tolist()
        )
    except zlib.error:
        return None, None


def _count_lines_batch(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_count_lines, bodies),
        columns=["line_count", "malformed_lines"],
        dtype="Int64",
    )


def check_file_health(dumps_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` (not_served, not_gzip, damaged, empty or ok), size and line counts."""
    count_lines_udf = F.pandas_udf(
        _count_lines_batch, "line_count bigint, malformed_lines bigint"
    )
    line_count = F.col("counts.line_count")
    status = (
        F.when(~is_served(), "not_served")
        .when(F.substring("body", 1, 2) != F.lit(GZIP_MAGIC), "not_gzip")
        .when(line_count.isNull(), "damaged")
        .when(line_count == 0, "empty")
        .otherwise("ok")
    )
    counts_df = dumps_df.withColumn(
        "counts", count_lines_udf(F.when(is_served(), F.col("body")))
    )
    return counts_df.select(
        "url",
        status.alias("status"),
        F.length("body").cast("long").alias("size_bytes"),
        "counts.*",
    )


def dump_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in ``dump_files`` is missing, not gzip, corrupt, empty or usable."""
    return check_file_health(read_table(spark, data_dir, "dump_files"))
