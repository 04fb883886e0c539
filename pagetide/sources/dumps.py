"""Read and write hourly dump files: gzip text with four fields per line, separated by single spaces."""

from __future__ import annotations

import logging
import re
import time
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.evaluation import computed_once
from pagetide.sources.bronze import RAW_FIELDS
from pagetide.sources.landing import open_bytes, open_file_system
from pagetide.sources.storage import Location, input_files, materialize, empty_dataframe
from pagetide.sources.tables import MAX_FILE_AGE

log = logging.getLogger(__name__)

LINES_SCHEMA = ", ".join(f"{name} string" for name in ("file_path", *RAW_FIELDS))
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_OPTIONS = {"pathGlobFilter": "*.gz", "recursiveFileLookup": "true"}

# A larger backlog of files is processed over several micro-batches.
FILES_PER_BATCH = 10_000

# Maximum number of corrupt file names collected to the driver. The rest are only counted.
MAX_NAMED_FILES = 1000

GZIP_WBITS = zlib.MAX_WBITS | 16
READ_BYTES = 64 * 1024


def decompress_gzip(source: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks; raise ``zlib.error`` unless the source is a sequence of complete gzip members."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while compressed := decompressor.unused_data or source.read(READ_BYTES):
        if decompressor.eof:
            decompressor = zlib.decompressobj(GZIP_WBITS)
        yield decompressor.decompress(compressed)
    if not decompressor.eof:
        raise zlib.error("the file ends inside a gzip member")


def iter_line_chunks(source: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks that end on a line boundary; a newline is appended to the last chunk."""
    buffer: list[bytes] = []
    for chunk in decompress_gzip(source):
        if end := max(chunk.rfind(b"\n"), chunk.rfind(b"\r")) + 1:
            yield b"".join([*buffer, chunk[:end]])
            buffer = []
        buffer.append(chunk[end:])
    yield b"".join([*buffer, b"\n"])


def _open_files(uris: pd.Series) -> Iterator[BinaryIO]:
    """Yield an open stream for each URI. Storage errors propagate and fail the task, which Spark then retries."""
    file_system, _ = open_file_system(uris.iloc[0])
    for parsed_uri in map(urlsplit, uris):
        bucket = (
            parsed_uri.netloc.partition("@")[0]
            if file_system.type_name not in ("local", "hdfs")
            else ""
        )
        with open_bytes(file_system, bucket + unquote(parsed_uri.path)) as source:
            yield source


def _is_intact(source: BinaryIO) -> bool:
    try:
        for _ in decompress_gzip(source):
            pass
    except zlib.error:
        return False
    return True


def _are_intact(uris: pd.Series) -> pd.Series:
    return pd.Series(list(map(_is_intact, _open_files(uris))))


@dataclass(frozen=True)
class DumpScan:
    """Scan result: the lines of the intact files (``file_path`` and the four raw fields) and the skipped files.

    ``damaged_files`` lists at most ``MAX_NAMED_FILES`` of the skipped files. The scan covers every file that had
    landed by ``listed_at``, in microseconds since the Unix epoch.
    """

    lines: DataFrame
    files_seen: int = 0
    files_read: int = 0
    damaged_files: list[str] = field(default_factory=list)
    listed_at: int | None = None


def split_lines(text_df: DataFrame) -> DataFrame:
    """Split each non-blank ``value`` into the four raw fields. Quotes are literal; empty and missing fields are null.

    The domain code is extracted separately, so a filter on it drops other domains' lines before the full split.
    """
    line = F.col("value")
    # Fast path: nearly every line starts with a non-whitespace character, which short-circuits the regex.
    is_not_blank = (line >= "!") | line.rlike(r"\S")
    domain_code = F.make_valid_utf8(F.substring_index(line, " ", 1))
    fields = [
        domain_code,
        *(F.get("_fields", index) for index in range(1, len(RAW_FIELDS))),
    ]
    return (
        text_df.where(is_not_blank)
        .transform(
            computed_once,
            _fields=F.split(F.make_valid_utf8(line), " ", len(RAW_FIELDS) + 1),
        )
        .withColumns(
            {
                name: F.nullif(field, F.lit(""))
                for name, field in zip(RAW_FIELDS, fields)
            }
        )
        .drop("value", "_fields")
    )


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the non-blank lines of ``.gz`` files, or folders of them, as ``file_path`` and the raw fields.

    A corrupt file fails the read; use ``scan_dumps`` to skip such files.
    """
    if not paths:
        return empty_dataframe(spark, LINES_SCHEMA)
    text_df = spark.read.text(list(map(_escape_globs, paths)), **LISTING_OPTIONS)
    return split_lines(
        text_df.select(F.col("_metadata.file_path").alias("file_path"), "value")
    )


def scan_dumps(spark: SparkSession, folder: str) -> DumpScan:
    """Recursively read the ``.gz`` files in a folder, skipping corrupt files entirely.

    Spark's ``ignoreCorruptFiles`` would keep the lines before the corruption and also hide storage errors.
    Instead, the executors first verify each file's checksum, and the text reader opens only those that pass.
    A leading byte-order mark only indicates the encoding and is stripped from the first line.
    """
    return _scan(spark, [folder] if Location(spark, folder).exists() else [])


def report_zero_byte_dumps(spark: SparkSession, folder: str) -> list[str]:
    """Report zero-byte ``.gz`` files, which a streaming file source never emits. Listing runs on the executors."""
    root = Location(spark, folder)

    def list_empty_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file_system, path in (
            open_file_system(uri) for batch in batches for uri in batch["uri"]
        ):
            info = file_system.get_file_info(path)
            entries = (
                [info]
                if info.is_file
                else file_system.get_file_info(FileSelector(path, True, recursive=True))
            )
            empty_paths = [
                quote(file.path)
                for file in entries
                if file.size == 0 and file.extension == "gz"
            ]
            yield pd.DataFrame({"uri": empty_paths}, dtype=str)

    children = _uris_to_dataframe(
        spark, [(root / name).uri() for name in root.child_names()]
    )
    return _report_damaged(children.mapInPandas(list_empty_files, "uri string"))[0]


def watch_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``uri`` of each ``.gz`` file as it appears in the folder, regardless of file age."""
    options = {
        "maxFileAge": MAX_FILE_AGE,
        "maxFilesPerTrigger": FILES_PER_BATCH,
        **LISTING_OPTIONS,
    }
    files = spark.readStream.load(folder, "binaryFile", BINARY_FILE_SCHEMA, **options)
    # Select only the URI so that no file content is read.
    return files.select(F.col("_metadata.file_path").alias("uri"))


def scan_new_dumps(batch_df: DataFrame) -> DumpScan:
    """Scan one micro-batch from ``watch_dumps``, skipping corrupt files as ``scan_dumps`` does.

    The executors validate and decompress the files, which avoids collecting their names or listing them again.
    """
    listed_at = time.time_ns() // 1000
    is_intact = F.col("is_intact")
    num_partitions = batch_df.sparkSession.sparkContext.defaultParallelism
    files = materialize(
        _with_integrity_flag(
            batch_df.coalesce(num_partitions).repartition(num_partitions, "uri")
        )
    )
    reported_uris, corrupt_count = _report_damaged(files.where(~is_intact))
    files_seen = files.count()
    lines = _read_decompressed_lines(files.where(is_intact))
    log.info("Dump files: %d seen, %d read", files_seen, files_seen - corrupt_count)
    return DumpScan(
        lines,
        files_seen,
        files_seen - corrupt_count,
        list(map(unquote, reported_uris)),
        listed_at,
    )


def _with_integrity_flag(files: DataFrame) -> DataFrame:
    return files.withColumn("is_intact", F.pandas_udf(_are_intact, "boolean")("uri"))


def _escape_globs(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _uris_to_dataframe(spark: SparkSession, uris: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))


def _scan(spark: SparkSession, paths: list[str]) -> DumpScan:
    """Validate and read the files in the reader's own listing, so a file landing mid-scan is never read unchecked.

    Up to ``MAX_NAMED_FILES`` corrupt files are excluded with a filter that Spark applies to that listing.
    Above that limit, the executors decompress the intact files directly.
    """
    listed_at = time.time_ns() // 1000
    lines = read_lines(spark, paths)
    if not (uris := input_files(lines)):
        return DumpScan(lines)
    is_intact = F.col("is_intact")
    files = _with_integrity_flag(_uris_to_dataframe(spark, uris))
    reported_uris, corrupt_count = _report_damaged(files.where(~is_intact))
    log.info("Dump files: %d seen, %d read", len(uris), len(uris) - corrupt_count)
    if corrupt_count > len(reported_uris):
        lines = _read_decompressed_lines(files.where(is_intact))
    else:
        # A URI without a host has one slash in ``file_path`` but three in the file listing, so match both forms.
        lines = lines.where(
            ~F.col("file_path").isin(
                [
                    *reported_uris,
                    *(uri.replace(":///", ":/", 1) for uri in reported_uris),
                ]
            )
        )
    return DumpScan(
        lines,
        len(uris),
        len(uris) - corrupt_count,
        list(map(unquote, reported_uris)),
        listed_at,
    )


def _read_decompressed_lines(files: DataFrame) -> DataFrame:
    def read_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for uri, source in (
            pair
            for batch in batches
            for pair in zip(batch["uri"], _open_files(batch["uri"]))
        ):
            for index, chunk in enumerate(iter_line_chunks(source)):
                text = chunk.decode("utf-8" if index else "utf-8-sig", errors="replace")
                yield pd.DataFrame({"file_path": [uri], "text": [text]})

    repartitioned_df = files.repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    text_df = repartitioned_df.mapInPandas(read_chunks, "file_path string, text string")
    return split_lines(
        text_df.select("file_path", F.explode(F.split("text", "[\r\n]")).alias("value"))
    )


def _report_damaged(files: DataFrame) -> tuple[list[str], int]:
    """Log the skipped files, and return the first ``MAX_NAMED_FILES`` URIs in sorted order and the total count."""
    reported_uris = [
        uri for (uri,) in files.select("uri").orderBy("uri").take(MAX_NAMED_FILES)
    ]
    count = (
        len(reported_uris) if len(reported_uris) < MAX_NAMED_FILES else files.count()
    )
    if count:
        log.warning("Skipped %d damaged dump files", count)
        log.info("Damaged dump files: %s", ", ".join(map(unquote, reported_uris)))
    return reported_uris, count


def is_writable_line() -> Column:
    """Check that the raw fields can be written as a line: not all empty, and no spaces or control characters."""
    return F.concat_ws("", *RAW_FIELDS).rlike(r"^[^\x00-\x20\x7f]+\z")


def write_lines(df: DataFrame, folder: str) -> None:
    """Write raw rows as date-partitioned gzip text, overwriting only the dates present in ``df``."""
    line = F.concat_ws(" ", *(F.coalesce(name, F.lit("")) for name in RAW_FIELDS))
    iso_date = F.col("date").cast("string")
    partition_cols = {
        "year": iso_date.substr(1, 4),
        "month": iso_date.substr(6, 2),
        "day": iso_date.substr(9, 2),
    }
    lines = (
        df.select("date", line.alias("value"))
        .hint("rebalance", "date")
        .withColumns(partition_cols)
        .drop("date")
    )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).text(folder, compression="gzip")
