"""Write downloaded files byte for byte to shared storage from the executors, and read them back."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.links import BRONZE_FOLDER, bronze_key, extract_dump_date_digits
from pagetide.sources.storage import Location, materialize

OBJECT_STORES = ("s3", "gcs", "abfs")

# Each object store read is a separate request, so use a large buffer.
READ_BUFFER_BYTES = 4 * 1024 * 1024


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def open_bytes(files: FileSystem, path: str) -> pa.NativeFile:
    """Open a buffered stream of the file's raw bytes, without decompression."""
    return files.open_input_stream(
        path, compression=None, buffer_size=READ_BUFFER_BYTES
    )


def _write(files: FileSystem, path: str, body: pa.Buffer) -> None:
    with files.open_output_stream(path, compression=None) as stream:
        stream.write(body)


def _write_then_rename(files: FileSystem, path: str, body: pa.Buffer) -> None:
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    files.create_dir(folder)
    _write(files, temp_path, body)
    try:
        files.move(temp_path, path)
    except OSError:
        files.delete_file(temp_path)
        raise


def _write_atomically(files: FileSystem, path: str, body: pa.Buffer) -> str | None:
    """Write a file atomically; return the error message on failure, otherwise None."""
    write_atomically = (
        _write if files.type_name in OBJECT_STORES else _write_then_rename
    )
    try:
        write_atomically(files, path, body)
    except (OSError, pa.ArrowInvalid) as error:
        return str(error)
    return None


def write_bodies(files: DataFrame, destination: str) -> DataFrame:
    """Write each ``body`` to ``destination/bronze_key``, and replace the ``body`` column with ``error_text``.

    Spark has no writer for individual binary files, so each task writes its own partition's files without a
    shuffle. Task retries are idempotent: they write the same bytes to the same keys. Rows with a null key are
    not written. The writes are lazy and only happen when an action runs.
    """
    uri = Location(files.sparkSession, destination).uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(uri)
        for batch in batches:
            pairs = zip(batch["bronze_key"].to_pylist(), batch["body"])
            errors = [
                (
                    _write_atomically(file_system, f"{root}/{key}", body.as_buffer())
                    if key
                    else None
                )
                for key, body in pairs
            ]
            yield batch.drop_columns("body").append_column(
                "error_text", pa.array(errors, pa.string())
            )

    return files.mapInArrow(
        write_batches, files.drop("body").schema.add("error_text", "string")
    )


def _size_and_checksum(files: FileSystem, path: str) -> tuple[int | None, str | None]:
    size, digest = 0, hashlib.sha256()
    try:
        with open_bytes(files, path) as source:
            while chunk := source.read(READ_BUFFER_BYTES):
                size += len(chunk)
                digest.update(chunk)
    except FileNotFoundError:
        return None, None
    return size, digest.hexdigest()


def with_stored_file_stats(df: DataFrame, destination: str) -> DataFrame:
    """Add ``stored_bytes`` and ``stored_sha256`` for the file at each ``bronze_key``; null if it is missing.

    The executors open the files directly, because Spark's readers cannot tell an empty file from a missing one.
    """
    uri = Location(df.sparkSession, destination).uri()

    def compute_file_stats(keys: pd.Series) -> pd.DataFrame:
        file_system, root = open_file_system(uri)
        stats = [_size_and_checksum(file_system, f"{root}/{key}") for key in keys]
        return pd.DataFrame(
            stats, columns=["stored_bytes", "stored_sha256"], dtype=object
        )

    stats_col = F.pandas_udf(
        compute_file_stats, "stored_bytes bigint, stored_sha256 string"
    )("bronze_key")
    # Each small row refers to a large file, so use an explicit partition count instead of one based on row size.
    repartitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "bronze_key"
    )
    return repartitioned_df.withColumn("stored", stats_col).select(
        *df.columns, "stored.*"
    )


def write_dumps_to_bronze(dumps: DataFrame, destination: str) -> DataFrame:
    """Write each non-null body as a separate file in the bronze date partitions.

    Files are named by the SHA-256 of the full URL, so identical names from different mirrors do not collide.
    Returns ``url`` and ``file_name``; raises if any file could not be written.
    """
    file_name = F.concat(F.sha2("url", 256), F.lit(".gz"))
    undated_key = F.concat(F.lit(f"{BRONZE_FOLDER}/undated/"), file_name)
    key = F.coalesce(
        bronze_key(extract_dump_date_digits(F.col("url")), file_name), undated_key
    )
    bodies = dumps.where(F.col("body").isNotNull())
    results = write_bodies(
        bodies.select(
            "url", file_name.alias("file_name"), key.alias("bronze_key"), "body"
        ),
        destination,
    )
    succeeded = F.assert_true(
        F.col("error_text").isNull(), F.col("error_text")
    ).isNull()
    return materialize(results.where(succeeded).select("url", "file_name"))
