"""Streaming jobs that incrementally update the silver table from dump files or bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.links import BRONZE_FOLDER, extract_dump_date_digits
from pagetide.functions.numbers import parse_count
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules
from pagetide.operators.shards import SHARD, DateShards
from pagetide.operators.sieve import BloomFilter
from pagetide.plans.silver import to_silver
from pagetide.plans.silver_upkeep import add_up
from pagetide.session import LISTING_TASKS_SETTING, temporary_setting
from pagetide.sources.bronze import (
    LINE_IDENTITY,
    filter_valid_folder_date,
    count_rows_per_file,
    with_folder_date,
)
from pagetide.sources.dumps import (
    LINES_SCHEMA,
    report_zero_byte_dumps,
    scan_new_dumps,
    watch_dumps,
)
from pagetide.sources.landing import write_dumps_to_bronze
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import filter_valid_dates, silver_table
from pagetide.sources.storage import Location, materialize, create_scratch_folder
from pagetide.sources.tables import read_table
from pagetide.streaming.ledger import BatchLogTable
from pagetide.streaming.running import (
    Destination,
    replay_in_landing_order,
    run_replays,
    await_queries,
)

FILE_WAVES = 2

# Batches with more files skip the broadcast semi-join and are checked against all logged lines for their dates.
MAX_BROADCAST_FILES = 100_000

# Lines from the same file are co-located in the log if their IDs differ only in this many low-order bits.
NEIGHBOUR_BITS = 10

COUNTED_SCHEMA = "date date, page_title string, line_count bigint, daily_views bigint"


class SilverFromFiles:
    """Merges each new bronze gzip file exactly once into a silver table that the gold jobs can read."""

    def __init__(
        self,
        spark: SparkSession,
        destination: Destination,
        rules: ArticleRules = ENGLISH_ARTICLES,
    ) -> None:
        self.destination, self.rules = destination, rules
        self.silver = silver_table(spark, destination.path("silver"))

    def start(self, bronze_folder: str) -> StreamingQuery:
        """Start the query, streaming file paths rather than lines so that a corrupt file can be skipped entirely.

        The stream never emits zero-byte files, so they are reported at startup.
        """
        report_zero_byte_dumps(self.silver.spark, bronze_folder)
        return self.destination.start_batches(
            watch_dumps(self.silver.spark, bronze_folder), self.apply_batch
        )

    def run(self, bronze_folder: str) -> None:
        """Start the query and await termination, using one task per core to list new files."""
        spark = self.silver.spark
        with temporary_setting(
            spark, LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism
        ):
            await_queries([self.start(bronze_folder)])

    def apply_batch(self, files_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge the files listed in a micro-batch into the silver table."""
        self.silver.merge_once(
            batch_id,
            to_silver(
                filter_valid_folder_date(scan_new_dumps(files_df).lines), self.rules
            ),
            add_up,
        )

    def result(self) -> DataFrame:
        """Return the current daily totals."""
        return filter_valid_dates(self.silver.read()).select(
            "date", "page_title", "daily_views"
        )


class DeduplicatedSilver:
    """Maintains daily totals that count each line once, no matter how often or how late it is redelivered.

    Each batch logs its new lines. The file path is part of the deduplication key, so a batch is
    checked only against logged lines from the same files, and only the candidate duplicates among them are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: Destination,
        rules: ArticleRules = ENGLISH_ARTICLES,
    ) -> None:
        self.destination, self.rules = destination, rules
        self.totals = PartitionedTable(
            spark, destination.path("silver"), COUNTED_SCHEMA
        )
        self.lines = BatchLogTable(
            spark, destination.path("lines"), f"line_id bigint, {LINES_SCHEMA}"
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of bronze rows."""
        return self.destination.start_batches(stream_df, self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch of bronze rows and idempotently merge it into the totals."""
        file_counts_df = materialize(count_rows_per_file(batch_df))
        shards = DateShards.of(with_folder_date(file_counts_df), F.col("row_count"))
        dates = shards.calendar.dates
        seen_df = self.lines.read(dates).filter(F.col("batch") < batch_id)
        if file_counts_df.count() <= MAX_BROADCAST_FILES:
            seen_df = seen_df.join(
                F.broadcast(file_counts_df), "file_path", "left_semi"
            )
        incoming_df = batch_df.filter(self.rules.keeps_row()).select(
            *LINE_IDENTITY, F.lit(batch_id).alias("batch")
        )
        lines_df = filter_valid_folder_date(incoming_df).unionByName(
            self._likely_repeated(seen_df, incoming_df)
        )
        sharded_df = shards.deal(
            lines_df, "file_path", F.shiftright("line_id", NEIGHBOUR_BITS)
        )
        first_seen_df = sharded_df.groupBy(SHARD, "date", *LINE_IDENTITY).agg(
            F.min("batch").alias("batch")
        )
        self.lines.record(batch_id, first_seen_df.filter(F.col("batch") == batch_id))

        new_lines_df = self.lines.read(dates).filter(F.col("batch") == batch_id)
        views = parse_count(F.col("count_views")).alias("daily_views")
        increments_df = new_lines_df.select(
            "date", "page_title", F.lit(1).alias("line_count"), views
        )
        self.totals.merge_once(
            batch_id, increments_df, self._add_up, [(date,) for date in dates]
        )

    def result(self) -> DataFrame:
        """Return the current daily totals with their source line counts."""
        return self.totals.read()

    @staticmethod
    def _likely_repeated(seen_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return all previously seen lines that were redelivered, plus any Bloom filter false positives."""
        if seen_df.isEmpty():
            return seen_df.limit(0)
        known_file_lines_df = BloomFilter(
            seen_df.select("file_path").distinct()
        ).passed(incoming_df)
        return BloomFilter(known_file_lines_df.select("file_path", "line_id")).passed(
            seen_df
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return (
            DateShards.of(df)
            .group(df, "page_title")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.try_sum("daily_views").alias("daily_views"),
            )
        )


def stream_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``dump_files`` to bronze in waves, restarting the stream for each, and return the silver totals."""
    root = create_scratch_folder(spark, "stream")
    dumps_df = read_table(spark, data_dir, "dump_files").filter(
        extract_dump_date_digits(F.col("url")).isNotNull()
    )
    bronze_path = Location(spark, f"{root}/{BRONZE_FOLDER}")
    bronze_path.make_folder()
    job = SilverFromFiles(spark, Destination(root))
    for wave in range(FILE_WAVES):
        write_dumps_to_bronze(
            dumps_df.filter(F.pmod(F.hash("url"), F.lit(FILE_WAVES)) == wave), root
        )
        job.run(str(bronze_path))
    return job.result()


def stream_silver_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``hourly_views`` and return the silver totals, counting redelivered and duplicate lines once."""
    job = DeduplicatedSilver(spark, Destination(create_scratch_folder(spark, "stream")))
    run_replays(
        [job.start],
        replay_in_landing_order(
            read_table(spark, data_dir, "hourly_views"), *LINE_IDENTITY
        ),
    )
    return job.result()
