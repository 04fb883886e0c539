"""Utilities for starting streaming jobs and replaying stored tables through them.

The jobs do not use watermarks, because rows must be counted however late they arrive. A state store could
therefore never evict anything, so state is kept in partitioned tables, where each batch touches only its
own dates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.sources.partitioned import WORKING_COMPRESSION
from pagetide.sources.storage import Location, write_partitioned, create_scratch_folder

WAVES = 3
MIN_FILE_ROWS = 20_000


@dataclass(frozen=True)
class Destination:
    """A streaming job's base directory for tables and checkpoints, and its trigger interval.

    Without an ``interval`` such as ``"5 minutes"``, the job processes all available input and then stops.
    """

    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of the named table or checkpoint."""
        return f"{self.folder}/{name}"

    def start(
        self, writer: DataStreamWriter, checkpoint_name: str = "checkpoint"
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.path(checkpoint_name))
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self, stream_df: DataFrame, apply_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Call ``apply_batch`` with each micro-batch and its ID. Interrupted batches are redelivered."""
        return self.start(stream_df.writeStream.foreachBatch(apply_batch))


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


class Replay:
    """Replay a stored table as a file stream, split into ``waves`` equal-width buckets by numeric ``arrival``."""

    def __init__(self, rows: DataFrame, arrival: Column, waves: int = WAVES) -> None:
        spark = rows.sparkSession
        replay_dir = Location(spark, create_scratch_folder(spark, "replay"))
        self._held = replay_dir / "held"
        self._inbox = replay_dir / "inbox"
        self.waves = waves
        arrival_order = arrival.cast("double")
        min_arrival, max_arrival, row_count = rows.agg(
            F.min(arrival_order), F.max(arrival_order), F.count("*")
        ).first()
        wave = F.least(
            F.width_bucket(
                arrival_order, F.lit(min_arrival), F.lit(max_arrival), F.lit(waves)
            ),
            F.lit(waves),
        )
        # Target about one file per core in each wave, so every batch is read in parallel.
        rows_per_file = max(
            row_count // (waves * spark.sparkContext.defaultParallelism), MIN_FILE_ROWS
        )
        options = {
            "maxRecordsPerFile": rows_per_file,
            "compression": WORKING_COMPRESSION,
        }
        write_partitioned(
            rows.withColumn("wave", wave),
            str(self._held),
            "wave",
            range(1, waves + 1),
            **options,
        )
        self._inbox.make_folder()
        self.stream = spark.readStream.schema(rows.schema).parquet(
            str(self._inbox), recursiveFileLookup=True
        )

    def release(self, wave: int) -> None:
        """Move the staged files for ``wave`` (1-based) into the stream's source directory."""
        staged_dir = self._held / f"wave={wave}"
        if staged_dir.exists():
            staged_dir.move_to(self._inbox / str(wave))


def run_replays(
    jobs: Sequence[Callable[..., StreamingQuery]], *replays: Replay
) -> None:
    """Run jobs on the replayed streams, stopping them after every wave and restarting them for the next."""
    streams = [replay.stream for replay in replays]
    for wave in range(1, max(replay.waves for replay in replays) + 1):
        for replay in replays:
            replay.release(wave)
        await_queries([start_job(*streams) for start_job in jobs])


def replay_in_landing_order(rows: DataFrame, *columns: str) -> Replay:
    """Create a replay of the given bronze columns in ``landed_at`` order."""
    return Replay(rows.select(*columns, "landed_at"), F.unix_seconds("landed_at"))
