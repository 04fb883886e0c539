"""Test streaming jobs with late data, batch retries and failures. Their full results are validated against SQL."""

import math
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.tables import read_table
from pagetide.streaming.attention import Bursts, MostRead, SpikeAlerts
from pagetide.streaming.dashboard import CurrentFeed, LatestScores
from pagetide.streaming.ledger import COMPACTED_BATCH_ID, BatchLogTable
from pagetide.streaming.monitoring import IngestDelays, SiteTraffic
from pagetide.streaming.running import Destination, Replay, run_replays
from pagetide.streaming.totals import DeduplicatedSilver
from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    run_sql_definition,
    dump_path,
    create_dataframe,
    march,
    silver_rows,
)


@pytest.fixture
def destination(tmp_path):
    return Destination(str(tmp_path))


def lines(spark, *entries):
    """Create a bronze DataFrame for a single title from (day, hour, views) tuples."""
    rows = [
        (day * 24 + hour, dump_path(day, hour), "en", "A", str(views), None, at(9))
        for day, hour, views in entries
    ]
    return create_dataframe(spark, rows, "hourly_views")


def test_late_row_merges_two_bursts(spark, destination):
    job = Bursts(spark, destination)
    job.apply_batch(lines(spark, (1, 18, 500), (2, 0, 499), (2, 6, 900)), 0)
    assert job.result().count() == 2
    for _ in range(2):
        job.apply_batch(lines(spark, (2, 0, 1)), 1)
        assert_rows_equal(job.result(), [("A", at(1, 18), at(2, 6), 3, 1900, 900)])


def test_extended_burst_changes_partition_without_rewriting_closed_bursts(
    spark, destination
):
    job = Bursts(spark, destination)
    job.apply_batch(lines(spark, (1, 3, 500), (4, 22, 600)), 0)
    mtimes_before = get_data_file_mtimes(f"{job.bursts.path}/last_date=2026-03-01")
    job.apply_batch(lines(spark, (4, 22, 400), (5, 4, 700)), 1)
    assert_rows_equal(
        job.result(),
        [
            ("A", at(1, 3), at(1, 3), 1, 500, 500),
            ("A", at(4, 22), at(5, 4), 2, 1700, 1000),
        ],
    )
    assert (
        mtimes_before
        and get_data_file_mtimes(f"{job.bursts.path}/last_date=2026-03-01")
        == mtimes_before
    )


def test_late_row_rewrites_only_affected_burst_partitions(spark, destination):
    job = Bursts(spark, destination)
    job.apply_batch(
        lines(spark, *((2, hour, 500) for hour in (12, 18)), (3, 0, 500), (7, 0, 500)),
        0,
    )
    mtimes_before = get_data_file_mtimes(f"{job.bursts.path}/last_date=2026-03-07")
    job.apply_batch(lines(spark, (2, 6, 600)), 1)
    assert_rows_equal(
        job.result(),
        [("A", at(2, 6), at(3), 4, 2100, 600), ("A", at(7), at(7), 1, 500, 500)],
    )
    assert (
        mtimes_before
        and get_data_file_mtimes(f"{job.bursts.path}/last_date=2026-03-07")
        == mtimes_before
    )


@pytest.mark.parametrize("kind, expected", [(MostRead, 12), (Bursts, 3)])
def test_handles_min_and_max_dates(spark, destination, kind, expected):
    file_names = [
        f"pageviews-{date_str}-000000.gz"
        for date_str in ("00010101", "20260301", "99991231")
    ]
    job = kind(spark, destination)
    job.apply_batch(
        create_dataframe(
            spark,
            [(1, name, "en", "A", "500", None, at(9)) for name in file_names],
            "hourly_views",
        ),
        0,
    )
    assert job.result().count() == expected


def test_batch_log_compacts_batches_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def record_batch(batch_id):
        batch_log.record(
            batch_id,
            create_dataframe(spark, [(batch_id, march(1))], "amount int, date date"),
        )

    def fail_on_recent_replace(table, df, *partition):
        if table.path.endswith("recent"):
            raise InterruptedError
        original_replace(table, df, *partition)

    monkeypatch.setattr("pagetide.streaming.ledger.FOLD_AFTER_BATCHES", 2)
    batch_log = BatchLogTable(spark, f"{tmp_path}/amounts", "amount int")
    original_replace = PartitionedTable.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", fail_on_recent_replace)
        for batch_id in (0, 1, 2):
            record_batch(batch_id)
    for batch_id in (2, 2, 3, 4):
        record_batch(batch_id)
        assert_rows_equal(
            batch_log.read([march(1)]).select("amount"),
            [(amount,) for amount in range(batch_id + 1)],
        )
    assert len(get_data_file_mtimes(tmp_path)) == 2


def test_retried_batch_after_batch_id_gap_is_not_compacted(spark, tmp_path):
    batch_log = BatchLogTable(spark, f"{tmp_path}/amounts", "amount int")
    for batch_id in (0, 99, 99):
        batch_log.record(
            batch_id,
            create_dataframe(spark, [(batch_id, march(1))], "amount int, date date"),
        )
    assert_rows_equal(
        batch_log.read().select("amount", "batch"), [(0, COMPACTED_BATCH_ID), (99, 99)]
    )


def test_alert_includes_hours_received_before_previous_day_total(spark, destination):
    daily_views = {}
    job = SpikeAlerts(
        spark,
        destination,
        lambda: create_dataframe(spark, silver_rows(daily_views), "daily_totals"),
    )
    job.apply_batch(lines(spark, (2, 0, 1500)), 0)
    daily_views["A"] = {1: 500}
    job.apply_batch(lines(spark, (2, 7, 1)), 1)
    assert_rows_equal(job.result(), [(march(2), "A", 500, 0, 1500, 1501)])


def test_late_row_moves_alert_to_earlier_hour(spark, destination):
    job = SpikeAlerts(
        spark,
        destination,
        lambda: create_dataframe(spark, silver_rows({"A": {1: 500}}), "daily_totals"),
    )
    job.apply_batch(lines(spark, (2, 3, 1499), (2, 9, 1), (3, 0, 9999)), 0)
    assert_rows_equal(job.result(), [(march(2), "A", 500, 9, 1500, 1500)])
    job.apply_batch(lines(spark, (2, 1, 1)), 1)
    assert_rows_equal(job.result(), [(march(2), "A", 500, 3, 1500, 1501)])


def test_batch_rewrites_only_affected_most_read_lists(spark, destination):
    job = MostRead(spark, destination)
    job.apply_batch(lines(spark, (1, 7, 5)), 0)
    assert_rows_equal(
        job.result(), [(at(1, hour), 1, "A", 5) for hour in (-12, -6, 0, 6)]
    )
    mtimes_before = get_data_file_mtimes(job.lists.path)
    job.apply_batch(lines(spark, (5, 0, 1)), 1)
    assert mtimes_before.items() < get_data_file_mtimes(job.lists.path).items()


def test_late_daily_total_updates_previous_day(spark, destination):
    job = LatestScores(spark, destination)
    for batch_id, views_by_day in [
        (0, {1: 10, 5: 50}),
        (1, {3: 30}),
        (1, {3: 30}),
        (2, {2: 20}),
    ]:
        job.apply_batch(
            create_dataframe(spark, silver_rows({"A": views_by_day}), "daily_totals"),
            batch_id,
        )
    assert_rows_equal(
        job.result(), [("A", march(5), 50, march(3), 30, 20, 20 * math.log(51), 4)]
    )


def test_corrected_day_is_upserted_without_rewriting_compacted_table(
    spark, destination
):
    def apply_daily_views(batch_id, daily_views):
        job.apply_batch(
            create_dataframe(spark, silver_rows(daily_views), "daily_totals"), batch_id
        )

    job = LatestScores(spark, destination, buckets=1)
    apply_daily_views(0, {"A": {1: 10, 2: 50}, "B": {1: 3}})
    job.fold()
    mtimes_before = get_data_file_mtimes(job.scores.folded.path)
    apply_daily_views(1, {"A": {2: 30}})
    assert (
        mtimes_before and get_data_file_mtimes(job.scores.folded.path) == mtimes_before
    )
    expected = [
        ("A", march(2), 30, march(1), 10, 20, 20 * math.log(31), 3),
        ("B", march(1), 3, *[None] * 4, 1),
    ]
    assert_rows_equal(job.result(), expected)
    assert_rows_equal(job.fold(), expected)
    apply_daily_views(1, {"A": {2: 30}})
    assert_rows_equal(job.result(), expected)


def test_out_of_order_correction_supersedes_original_row(spark, destination):
    job = CurrentFeed(spark, destination)
    for batch_id, row_id, views in [(0, 9, "n/a"), (1, 2, "70"), (1, 2, "70")]:
        job.apply_batch(
            create_dataframe(
                spark, [(row_id, "A", "2026-03-01", views, None)], "dashboard_feed"
            ),
            batch_id,
        )
    assert_rows_equal(job.result(), [(march(1), 1, 0.0, 1, "A", 0.0)])


def test_merge_is_idempotent_after_failure_and_full_redelivery(
    spark, awkward, destination
):
    bronze_df = read_table(spark, awkward, "hourly_views")
    job = DeduplicatedSilver(spark, destination)
    replay = Replay(bronze_df, F.hash("line_id", "landed_at"), waves=2)

    def fail_before_checkpoint(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise RuntimeError("made-up failure")

    replay.release(1)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        destination.start_batches(
            replay.stream, fail_before_checkpoint
        ).awaitTermination()
    run_replays([job.start], replay)
    job.apply_batch(bronze_df, 99)
    assert_rows_equal(
        job.result(), run_sql_definition(awkward, "stream_silver_deduplicated")
    )


@pytest.mark.parametrize("file_limit", [0, 10])
def test_deduplicates_redelivered_lines_with_and_without_broadcast(
    spark, destination, monkeypatch, file_limit
):
    monkeypatch.setattr("pagetide.streaming.totals.MAX_BROADCAST_FILES", file_limit)
    job = DeduplicatedSilver(spark, destination)
    job.apply_batch(lines(spark, (1, 0, 5), (1, 0, 5), (1, 1, 7)), 0)
    job.apply_batch(lines(spark, (1, 0, 5), (1, 2, 9)), 1)
    assert_rows_equal(job.result(), [(march(1), "A", 3, 21)])


def test_late_rows_are_routed_to_side_output_when_replayed_in_reverse(
    spark, awkward, destination
):
    job = SiteTraffic(spark, destination)
    replay = Replay(
        read_table(spark, awkward, "hourly_views"),
        -F.unix_seconds("landed_at"),
        waves=2,
    )
    run_replays([job.start_figures, job.start_late_rows], replay)
    assert_rows_equal(
        job.result(), run_sql_definition(awkward, "stream_hourly_site_traffic")
    )
    late_counts_df = (
        spark.read.parquet(job.late_rows_path)
        .groupBy("hour_start", "domain_code")
        .count()
    )
    assert_rows_equal(
        late_counts_df,
        job.result()
        .filter("late_rows > 0")
        .select("hour_start", "domain_code", "late_rows"),
    )


def test_ingest_delays_handles_attempts_arriving_before_files(
    spark, awkward, destination
):
    files_replay = Replay(
        read_table(spark, awkward, "dump_files"), F.hash("url"), waves=2
    )
    attempts_replay = Replay(
        read_table(spark, awkward, "upload_log"), F.hash("attempt_id"), waves=1
    )
    job = IngestDelays(spark, destination)
    run_replays([job.start], files_replay, attempts_replay)
    assert_rows_equal(job.result(), run_sql_definition(awkward, "stream_ingest_delay"))
    assert not os.path.exists(destination.path("checkpoint/state"))
