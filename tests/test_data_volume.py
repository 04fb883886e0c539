"""Tests for shuffle volume, sorting and peak memory usage. All test data is synthetic."""

import gzip
import tracemalloc
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagetide.operators.neighbours import TILE_ROWS, _top_k_matches
from pagetide.operators.shards import DateShards
from pagetide.operators.sieve import BloomFilter
from pagetide.plans.archive import DailyArchive
from pagetide.plans.silver_upkeep import merge_late_lines, silver_late_rows_upsert
from pagetide.quality.rows import quarantine
from pagetide.sources.silver import import_daily_totals
from pagetide.sources.tables import read_table
from pagetide.streaming.attention import Bursts, MostRead, SpikeAlerts
from pagetide.streaming.running import Destination, Replay
from pagetide.streaming.totals import DeduplicatedSilver, SilverFromFiles
from tests.support import (
    assert_rows_equal,
    at,
    dump_path,
    create_dataframe,
    march,
    silver_rows,
    write_tables,
)

TITLES = [f"Title_{number:04d}" for number in range(2000)]


@contextmanager
def measured(spark):
    """Yield a list that is populated on exit with metrics for each stage run inside the block."""
    spark_context = spark._jsc.sc()

    def get_stage_iterator():
        spark_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            spark_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )

    stages_before, metrics = get_stage_iterator(), []
    last_stage_id = stages_before.next().stageId() if stages_before.hasNext() else -1
    yield metrics
    stages_after = get_stage_iterator()
    while (
        stages_after.hasNext()
        and (stage := stages_after.next()).stageId() > last_stage_id
    ):
        metrics.append(
            SimpleNamespace(
                shuffled=stage.shuffleWriteRecords(),
                written=stage.outputRecords(),
                memory=stage.peakExecutionMemory(),
                tasks=stage.numCompleteTasks(),
            )
        )


def shuffled_rows_per_title(stages):
    return sum(stage.shuffled for stage in stages) / len(TITLES)


@pytest.fixture
def tables(tmp_path_factory):
    """Write an hourly row and a daily total per title, plus a late row for the only previously popular title."""
    hourly_rows = [
        (line_id, dump_path(2, 3), "en", title, "7", "0", at(2, 4))
        for line_id, title in enumerate(TITLES)
    ]
    late_row = (len(TITLES), dump_path(2, 3), "en", TITLES[0], "1500", "0", at(9))
    totals = silver_rows(
        {title: {2: 7} for title in TITLES} | {TITLES[0]: {1: 500, 2: 7}}
    )
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        hourly_views=[*hourly_rows, late_row],
        daily_totals=totals,
    )


@pytest.fixture
def bronze(spark, tables):
    return read_table(spark, tables, "hourly_views")


def test_shards_split_skewed_date_and_colocate_keys(spark, monkeypatch):
    monkeypatch.setattr("pagetide.operators.shards.MAX_TASK_ROWS", 500)
    keys = [
        *((march(2), title) for title in TITLES),
        (march(1), "A"),
        (march(3), None),
        (None, "A"),
    ]
    df = create_dataframe(spark, keys * 2, "date date, page_title string")
    counts_df = DateShards.of(df).group(df, "page_title").count()
    assert_rows_equal(
        counts_df.select("date", "page_title", "count"), [(*key, 2) for key in keys]
    )
    assert (
        max(
            size
            for _, size in counts_df.groupBy(F.spark_partition_id())
            .sum("count")
            .collect()
        )
        < 600
    )


def test_archive_shuffles_rows_once_to_write_and_once_to_verify(
    spark, bronze, tmp_path, monkeypatch
):
    monkeypatch.setattr("pagetide.operators.shards.MAX_TASK_ROWS", 500)
    archive = DailyArchive(spark, str(tmp_path))
    with measured(spark) as stages:
        archive.take_in(bronze)
    assert 2 <= shuffled_rows_per_title(stages) < 2.1
    assert archive.read().count() == len(TITLES)


def test_file_stream_does_not_launch_one_task_per_file(spark, tmp_path, setting):
    setting("spark.sql.sources.parallelPartitionDiscovery.threshold", 32)
    partition_dir = tmp_path / "bronze/year=2026/month=03/day=02"
    titles = TITLES[:300]
    partition_dir.mkdir(parents=True)
    for title in titles:
        (partition_dir / f"{title}.gz").write_bytes(
            gzip.compress(f"en {title} 5 0".encode())
        )
    job = SilverFromFiles(spark, Destination(str(tmp_path)))
    with measured(spark) as stages:
        job.run(f"{tmp_path}/bronze")
    assert max(stage.tasks for stage in stages) < len(titles) / 4
    assert_rows_equal(job.result(), [(march(2), title, 5) for title in titles])


@pytest.mark.parametrize("max_words", [1, 1000])
def test_bloom_filter_loses_no_rows_even_when_saturated(spark, monkeypatch, max_words):
    monkeypatch.setattr("pagetide.operators.sieve.MAX_WORDS", max_words)
    titles = [(title,) for title in (None, *TITLES)]
    bloom_filter = BloomFilter(create_dataframe(spark, titles[:100], "title string"))
    df = create_dataframe(spark, titles, "title string")
    candidate_rows = bloom_filter.passed(df).collect()
    rejected_rows = bloom_filter.held_back(df).collect()
    assert set(titles[:100]) <= set(candidate_rows)
    assert_rows_equal(candidate_rows + rejected_rows, titles)


def test_late_row_does_not_shuffle_stored_rows_from_same_file(spark, bronze, tmp_path):
    job = DeduplicatedSilver(spark, Destination(str(tmp_path)))
    job.apply_batch(bronze.filter(F.col("line_id") < len(TITLES)), 0)
    with measured(spark) as stages:
        job.apply_batch(bronze.filter(F.col("page_title") == TITLES[0]), 1)
    assert shuffled_rows_per_title(stages) < 1.1
    assert_rows_equal(
        job.result(),
        [
            (march(2), TITLES[0], 2, 1507),
            *((march(2), title, 1, 7) for title in TITLES[1:]),
        ],
    )


def test_top_k_search_on_full_tile_uses_bounded_memory():
    series = np.random.default_rng(0).random((TILE_ROWS, 8))
    cells = [
        [{"position": position, "value": value} for position, value in enumerate(row)]
        for row in series.tolist()
    ]
    tile = pa.table(
        {
            "key": list(map(str, range(TILE_ROWS))),
            "cells": cells,
            "region": [0] * TILE_ROWS,
        }
    )
    tracemalloc.start()
    try:
        matches = _top_k_matches(tile.slice(0, 600).to_batches(), tile, 8, 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20e6
    z_scores = (series - series.mean(axis=1, keepdims=True)) / series.std(
        axis=1, keepdims=True
    )
    assert matches["neighbour"].to_pylist() == [
        str(np.argsort(z_scores @ row)[-2]) for row in z_scores[:600]
    ]


def test_most_read_does_not_shuffle_rows_per_sliding_window(spark, bronze, tmp_path):
    job = MostRead(spark, Destination(str(tmp_path)), limit=1)
    with measured(spark) as stages:
        job.apply_batch(bronze, 0)
    assert max(stage.shuffled for stage in stages) <= bronze.count()
    assert_rows_equal(
        job.result(), [(at(2, hour), 1, TITLES[0], 1507) for hour in (-18, -12, -6, 0)]
    )


def test_late_merge_shuffles_stored_partition_once_and_skips_on_time_rows(
    spark, tables, bronze, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    silver = import_daily_totals(spark, tables, str(tmp_path))
    with measured(spark) as stages:
        assert_rows_equal(
            merge_late_lines(bronze, silver), [(2026, 3, 2, TITLES[0], "updated")]
        )
    assert shuffled_rows_per_title(stages) < 1.1


def test_quarantine_writes_rows_without_sorting(spark, bronze, tmp_path):
    input_df = bronze.withColumn(
        "page_title", F.when(F.col("line_id") % 2 == 0, F.col("page_title"))
    )
    with measured(spark) as stages:
        assert quarantine(input_df, f"{tmp_path}/rows").count() == len(TITLES) / 2
    assert (
        sum(stage.written for stage in stages if stage.memory == 0) == input_df.count()
    )


def test_upsert_result_shuffles_few_unchanged_rows(spark, tables, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    upserted_df = silver_late_rows_upsert(spark, tables)
    unchanged_rows = [
        (2026, 3, 1, TITLES[0], 500, "kept"),
        *((2026, 3, 2, title, 7, "kept") for title in TITLES[1:]),
    ]
    with measured(spark) as stages:
        assert_rows_equal(
            upserted_df, [(2026, 3, 2, TITLES[0], 1507, "updated"), *unchanged_rows]
        )
    assert shuffled_rows_per_title(stages) < 0.1


def test_bursts_shuffle_hourly_rows_once_to_store_and_once_to_detect(
    spark, bronze, tmp_path
):
    job = Bursts(spark, Destination(str(tmp_path)))
    with measured(spark) as stages:
        job.apply_batch(bronze, 0)
    assert shuffled_rows_per_title(stages) < 2.1
    assert_rows_equal(job.result(), [(TITLES[0], at(2, 3), at(2, 3), 1, 1507, 1507)])


def test_replay_writes_batches_without_sorting(spark, bronze):
    with measured(spark) as stages:
        Replay(bronze, F.col("line_id") % 3)
    assert sum(stage.written for stage in stages if stage.memory == 0) == bronze.count()


def test_spike_alerts_do_not_reshuffle_totals_of_unmonitored_titles(
    spark, tables, bronze, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    job = SpikeAlerts(
        spark,
        Destination(str(tmp_path)),
        lambda: read_table(spark, tables, "daily_totals"),
    )
    with measured(spark) as stages:
        job.apply_batch(bronze, 0)
    assert shuffled_rows_per_title(stages) < 1.1
    assert_rows_equal(job.result(), [(march(2), TITLES[0], 500, 3, 1507, 1507)])
