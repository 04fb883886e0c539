"""Tests for partitioned tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pagetide.plans.silver import silver_month_from_files, silver_month_from_rows
from pagetide.plans.silver_upkeep import add_up
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import SILVER_SCHEMA, silver_table
from pagetide.sources.storage import materialize, publish, create_scratch_folder
from tests.support import assert_rows_equal, get_data_file_mtimes, create_dataframe

EXISTING_ROWS = [
    (2026, 2, 1, "A", 1),
    (2026, 3, 1, "A", 2),
    (2026, 3, 1, "B", None),
    (2026, 3, 2, "A", 3),
]
UPSERT_ROWS = [(2026, 3, 1, "A", 10), (2026, 3, 2, "C", 20)]
MERGED_ROWS = [
    EXISTING_ROWS[0],
    (2026, 3, 1, "A", 12),
    *EXISTING_ROWS[2:],
    UPSERT_ROWS[1],
]


@pytest.fixture
def table(spark, tmp_path):
    silver = silver_table(spark, str(tmp_path))
    silver.replace(create_dataframe(spark, EXISTING_ROWS, SILVER_SCHEMA))
    return silver


def test_partition_dirs_are_zero_padded_and_contain_one_file(table, tmp_path):
    partition_dirs = sorted(
        path.rpartition("/")[0] for path in get_data_file_mtimes(tmp_path)
    )
    assert partition_dirs == [
        "year=2026/month=02/day=01",
        "year=2026/month=03/day=01",
        "year=2026/month=03/day=02",
    ]
    assert_rows_equal(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize(
    "files_per_day, expected", [(None, range(2, 100)), (1, [1]), (4, [2, 3, 4])]
)
def test_large_partition_is_split_within_file_limit(
    spark, setting, tmp_path, files_per_day, expected
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    ids_df = spark.range(50_000)
    day_df = ids_df.selectExpr(
        "2026 year", "3 month", "1 day", "md5(string(id)) page_title", "id daily_views"
    )
    silver = silver_table(spark, str(tmp_path), files_per_day)
    for partition in [(), (2026, 3, 1)]:
        silver.replace(day_df, *partition)
        assert len(get_data_file_mtimes(tmp_path)) in expected
        assert silver.read().count() == 50_000


@pytest.mark.parametrize("job", [silver_month_from_files, silver_month_from_rows])
def test_monthly_jobs_write_one_file_per_day_regardless_of_size(
    spark, setting, sample, job
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    partition_dirs = [
        path.rpartition("/")[0] for path in job(spark, sample).inputFiles()
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = silver_table(spark, str(tmp_path / "new")).read()
    assert (
        df.dtypes == create_dataframe(spark, [], SILVER_SCHEMA).dtypes and df.isEmpty()
    )


def test_replacing_month_drops_only_its_stale_partitions(spark, table):
    table.replace(create_dataframe(spark, [UPSERT_ROWS[1]], SILVER_SCHEMA), 2026, 3)
    assert_rows_equal(table.read(), [EXISTING_ROWS[0], UPSERT_ROWS[1]])


def test_replacing_with_empty_dataframe_clears_partition(spark, table):
    table.replace(create_dataframe(spark, [], SILVER_SCHEMA), 2026, 3, 1)
    assert_rows_equal(table.read(), [EXISTING_ROWS[0], EXISTING_ROWS[3]])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    february_mtimes = get_data_file_mtimes(tmp_path / "year=2026/month=02")
    for _ in range(2):
        assert table.merge_once(
            "first", create_dataframe(spark, UPSERT_ROWS, SILVER_SCHEMA), add_up
        ) == [(2026, 3, 1), (2026, 3, 2)]
        assert_rows_equal(table.read(), MERGED_ROWS)
    assert get_data_file_mtimes(tmp_path / "year=2026/month=02") == february_mtimes


@pytest.mark.parametrize("next_batch", ["first", "second"])
def test_merge_recovers_from_interruption_between_partitions(
    spark, table, monkeypatch, next_batch
):
    def fail_mid_publish(self, df, emptied_partitions):
        self.replace_partitions(df.filter(F.col("day") == 1))
        self.replace(df.limit(0), 2026, 3, 2)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", fail_mid_publish)
        table.merge_once(
            "first", create_dataframe(spark, UPSERT_ROWS, SILVER_SCHEMA), add_up
        )
    table.merge_once(
        next_batch,
        create_dataframe(
            spark, UPSERT_ROWS if next_batch == "first" else [], SILVER_SCHEMA
        ),
        add_up,
    )
    assert_rows_equal(table.read(), MERGED_ROWS)


def test_reads_requested_partitions_and_ignores_missing_ones(table):
    assert_rows_equal(
        table.read_partitions([(2026, 2), (2026, 3, 2), (2026, 3, 9)]),
        [EXISTING_ROWS[0], EXISTING_ROWS[3]],
    )
    assert table.read_partitions([]).isEmpty()


def test_merge_can_empty_a_partition(spark, table):
    def move_to_second_day(df):
        return add_up(df.withColumn("day", F.lit(2)))

    for _ in range(2):
        table.merge_once(
            "move",
            create_dataframe(spark, [], SILVER_SCHEMA),
            move_to_second_day,
            [(2026, 3, 1), (2026, 3, 2)],
        )
        assert_rows_equal(
            table.read(),
            [EXISTING_ROWS[0], (2026, 3, 2, "A", 5), (2026, 3, 2, "B", None)],
        )


def test_publish_overwrites_only_previously_published_output(spark, table, tmp_path):
    with pytest.raises(FileExistsError):
        publish(spark.range(1), table.path)
    assert_rows_equal(table.read(), EXISTING_ROWS)
    publish(spark.range(5), str(tmp_path / "output"))
    assert publish(spark.range(2), str(tmp_path / "output")).count() == 2


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        configured_dir or spark.sparkContext.getCheckpointDir()
    ).removeprefix("file:")
    assert files and all(checkpoint_dir in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )
