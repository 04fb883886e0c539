"""Tests for the bronze archive and silver history, using hand-computed expected results."""

import datetime

import pytest

from pagetide.plans.archive import DailyArchive
from pagetide.plans.history import SilverHistory
from pagetide.sources.partitioned import PartitionedTable
from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    dump_path,
    create_dataframe,
    march,
)

ONE_MICROSECOND = datetime.timedelta(microseconds=1)


def line(line_id, day, hour, views, landed_at, title="A"):
    return line_id, dump_path(day, hour), "en", title, views, None, landed_at


def test_archive_deduplicates_and_retains_rows_removed_from_bronze(spark, tmp_path):
    duplicate_rows = [line(1, 1, 23, "5", at(day)) for day in (2, 3)]
    valid_rows = [
        *duplicate_rows,
        line(2, 1, 23, "5", at(2)),
        line(3, 1, 0, "-1", at(2)),
    ]
    # The malformed rows are synthetic test data.
    malformed_rows = [
        line(4, 1, 0, " x", at(2)),
        line(5, 1, 0, "1", at(2), None),
        line(6, 1, 24, "1", at(2)),
    ]
    archive = DailyArchive(spark, str(tmp_path))
    for batch in (
        valid_rows + malformed_rows * 2,
        valid_rows + malformed_rows,
        [line(7, 2, 3, "0", at(3))],
    ):
        archive.take_in(create_dataframe(spark, batch, "hourly_views"))
    assert_rows_equal(
        archive.read(),
        [
            (march(1), "en", "A", [0, 23], [-1, 10], 9, 3),
            (march(2), "en", "A", [3], [0], 0, 1),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(archive.set_aside_path), [row[:-1] for row in malformed_rows]
    )


def test_archive_raises_when_write_drops_rows(spark, tmp_path, monkeypatch):
    original_replace = PartitionedTable.replace_partitions
    monkeypatch.setattr(
        PartitionedTable,
        "replace_partitions",
        lambda table, df: original_replace(table, df.limit(1)),
    )
    df = create_dataframe(
        spark,
        [line(1, 1, 0, "5", at(2)), line(2, 1, 0, "0", at(2), "B")],
        "hourly_views",
    )
    with pytest.raises(ValueError, match="2026-03-01"):
        DailyArchive(spark, str(tmp_path)).take_in(df)


def test_versions_are_valid_from_nightly_run_until_superseded(spark, tmp_path):
    rows = [
        line(1, 1, 0, "x", at(1, 1)),
        line(2, 1, 0, "10", at(2, 6) + ONE_MICROSECOND),
        line(2, 1, 0, "10", at(8)),
        line(3, 1, 0, "0", at(5, 6)),
        line(4, 2, 0, "7", at(3, 6)),
    ]
    history = SilverHistory(spark, str(tmp_path))
    history.take_in(create_dataframe(spark, rows, "hourly_views"), at(3, 6))
    assert history.read().count() == 3
    day2_mtimes = get_data_file_mtimes(tmp_path / "date=2026-03-02")
    for _ in range(2):
        history.take_in(create_dataframe(spark, rows, "hourly_views"))
    expected = [
        (1, at(2, 6), at(3, 6), None),
        (1, at(3, 6), at(5, 6), 10),
        (1, at(5, 6), None, 10),
    ]
    expected += [(2, at(3, 6), None, 7)]
    assert_rows_equal(
        history.read(), [(march(day), "A", *version) for day, *version in expected]
    )
    assert (
        day2_mtimes
        and get_data_file_mtimes(tmp_path / "date=2026-03-02") == day2_mtimes
    )
    assert_rows_equal(
        history.as_of(at(3, 6) - ONE_MICROSECOND), [(march(1), "A", None)]
    )
    assert_rows_equal(
        history.as_of(at(3, 6)), [(march(1), "A", 10), (march(2), "A", 7)]
    )


def test_row_arriving_after_a_run_merges_into_same_nightly_version(spark, tmp_path):
    rows = [line(1, 1, 0, "1", at(1, 1)), line(2, 1, 5, "2", at(1, 6))]
    history = SilverHistory(spark, str(tmp_path))
    for count in (1, 2):
        history.take_in(create_dataframe(spark, rows[:count], "hourly_views"))
    assert_rows_equal(history.read(), [(march(1), "A", at(2, 6), None, 3)])
