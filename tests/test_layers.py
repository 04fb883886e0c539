"""Tests for the on-disk output, idempotency and failure recovery of the silver and gold jobs."""

import datetime
import itertools
import logging

import pytest
from pyspark.sql import functions as F

from pagetide.plans import chains, gold, gold_upkeep, silver_upkeep
from pagetide.plans.silver import build_month_from_rows, report_undated_rows
from pagetide.sources.silver import SILVER_SCHEMA, silver_table
from pagetide.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    dump_path,
    create_dataframe,
    march,
    silver_rows,
)

DAILY_VIEWS_BY_TITLE = {
    "A": {0: 9000, 1: 1000, 2: 500},
    "B": {1: 10, 2: 900},
    "C": {1: 600, 2: 900, 4: 1800},
    "D": {2: 5},
}


def line(line_id, day, title, views, landed_at=None):
    return (
        line_id,
        dump_path(day),
        "en",
        title,
        str(views),
        "0",
        landed_at or at(day, 1),
    )


@pytest.fixture
def silver(spark, tmp_path):
    return silver_table(spark, str(tmp_path / "silver"))


def test_rerun_overwrites_only_target_month(spark, silver):
    bronze_df = create_dataframe(
        spark,
        [line(1, 0, "A", 1), line(2, 1, "A", 2), line(3, 2, "A", 3)],
        "hourly_views",
    )
    build_month_from_rows(bronze_df, silver, 2026, 2)
    build_month_from_rows(bronze_df, silver, 2026, 3)
    build_month_from_rows(bronze_df.filter("line_id <> 2"), silver, 2026, 3)
    assert_rows_equal(silver.read(), [(2026, 2, 28, "A", 1), (2026, 3, 2, "A", 3)])
    assert (
        report_undated_rows(
            bronze_df.withColumn(
                "file_path", F.regexp_replace("file_path", "day=28", "day=30")
            )
        )
        == 1
    )


def test_rebuild_day_leaves_other_partitions_untouched(spark, silver):
    silver.replace(
        create_dataframe(spark, silver_rows(DAILY_VIEWS_BY_TITLE), "daily_totals")
    )
    other_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(silver.path).items()
        if "day=02" not in path
    }
    bronze_df = create_dataframe(
        spark, [line(1, 2, "E", 7), line(2, 12, "E", 1)], "hourly_views"
    )
    for _ in range(2):
        silver_upkeep.rebuild_day(bronze_df, silver, march(2))
        assert_rows_equal(
            silver.read().filter("day in (2, 12)"), [(2026, 3, 2, "E", 7)]
        )
    assert other_mtimes.items() < get_data_file_mtimes(silver.path).items()


def test_late_arriving_lines_are_merged_exactly_once(spark, silver):
    silver.replace(
        create_dataframe(spark, silver_rows({"A": {1: 100, 2: 200}}), "daily_totals")
    )
    second_day_mtimes = get_data_file_mtimes(f"{silver.path}/year=2026/month=03/day=02")
    rows = [
        line(1, 1, "A", 100),
        line(1, 1, "A", 100, at(5)),
        line(2, 1, "A", 5, at(5)),
        line(3, 2, "A", 9, at(3, 6)),
    ]

    def merge():
        return silver_upkeep.merge_late_lines(
            create_dataframe(spark, rows, "hourly_views"), silver
        )

    assert_rows_equal(merge(), [(2026, 3, 1, "A", "updated")])
    assert_rows_equal(merge(), [])
    rows += [line(2, 1, "A", 5, at(8)), line(4, 1, "B", 7, at(8))]
    assert_rows_equal(merge(), [(2026, 3, 1, "B", "inserted")])
    assert_rows_equal(
        silver.read(),
        [(2026, 3, 1, "A", 105), (2026, 3, 1, "B", 7), (2026, 3, 2, "A", 200)],
    )
    assert (
        get_data_file_mtimes(f"{silver.path}/year=2026/month=03/day=02")
        == second_day_mtimes
    )


@pytest.mark.parametrize(
    "order", list(itertools.permutations(["backfill", "redo", "merge"])), ids="-".join
)
def test_backfill_rebuild_and_late_merge_are_order_independent(spark, silver, order):
    lines = [line(1, 1, "A", 100), line(2, 1, "A", 5, at(5)), line(3, 2, "A", 7, at(6))]
    bronze_df = create_dataframe(spark, lines, "hourly_views")
    jobs = {
        "backfill": lambda: silver_upkeep.backfill(bronze_df, silver),
        "redo": lambda: silver_upkeep.rebuild_day(bronze_df, silver, march(1)),
        "merge": lambda: silver_upkeep.merge_late_lines(bronze_df, silver),
    }
    for name in order:
        jobs[name]()
    assert_rows_equal(silver.read(), [(2026, 3, 1, "A", 105), (2026, 3, 2, "A", 7)])


def test_bigint_overflow_yields_null_total_without_failing(spark, silver):
    bronze_df = create_dataframe(
        spark,
        [line(1, 1, "A", 2**63 - 1), line(2, 1, "A", 1), line(3, 1, "B", 2**63 - 1)],
        "hourly_views",
    )
    build_month_from_rows(bronze_df, silver, 2026, 3)
    assert_rows_equal(
        silver.read(), [(2026, 3, 1, "A", None), (2026, 3, 1, "B", 2**63 - 1)]
    )


def test_resumed_backfill_skips_completed_months_and_rebuilds_partial_month(
    spark, silver
):
    bronze_df = create_dataframe(
        spark,
        [line(1, 0, "A", 1), line(2, 1, "A", 2), line(3, 32, "A", 3)],
        "hourly_views",
    )
    assert silver_upkeep.backfill(bronze_df, silver, max_months=1) == [
        datetime.date(2026, 2, 1)
    ]
    february_mtimes = get_data_file_mtimes(silver.path)
    silver.replace_partitions(
        create_dataframe(spark, [(2026, 3, 9, "Half written", 1)], SILVER_SCHEMA)
    )
    assert silver_upkeep.backfill(bronze_df, silver) == [march(1), march(32)]
    assert silver_upkeep.backfill(bronze_df, silver) == []
    assert february_mtimes.items() < get_data_file_mtimes(silver.path).items()
    assert_rows_equal(
        silver.read(),
        [(2026, 2, 28, "A", 1), (2026, 3, 1, "A", 2), (2026, 4, 1, "A", 3)],
    )


def test_growth_gold_matches_hand_computed_rows(spark, silver, tmp_path):
    silver.replace(
        create_dataframe(spark, silver_rows(DAILY_VIEWS_BY_TITLE), "daily_totals")
    )
    expected = [
        (march(1), "A", 1000, None, 0.0, 1, 1),
        (march(1), "B", 10, None, 0.0, 3, 2),
        (march(1), "C", 600, None, 0.0, 2, 3),
        (march(2), "A", 500, 1000, -50.0, 3, 4),
        (march(2), "B", 900, 10, 0.0, 1, 2),
        (march(2), "C", 900, 600, 50.0, 2, 1),
        (march(2), "D", 5, None, 0.0, 4, 3),
        (march(4), "C", 1800, 900, 100.0, 1, 1),
    ]
    for limit in (500, 1):
        rules = gold.GrowthRules(rank_limit=limit)
        gold_df = gold.build_growth_gold(
            spark, silver.path, str(tmp_path / "gold"), 2026, 3, rules
        )
        assert_rows_equal(
            gold_df.drop("year", "month", "day"),
            [row for row in expected if min(row[-2:]) <= limit],
        )
        assert len(get_data_file_mtimes(tmp_path / "gold")) == 1


def test_score_gold_reads_silver_partitioned_by_day_only(spark, tmp_path):
    for day, views in [(1, 3), (2, 8)]:
        day_df = create_dataframe(
            spark,
            [(2026, 3, day, "A", views, march(day))],
            f"{SILVER_SCHEMA}, date date",
        )
        day_df.write.parquet(str(tmp_path / f"silver/day={day:02d}"))
    gold_df = gold.build_score_gold(
        spark, str(tmp_path / "silver"), str(tmp_path / "gold")
    )
    assert_rows_equal(
        gold_df.select("date", "abs_change"), [(march(1), None), (march(2), 5)]
    )


def test_score_gold_logs_twenty_sample_rows(spark, silver, tmp_path, caplog):
    silver.replace(
        create_dataframe(
            spark, silver_rows({f"T{n}": {1: n} for n in range(30)}), "daily_totals"
        )
    )
    with caplog.at_level(logging.INFO, "pagetide"):
        gold_df = gold.build_score_gold(spark, silver.path, str(tmp_path / "gold"))
    logged_rows = set(caplog.messages[-1].splitlines()[1:])
    assert len(logged_rows) == 20 and logged_rows < set(map(str, gold_df.collect()))


def test_gold_prunes_partitions_outside_target_month(spark, silver):
    silver.replace(
        create_dataframe(spark, silver_rows(DAILY_VIEWS_BY_TITLE), "daily_totals")
    )
    scan = (
        gold.gold_days_for_month(silver.read(), 2026, 3)
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert scan.selectedPartitions().partitionCount() == 3


def test_incremental_daily_loads_match_full_rebuild(spark, tmp_path):
    silver_df = create_dataframe(
        spark,
        silver_rows(DAILY_VIEWS_BY_TITLE | {"E": {1: 550, 4: 5500}}),
        "daily_totals",
    )
    rules = gold.GrowthRules(rank_limit=1)
    daily_gold = gold_upkeep.DailyGold(spark, str(tmp_path), rules)
    for day in (0, 1, 2, 3):
        daily_gold.add_day(silver_df, march(day))
    earlier_mtimes = get_data_file_mtimes(tmp_path)
    for _ in range(2):
        daily_gold.add_day(silver_df, march(4))
    assert earlier_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    rebuilt_df = gold.growth_gold(silver_df, 2026, 3, rules).drop(
        "year", "month", "day"
    )
    assert_rows_equal(
        daily_gold.table.read().filter(F.col("date") >= march(1)), rebuilt_df
    )


def test_restatement_propagates_to_later_dates_and_next_load(spark, tmp_path):
    def create_silver_df(views):
        series = {"A": {0: 7, 1: 500, 2: views, 4: 2000}, "B": {2: views, 3: 600}}
        return create_dataframe(spark, silver_rows(series), "daily_totals")

    daily_gold = gold_upkeep.DailyGold(spark, str(tmp_path))
    for day in (0, 1, 2, 3):
        daily_gold.add_day(create_silver_df(500), march(day))
    earlier_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if path < "date=2026-03-02"
    }
    restated_df = daily_gold.restate(
        create_silver_df(1000).filter("day <> 4"), [march(2)]
    )
    assert_rows_equal(restated_df.select("date").distinct(), [(march(2),), (march(3),)])
    daily_gold.add_day(create_silver_df(1000), march(4))
    assert (
        len(earlier_mtimes) == 2
        and earlier_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    )
    rebuilt_df = gold.growth_gold(create_silver_df(1000), 2026, 3).drop(
        "year", "month", "day"
    )
    assert_rows_equal(
        daily_gold.table.read().filter(F.col("date") >= march(1)), rebuilt_df
    )


def test_date_deleted_from_silver_is_removed_from_gold(spark, tmp_path):
    silver_df = create_dataframe(
        spark, silver_rows(DAILY_VIEWS_BY_TITLE), "daily_totals"
    )
    daily_gold = gold_upkeep.DailyGold(spark, str(tmp_path))
    daily_gold.build_all(silver_df)
    restated_df = daily_gold.restate(
        silver_df.filter("month = 3 and day <> 2"), [march(2)]
    )
    assert_rows_equal(restated_df, [(march(4), "C", 1800, 600, 200.0, 1, 1)])
    assert_rows_equal(
        daily_gold.table.read().select("date").distinct(),
        [(march(0),), (march(1),), (march(4),)],
    )


def test_purged_gold_matches_rebuild_without_automated_titles(spark, tmp_path):
    silver_df = create_dataframe(
        spark, silver_rows(DAILY_VIEWS_BY_TITLE), "daily_totals"
    )
    rules = gold.GrowthRules(rank_limit=2)
    labels_df = create_dataframe(
        spark,
        [("C", 1, at(1)), ("C", 0, at(2)), ("A", 0, at(1)), ("B", None, at(1))],
        "traffic_labels",
    )
    path = str(tmp_path / "gold")
    gold.save_single_file(gold.growth_gold(silver_df, 2026, 3, rules), path)
    changes_df = gold_upkeep.purge_automated(silver_df, labels_df, path, 2026, 3, rules)
    expected = gold.growth_gold(
        silver_df.filter("page_title <> 'C'"), 2026, 3, rules
    ).toArrow()
    assert {row.change for row in changes_df.collect()} == {
        "delete",
        "insert",
        "update",
    }
    assert_rows_equal(spark.read.parquet(path), expected)
    assert_rows_equal(gold_upkeep.merge_changes(changes_df, path), expected)


def interrupt(*_):
    raise InterruptedError


def test_pipeline_recovers_from_interruption_between_silver_and_gold(
    spark, tmp_path, monkeypatch
):
    bronze_df = create_dataframe(
        spark, [line(1, 1, "A", 500), line(2, 2, "A", 750)], "hourly_views"
    )
    lake = chains.Lake(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chains, "build_growth_gold", interrupt)
        chains.rows_to_gold(bronze_df, lake, 2026, 3)
    rerun_df = chains.rows_to_gold(bronze_df, lake, 2026, 3)
    assert_rows_equal(
        rerun_df.select("daily_views", "view_delta_pct"), [(500, 0.0), (750, 50.0)]
    )


def test_run_month_resumes_without_rewriting_silver(
    spark, awkward, tmp_path, monkeypatch
):
    source_dfs = read_table(spark, awkward, "listing_pages"), read_table(
        spark, awkward, "dump_files"
    )
    lake = chains.Lake(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chains, "build_growth_gold", interrupt)
        chains.run_month(*source_dfs, lake, 2026, 3)
    silver_mtimes = get_data_file_mtimes(lake.silver)
    headline_df = chains.run_month(*source_dfs, lake, 2026, 3)
    assert get_data_file_mtimes(lake.silver) == silver_mtimes
    totals_df = spark.read.parquet(lake.silver).agg(
        F.sum("daily_views"), F.count_distinct("page_title")
    )
    assert_rows_equal(headline_df.select("total_views", "unique_articles"), totals_df)
    assert_rows_equal(headline_df, chains.listing_to_dashboard(spark, awkward))
