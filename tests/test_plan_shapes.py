"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import gzip
import re

import pytest

from pagetide.analytics.rankings import daily_top_articles
from pagetide.functions.titles import ENGLISH_ARTICLES
from pagetide.plans import gold, reports
from pagetide.plans.silver import to_silver
from pagetide.quality.layers import silver_reconciliation
from pagetide.sources.bronze import filter_by_month
from pagetide.sources.dumps import read_lines
from pagetide.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_scan_descriptions(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)


def test_silver_pushes_down_filters_and_aggregates_before_single_shuffle(spark, sample):
    plan = get_physical_plan(
        to_silver(filter_by_month(read_table(spark, sample, "hourly_views"), 2026, 3))
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    ).groups()
    assert (
        "In(domain_code" in pushed_filters
        and "StringContains(file_path,2026/month=)" in pushed_filters
    )
    assert (
        read_schema
        == "file_path:string,domain_code:string,page_title:string,count_views:string"
    )
    assert plan.count("Exchange") == 1 and "partial_try_sum" in plan


def test_date_filters_do_not_reparse_file_path(spark, sample):
    plan = get_physical_plan(
        filter_by_month(read_table(spark, sample, "hourly_views"), 2026, 3)
    )
    assert not any(
        "regexp_extract" in line for line in plan.splitlines() if "Filter " in line
    )


def test_lines_are_split_once_after_site_filter(spark, tmp_path):
    (tmp_path / "hour.gz").write_bytes(gzip.compress(b"en Cat 5 0"))
    plan = get_physical_plan(
        read_lines(spark, [str(tmp_path)]).filter(ENGLISH_ARTICLES.keeps_row())
    )
    assert plan.count("split(") == 1
    assert plan.index("split(") < plan.index("IN (en,en.m)")


def test_both_ranks_share_one_shuffle_for_small_date_groups(spark, sample):
    plan = get_physical_plan(gold.score_gold(read_table(spark, sample, "daily_totals")))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "date",
        "page_title",
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial",
        get_physical_plan(daily_top_articles(spark, sample)),
    )
    assert "TakeOrderedAndProject(limit=20" in get_physical_plan(
        reports.report_top_articles(spark, sample)
    )


@pytest.mark.parametrize(
    "report",
    [reports.report_top_articles, reports.report_trending, reports.report_detail_rows],
)
def test_date_range_filter_is_pushed_down(spark, sample, report):
    scan_filters = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema", get_physical_plan(report(spark, sample))
    )
    assert scan_filters and all(
        "LessThan(month,3)" in filters and "EqualTo(day,31)" in filters
        for filters in scan_filters
    )


def test_reconciliation_plan_has_no_join(spark, sample):
    assert "Join" not in get_physical_plan(silver_reconciliation(spark, sample))
