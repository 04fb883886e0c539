"""Invariant tests for analytics and audit queries, including reconciliation with the jobs they report on."""

import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagetide.analytics import audience
from pagetide.catalog import get_named_queries
from pagetide.quality.rows import quarantine
from pagetide.sources.silver import filter_valid_dates
from pagetide.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    at,
    dump_path,
    create_dataframe,
    march,
    silver_rows,
    read_table_rows,
    write_tables,
)

QUERIES = get_named_queries()

ROW_INVARIANTS = {
    "article_cohort_retention": "week_number > 0 OR retention = 1",
    "rolling_week_views": "daily_views <= views_7d AND views_7d <= views_28d",
    "approx_view_quantiles": "p50 <= p90 AND p90 <= p99 AND p99 <= p999",
    "approx_site_overlap": "shared_titles BETWEEN 0 AND union_titles",
    "top_list_churn": "stayed + debuts + comebacks <= 500",
    "clipped_baseline": "normal_days + spike_days > 10 OR spike_days = 0",
}


@pytest.fixture(scope="module")
def days(spark, sample):
    return filter_valid_dates(read_table(spark, sample, "daily_totals")).toPandas()


@pytest.mark.parametrize("name", ROW_INVARIANTS)
def test_all_rows_satisfy_invariant(spark, sample, name):
    assert QUERIES[name](spark, sample).selectExpr(
        ROW_INVARIANTS[name]
    ).distinct().collect() == [(True,)]


def test_rollup_totals_match_at_every_level(spark, sample):
    totals = (
        QUERIES["site_traffic_rollup"](spark, sample)
        .toPandas()
        .groupby(["month_start", "depth"])["total_views"]
    )
    assert (totals.sum().unstack().nunique(axis=1) == 1).all()


def test_daily_changes_sum_to_total_traffic_change(spark, sample, days):
    changes = (
        QUERIES["calendar_day_change"](spark, sample)
        .groupBy("date")
        .agg(F.sum("day_change"))
        .dropna()
        .collect()
    )
    traffic_changes = (
        days[days["daily_views"] > 0].groupby("date")["daily_views"].sum().diff()
    )
    assert changes and all(change == traffic_changes[date] for date, change in changes)


def test_pareto_curve_has_consecutive_ranks_and_increases_to_one(spark, sample):
    curve_pdf = (
        QUERIES["pareto_full_curve"](spark, sample).toPandas().sort_values("place")
    )
    assert list(curve_pdf["place"]) == list(range(1, len(curve_pdf) + 1))
    assert (
        curve_pdf["cumulative_share"].is_monotonic_increasing
        and curve_pdf["cumulative_share"].iloc[-1] == 1
    )


def test_daily_top_articles_returns_up_to_twenty_per_date(spark, data_dir):
    expected_df = (
        filter_valid_dates(read_table(spark, data_dir, "daily_totals"))
        .groupBy("date")
        .agg(F.least(F.count("*"), F.lit(20)))
    )
    assert_rows_equal(
        QUERIES["daily_top_articles"](spark, data_dir).groupBy("date").count(),
        expected_df,
    )


def test_each_day_belongs_to_exactly_one_segment(spark, sample, days):
    segments_pdf = QUERIES["level_shift_segments"](spark, sample).toPandas()
    merged_pdf = days[days["daily_views"] > 0].merge(segments_pdf, on="page_title")
    in_segment = merged_pdf["date"].between(
        merged_pdf["start_date"], merged_pdf["end_date"]
    )
    assert (
        in_segment.groupby([merged_pdf["page_title"], merged_pdf["date"]]).sum() == 1
    ).all()


def test_spike_detection_has_no_lookahead(spark, sample, tmp_path):
    early_rows = [
        tuple(row.values())
        for row in read_table_rows(sample, "daily_totals")
        if (row["month"], row["day"]) <= (3, 15)
    ]
    spikes = QUERIES["article_spikes"](
        spark, write_tables(tmp_path, daily_totals=early_rows)
    ).collect()
    assert spikes
    assert_rows_equal(
        QUERIES["article_spikes"](spark, sample).where(F.col("date") <= march(15)),
        spikes,
    )


def test_equal_constant_series_have_flat_forecast_and_zero_gini(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_totals=silver_rows(
            {title: dict.fromkeys(range(1, 30), 8) for title in "DACB"}
        ),
    )
    levels_df = QUERIES["smoothed_level_trend"](spark, data_dir).select(
        "smoothed_views", "next_views"
    )
    assert_rows_equal(levels_df, [(8.0, 8.0)] * 4)
    assert_rows_equal(
        QUERIES["daily_concentration"](spark, data_dir).select(
            "gini", "articles_for_half"
        ),
        [(0.0, 2)] * 29,
    )


def test_sweep_at_default_threshold_matches_gold_ranking(spark, data_dir):
    is_top_ranked = F.col("rank_trending") == 1
    top_ranked_aggs = (
        F.max(F.when(is_top_ranked, F.col(name)))
        for name in ("page_title", "view_delta_pct")
    )
    gold_df = QUERIES["gold_growth_backfill"](spark, data_dir).where(
        "rank_trending <= 20"
    )
    sweep_df = QUERIES["growth_threshold_sweep"](spark, data_dir).where(
        "min_previous_views = 500"
    )
    expected_df = gold_df.groupBy("date").agg(*top_ranked_aggs, F.sum("daily_views"))
    assert_rows_equal(
        sweep_df.select("date", "top_title", "top_growth_pct", "list_views"),
        expected_df,
    )


def test_repair_audit_reconciles_with_loader(spark, data_dir):
    raw_views_by_id = {
        row["row_id"]: row["daily_views"]
        for row in read_table_rows(data_dir, "dashboard_feed")
    }
    loaded_rows = QUERIES["dashboard_load"](spark, data_dir).collect()

    def parses_as_zero(text):
        try:
            return float(text) == 0
        except (TypeError, ValueError):
            return False

    expected = {
        "dropped_rows": len(raw_views_by_id) - len(loaded_rows),
        "zeroed_rows": sum(
            row.daily_views == 0 and not parses_as_zero(raw_views_by_id[row.row_id])
            for row in loaded_rows
        ),
        "unscored_rows": sum(row.prev_day_views is None for row in loaded_rows),
        "repeated_rows": len(loaded_rows)
        - len({(row.date, row.page_title) for row in loaded_rows}),
    }
    assert_rows_equal(
        QUERIES["dashboard_repair_audit"](spark, data_dir).agg(*map(F.sum, expected)),
        [expected.values()],
    )


def test_day_without_dumps_is_imputed_with_typical_traffic(spark):
    hourly_views = [(1, 3, 10), (1, 20, 90), (3, 3, 10)]
    rows = [
        (1, dump_path(day, hour), "en", "A", str(views), "0", at(9))
        for day, hour, views in hourly_views
    ]
    expected = [
        (march(1), 2, 100, 1.0, 100.0),
        (march(2), 0, 0, 0.0, 100.0),
        (march(3), 1, 10, 0.1, 100.0),
    ]
    assert_rows_equal(
        audience.adjust_for_outages(create_dataframe(spark, rows, "hourly_views")),
        expected,
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, tmp_path, caplog):
    # Synthetic rows: the first two are valid, and each of the others fails one validation rule.
    counts = ["7", "7", "x", "", "-1", str(2**31)]
    rows = [(1, dump_path(1), "en", "A", count, "0", at(2)) for count in counts]
    rows += [(2, "x.gz", "en", "A", "1", "0", at(2))]
    input_df = create_dataframe(spark, rows, "hourly_views")
    with caplog.at_level(logging.INFO, "pagetide"):
        quarantined_df = quarantine(input_df, f"{tmp_path}/sorted")
    valid_df = spark.read.parquet(f"{tmp_path}/sorted/verdict=valid")
    assert_rows_equal(valid_df.select("date", "views"), [(march(1), 7)] * 2)
    assert_rows_equal(
        valid_df.unionByName(quarantined_df).select(*input_df.columns), rows
    )
    expected_reasons = {
        "bad_count": 2,
        "negative_count": 1,
        "huge_count": 1,
        "no_date": 1,
    }
    assert (
        caplog.records[-1].args
        == Counter(row.reason for row in quarantined_df.collect())
        == expected_reasons
    )
