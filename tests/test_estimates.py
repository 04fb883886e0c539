"""Tests that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pytest

from pagetide.analytics import estimates
from pagetide.analytics.similarity import approx_similar_articles
from pagetide.sources.silver import load_active_days
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    read_table_rows,
    to_sorted_tuples,
)


def test_unique_articles(spark, data_dir):
    daily_pdf = run_sql_definition(data_dir, "silver_days").to_pandas()
    titles_by_date = daily_pdf.groupby("date")["page_title"].agg(set)
    actual = estimates.approx_unique_articles(spark, data_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 4 * len(titles_by_date)
    for end_date, span, days_present, estimate in actual:
        window_days = {"day": 1, "week": 7, "four_weeks": 28, "to_date": math.inf}[span]
        title_sets = [
            titles
            for date, titles in titles_by_date.items()
            if 0 <= (end_date - date).days < window_days
        ]
        assert days_present == len(title_sets)
        assert estimate == pytest.approx(len(set().union(*title_sets)), rel=0.05, abs=2)


def test_view_quantiles(spark, data_dir):
    views_by_date = dict(
        list(
            run_sql_definition(data_dir, "silver_days")
            .to_pandas()
            .dropna()
            .groupby("date")["daily_views"]
        )
    )
    actual = estimates.approx_view_quantiles(spark, data_dir).collect()
    assert {row.date: row.articles for row in actual} == {
        date: len(values) for date, values in views_by_date.items()
    }
    for date, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99, 0.999), quantiles):
            assert (views_by_date[date] == value).any()
            assert (views_by_date[date] < value).sum() <= (
                probability + 0.001
            ) * count + 1
            assert (views_by_date[date] <= value).sum() >= (
                probability - 0.001
            ) * count - 1


def test_heavy_hitters(spark, data_dir):
    articles_pdf = (
        run_sql_definition(data_dir, "bronze_rows").to_pandas().query("is_article")
    )
    exact_views = articles_pdf.groupby(["date", "page_title"])["positive_views"].sum()
    totals = exact_views.groupby("date").sum().to_dict()
    actual = estimates.approx_heavy_hitters(spark, data_dir).collect()
    assert {
        key for key, views in exact_views.items() if views >= 0.001 * totals[key[0]] > 0
    } <= {row[:2] for row in actual}
    for date, title, estimate, day_views in actual:
        assert day_views == totals[date]
        assert exact_views[date, title] >= 0.0008 * day_views
        assert abs(estimate - exact_views[date, title]) <= 0.0002 * day_views


def test_site_overlap(spark, data_dir):
    known_domains = {
        site["domain_code"] for site in read_table_rows(data_dir, "site_codes")
    }
    bronze_pdf = (
        run_sql_definition(data_dir, "bronze_rows")
        .to_pandas()
        .dropna(subset="page_title")
    )
    titles = (
        bronze_pdf[bronze_pdf["domain_code"].isin(known_domains)]
        .groupby("domain_code")["page_title"]
        .agg(set)
    )
    actual = estimates.approx_site_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (a, b) for a in titles.index for b in titles.index if a < b
    ]
    for a, b, union_size, intersection_size in actual:
        tolerance = max(2, 0.05 * len(titles[a] | titles[b]))
        assert abs(union_size - len(titles[a] | titles[b])) <= tolerance
        assert abs(intersection_size - len(titles[a] & titles[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_weighted_sample_estimates_daily_totals(spark, data_dir):
    daily_pdf = run_sql_definition(data_dir, "active_days").to_pandas()
    merged_pdf = daily_pdf.merge(
        estimates.weighted_traffic_sample(spark, data_dir).toPandas(), how="outer"
    ).fillna({"weight": 0})
    views = merged_pdf["daily_views"]
    assert (
        len(merged_pdf) == len(daily_pdf)
        and (merged_pdf["weight"][views >= 5000] == 1).all()
    )
    merged_pdf["error"], merged_pdf["variance"] = (
        merged_pdf["weight"] - 1
    ) * views, views * (5000 - views).clip(lower=0)
    for _, group_pdf in [*merged_pdf.groupby("date"), (None, merged_pdf)]:
        assert abs(group_pdf["error"].sum()) <= 25_000 + 5 * math.sqrt(
            group_pdf["variance"].sum()
        )


def test_weighted_sample_depends_on_seed_not_partitioning(spark, sample):
    daily_df = load_active_days(spark, sample)
    sampled_rows = to_sorted_tuples(estimates.draw_weighted_sample(daily_df, seed=5))
    assert_rows_equal(
        estimates.draw_weighted_sample(daily_df.repartition(7), seed=5), sampled_rows
    )
    assert (
        to_sorted_tuples(estimates.draw_weighted_sample(daily_df, seed=6))
        != sampled_rows
    )


def test_similar_articles(spark, data_dir):
    daily_pdf = run_sql_definition(data_dir, "active_days").to_pandas()
    series = np.log1p(
        daily_pdf.pivot(
            index="page_title", columns="date", values="daily_views"
        ).fillna(0)
    )
    series = series[((series > 0).sum(axis=1) >= 28) & (series.nunique(axis=1) > 1)]
    exact_corr = np.corrcoef(series)
    np.fill_diagonal(exact_corr, -2)

    actual_pdf = (
        approx_similar_articles(spark, data_dir)
        .toPandas()
        .sort_values(["page_title", "place"])
    )
    query_idx, neighbour_idx = (
        series.index.get_indexer(actual_pdf[name])
        for name in ("page_title", "similar_title")
    )
    assert list(actual_pdf["place"]) == [1, 2, 3, 4, 5] * len(series)
    assert not actual_pdf.duplicated(["page_title", "similar_title"]).any()
    assert actual_pdf.groupby("page_title")["correlation"].is_monotonic_decreasing.all()
    assert np.allclose(actual_pdf["correlation"], exact_corr[query_idx, neighbour_idx])
    assert (
        np.mean(
            exact_corr[query_idx, neighbour_idx]
            >= np.sort(exact_corr, axis=1)[query_idx, -5] - 0.02
        )
        >= 0.85
    )
