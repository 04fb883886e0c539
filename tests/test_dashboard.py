"""Tests for loading exports with varying schemas and publishing the dashboard datasets."""

import datetime
import decimal
import math

import pytest
from pyspark.sql import functions as F

from pagetide.plans import exports, reports
from pagetide.plans.reports import DateRange
from tests.support import (
    assert_rows_equal,
    at,
    create_dataframe,
    march,
    silver_rows,
    write_tables,
)

MINIMAL_SCHEMA = "page_title string, date date, daily_views bigint"


def test_export_path_prefers_configured_path_then_first_existing_fallback(
    spark, tmp_path
):
    missing_path = str(tmp_path / "missing")
    existing_path = str(tmp_path)
    assert (
        exports.resolve_export_path(spark, "configured", [existing_path])
        == "configured"
    )
    assert (
        exports.resolve_export_path(spark, "", [missing_path, existing_path, "/"])
        == existing_path
    )
    with pytest.raises(FileNotFoundError, match="No dashboard dataset"):
        exports.resolve_export_path(spark, None, [missing_path])


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        (
            "page_title string, daily_views int, year int, month int",
            "neither a date column nor year, month and day",
        ),
        ("date date", "columns: daily_views, page_title$"),
        ("year int, month int, day int, daily_views int", "columns: page_title$"),
    ],
)
def test_normalize_export_rejects_missing_required_columns(spark, schema, message):
    with pytest.raises(ValueError, match=message):
        exports.normalize_export(create_dataframe(spark, [], schema))


def test_load_export_preserves_lag_and_ranks_but_recomputes_score(spark, tmp_path):
    schema = f"{MINIMAL_SCHEMA}, prev_day_views bigint, trend_score double, rank_volume int, year int, month int, day int"
    create_dataframe(
        spark, [("A", march(2), 9, 4, -1.0, 77, 1999, 1, 1)], schema
    ).write.parquet(str(tmp_path / "gold"))
    loaded_df = exports.load_export(spark, None, [str(tmp_path / "gold")]).select(
        *exports.DASHBOARD_COLUMNS
    )
    assert_rows_equal(loaded_df, [(march(2), "A", 9, 4, 5, 5 * math.log(10), 77, 1)])


@pytest.mark.parametrize(
    ("schema", "row", "expected"),
    [
        (
            "page_title int, date timestamp, daily_views double",
            (1984, at(2, 0.5), math.nan),
            ("1984", march(2), 0.0),
        ),
        (
            "page_title string, date timestamp_ntz, daily_views decimal(5,1)",
            ("A", datetime.datetime(2026, 3, 2, 23, 59), decimal.Decimal("2.5")),
            ("A", march(2), 2.5),
        ),
        (
            "page_title string, year string, month string, day string, daily_views int",
            ("A", "2026", "03", "2", None),
            ("A", march(2), 0),
        ),
    ],
)
def test_repair_export_coerces_column_types(spark, schema, row, expected):
    assert_rows_equal(
        exports.repair_export(create_dataframe(spark, [row], schema)).select(
            "page_title", "date", "daily_views"
        ),
        [expected],
    )


def test_repair_export_ignores_rows_with_null_date_or_title(spark):
    export_df = create_dataframe(
        spark,
        [("A", march(1), 1), ("A", march(3), 2), ("A", None, 9), (None, march(2), 9)],
        MINIMAL_SCHEMA,
    )
    assert_rows_equal(
        exports.repair_export(export_df).select("date", "prev_day_views"),
        [(march(1), None), (march(3), 1)],
    )


@pytest.mark.parametrize("top_n", [0, 4, 12, 55])
def test_top_n_must_be_multiple_of_five_up_to_fifty(spark, top_n):
    with pytest.raises(ValueError, match="N must be"):
        reports.top_articles(
            create_dataframe(spark, [], "page_title string, total_views bigint"), top_n
        )


def test_publish_dashboard_writes_all_datasets(spark, tmp_path):
    rows = [
        ("A", march(1), 5),
        ("A", march(3), 1250),
        ("B", march(2), 50),
        ("B", march(3), 20),
        ("A", march(4), 9999),
    ]
    rows += [(title, march(2), 10) for title in "CDEF"]
    kpis_df = reports.publish_dashboard(
        create_dataframe(spark, rows, MINIMAL_SCHEMA),
        str(tmp_path),
        DateRange(march(2), march(3)),
        5,
    )

    def read_dataset(name, *columns):
        return spark.read.parquet(str(tmp_path / name)).select(*columns)

    assert_rows_equal(
        kpis_df,
        [
            (
                1360,
                6,
                march(3),
                1270,
                "A",
                1250,
                "1.4K",
                "6",
                "2026-03-03 (1.3K)",
                "A (1.2K)",
            )
        ],
    )
    assert_rows_equal(read_dataset("traffic", "*"), [(march(2), 90), (march(3), 1270)])
    labels = ["1.2K", "70", *["10"] * 3]
    shares = [views / 1360 for views in (1250, 1320, 1330, 1340, 1350)]
    assert_rows_equal(
        read_dataset("top_articles", "place", "page_title", "label"),
        zip(range(1, 6), "ABCDE", labels),
    )
    assert_rows_equal(
        read_dataset("pareto", "place", "cumulative_share"), enumerate(shares, start=1)
    )
    trending_df = read_dataset(
        "trending", "place", "page_title", "prev_day_views", "label"
    )
    assert_rows_equal(trending_df, [(1, "A", 5, "8879"), (2, "B", 50, "-91")])
    assert_rows_equal(
        read_dataset("rows", "place", "page_title"), enumerate("ABBCDEF", start=1)
    )


def test_empty_date_range_warns_and_writes_empty_datasets(spark, tmp_path, caplog):
    kpis_df = reports.publish_dashboard(
        create_dataframe(spark, [("A", march(1), 5)], MINIMAL_SCHEMA),
        str(tmp_path),
        march(9),
    )
    assert "No rows from 2026-03-09 to 2026-03-09" in caplog.text
    assert_rows_equal(kpis_df, [(0, 0, None, None, None, None, "0", "0", "N/A", "N/A")])
    assert spark.read.parquet(str(tmp_path / "trending")).isEmpty()


def test_pareto_shares_are_zero_without_positive_traffic(spark):
    top_df = reports.top_articles(
        create_dataframe(
            spark, [("A", 2), ("B", -2)], "page_title string, total_views bigint"
        )
    )
    assert_rows_equal(
        reports.pareto(top_df, F.lit(0)), [(1, "A", 2, 2, 0.0), (2, "B", -2, 0, 0.0)]
    )


def test_trending_does_not_fall_back_to_earlier_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, daily_totals=silver_rows({"A": {0: 1, 2: 5}, "New": {3: 9}})
    )
    assert reports.report_trending(spark, data_dir).isEmpty()
    assert (
        reports.report_trending(spark, data_dir, DateRange(march(1), march(2)))
        .first()
        .prev_day_views
        == 1
    )
    assert_rows_equal(
        reports.report_detail_rows(spark, data_dir, march(2)),
        [(1, march(2), "A", 5, 1)],
    )


def test_daily_traffic_is_sorted_by_date(spark, sample):
    dates = [row.date for row in reports.report_daily_traffic(spark, sample).collect()]
    assert dates == sorted(dates)


@pytest.mark.parametrize(
    "first, last", [(-62, -57), (-400, 2), (-59, -59), (None, -58), (-58, None)]
)
def test_date_part_pruning_matches_date_filter_across_year_boundary(spark, first, last):
    silver_df = create_dataframe(
        spark, silver_rows({"A": dict.fromkeys(range(-450, 40), 1)}), "daily_totals"
    )
    date_range = DateRange(first and march(first), last and march(last))
    assert_rows_equal(
        reports.silver_days(date_range.prune(silver_df)),
        date_range.select(reports.silver_days(silver_df)),
    )


def test_detail_table_derives_ranks_missing_from_export(spark, tmp_path):
    export_df = create_dataframe(
        spark,
        [
            ("A", march(1), 90),
            ("B", march(1), 5),
            ("A", march(2), 80),
            ("B", march(2), 50),
        ],
        MINIMAL_SCHEMA,
    )
    reports.publish_dashboard(export_df, str(tmp_path), march(2))
    detail_df = spark.read.parquet(f"{tmp_path}/rows").select(
        "place", "page_title", "rank_volume", "rank_trending"
    )
    assert_rows_equal(detail_df, [(1, "A", 1, 2), (2, "B", 2, 1)])
