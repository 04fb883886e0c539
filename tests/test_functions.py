"""Tests for column expressions on boundary values."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from pagetide.functions.dates import date_from_parts, leading_date, utc_date, utc_time
from pagetide.functions.labels import compact_label, named_figure, score_label
from pagetide.functions.links import (
    bronze_key,
    extract_dump_date_digits,
    file_name,
    build_listing_url,
)
from pagetide.functions.numbers import (
    parse_count,
    parse_decimal,
    positive_count,
    sorted_median,
)
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules, canonical_title
from pagetide.functions.trends import growth_percent, trend_score
from pagetide.sources.bronze import filter_valid_file_time, with_folder_date
from tests.support import assert_rows_equal, at, create_dataframe, march


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, setting):
    """Return a helper asserting that a column expression maps each key of ``cases`` to its expected value."""
    setting("spark.sql.ansi.enabled", request.param)

    def assert_expression(expression, schema, cases):
        input_df = create_dataframe(
            spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
        )
        actual = (
            input_df.select(expression(*map(F.col, input_df.columns)))
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert dict(zip(cases, actual)) == cases

    return assert_expression


def test_counts_parse_as_64_bit_integers(check):
    valid_cases = {
        "7": 7,
        "007": 7,
        "+4": 4,
        "-3": -3,
        " 12\t": 12,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        None,
        "",
        "x",
        "12.5",
        "12.",
        "1e3",
        "1,204",
        "0x1F",
        "٤٢",
        "1 2",
        "\x005",
        str(2**63),
    ]
    check(parse_count, "text string", valid_cases | dict.fromkeys(invalid_inputs))
    check(positive_count, "text string", {"7": 7, "-3": 0, "x": 0, None: 0})


def test_parse_decimal_accepts_only_finite_numbers(check):
    valid_cases = {
        "12.5": 12.5,
        "12e0": 12.0,
        " 12 ": 12.0,
        "-7": -7.0,
        ".5": 0.5,
        "5.": 5.0,
        "+1E-2": 0.01,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1,250",
        "12d",
        "0x10",
        "12 views",
    ]
    check(parse_decimal, "text string", valid_cases | dict.fromkeys(invalid_inputs))


def test_date_from_parts_matches_python_datetime(check):
    def try_make_date(*parts):
        try:
            return datetime.date(*parts)
        except (TypeError, ValueError):
            return None

    years = [None, 0, 1900, 2000, 2024, 2026, 10000]
    days = [None, -1, 0, 1, 28, 29, 30, 31, 32]
    cases = {
        (y, m, d): try_make_date(y, m, d)
        for y in years
        for m in [None, *range(14)]
        for d in days
    }
    check(date_from_parts, "y int, m int, d int", cases)


def test_leading_date_ignores_time_of_day(check):
    valid_cases = {
        "2026-03-01": march(1),
        "2026-03-02 23:59:59": march(2),
        "2026-03-02T23:00:00-08:00": march(2),
    }
    invalid_inputs = [
        None,
        "",
        "2026-02-30",
        "2026-3-1",
        "2026-03",
        " 2026-03-01",
        "0000-01-01",
    ]
    check(leading_date, "text string", valid_cases | dict.fromkeys(invalid_inputs))


def test_utc_conversions_ignore_session_time_zone(check):
    check(
        utc_time,
        "date date, hours int",
        {(march(8), 2): at(8, 2), (march(7), 30): at(8, 6)},
    )
    check(utc_date, "time timestamp", {at(8, 0): march(8), at(8, 23.9): march(8)})


def test_article_rules_match_case_sensitive_prefixes(check):
    accepted = [
        ("en", "Cat"),
        ("en.m", "special:x"),
        ("en", "User_talk:Bo"),
        ("en", "X-ray"),
        ("en", ""),
    ]
    rejected = [
        ("EN", "Cat"),
        ("de", "Cat"),
        ("en", None),
        ("en", "Main_Page_2"),
        ("en", "-x"),
        ("en", "Talk:Z"),
    ]
    schema = "domain_code string, page_title string"
    check(
        lambda *_: ENGLISH_ARTICLES.keeps_row(),
        schema,
        dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False),
    )
    german_rules = ArticleRules(domains=("de",), rejected_prefixes=())
    check(
        lambda *_: german_rules.keeps_row(),
        schema,
        {("de", "Talk:Z"): True, ("en", "Cat"): False},
    )


def test_canonical_titles(check):
    cases = {
        "caf%C3%A9": "Café",
        "Café": "Café",
        "Caf%E9%20x": "Caf%E9%20x",
        "A%2520b": "A%20b",
        " _a _ b_": "A_b",
        "a+b%": "A+b%",
        "été": "été",
        "__": "",
    }
    check(canonical_title, "title string", cases)


def test_trend_metrics(check):
    schema = "views bigint, previous bigint"
    check(
        growth_percent,
        schema,
        {
            (750, 500): 50.0,
            (750, 499): 0.0,
            (0, 900): 0.0,
            (5, None): 0.0,
            (None, 900): 0.0,
        },
    )
    check(
        lambda views, previous: growth_percent(views, previous, 0),
        schema,
        {(5, 0): 0.0, (5, 1): 400.0},
    )
    check(
        trend_score,
        schema,
        {(1, 4): -3 * math.log(2), (0, 9): 0.0, (-1, 4): None, (4, None): None},
    )


def test_compact_label_rounding_matches_fixed_point_formatting(check):
    def format_expected(value):
        for scale, suffix in ((1e6, "M"), (1e3, "K")):
            if abs(value) >= scale:
                return f"{value / scale:.1f}{suffix}"
        return f"{value:.0f}"

    rng = random.Random(1)
    values = [
        *range(1000, 20_000, 50),
        999_999,
        2.5e9,
        -1500,
        999.5,
        0.5,
        1.5,
        -0.3,
        0,
        1_050_000,
        1_250_000,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(0, 14) for _ in range(300)]
    check(
        compact_label,
        "value double",
        {float(value): format_expected(value) for value in values} | {None: "N/A"},
    )


def test_score_and_named_figure_labels(check):
    check(
        score_label,
        "score double",
        {0.5: "0", 1.5: "2", 2.5: "2", -0.4: "0", -1234567.5: "-1234568"},
    )
    check(
        named_figure,
        "name string, views bigint",
        {("Cat", 1250): "Cat (1.2K)", (None, None): "N/A"},
    )


def test_median_of_sorted_values(check):
    check(
        sorted_median,
        "values array<bigint>",
        {((1, 2, 9),): 2.0, ((1, 2, 5, 9),): 3.5, ((),): None},
    )


def test_listing_urls_and_bronze_keys(check):
    base_url = "https://dumps.example.org/views"
    assert build_listing_url(2026, 3, f"{base_url}/") == f"{base_url}/2026/2026-03/"
    cases = {
        "https://x/pageviews-20261345-010000.gz": "bronze/year=2026/month=13/day=45/pageviews-20261345-010000.gz",
        "https://x/pageviews-20260301-010000.gz.md5": None,
    }
    check(
        lambda url: bronze_key(extract_dump_date_digits(url), file_name(url)),
        "url string",
        cases,
    )


def test_parses_date_and_hour_from_file_path(spark):
    cases = [
        ("b/year=2026/month=3/day=5/pageviews-20260304-235959.gz", march(5), at(4, 23)),
        ("b/year=2026/month=02/day=30/pageviews-20260308-020000.gz", None, at(8, 2)),
        ("b/year=2026/month=03/day=01/pageviews-20260301-240000.gz", march(1), None),
        ("b/year=2026/month=03/day=01/pageviews-20260301-010000.gz\n", march(1), None),
        ("b/year=2026/month=03/pageviews-20260230-010000.gz", None, None),
    ]
    paths_df = create_dataframe(spark, [case[:1] for case in cases], "file_path string")
    assert_rows_equal(with_folder_date(paths_df), [case[:2] for case in cases])
    valid_df = filter_valid_file_time(paths_df).select("file_path", "hour_start")
    assert_rows_equal(valid_df, [(path, hour) for path, _, hour in cases if hour])
