"""Tests comparing the gzip dump readers with a pure Python reference implementation."""

import datetime
import gzip
import random
import re
import zlib
from collections import defaultdict
from urllib.parse import unquote

import pytest

from pagetide.plans.raw import write_bronze_rows, raw_file_scan
from pagetide.plans.silver import (
    build_day_from_files,
    build_month_from_files,
    silver_month_from_files,
    silver_single_day,
)
from pagetide.plans.silver_upkeep import merge_late_lines
from pagetide.quality.files import dump_file_health, check_file_health
from pagetide.sources.dumps import report_zero_byte_dumps, scan_dumps
from pagetide.sources.silver import silver_table
from pagetide.streaming.totals import stream_files_to_silver
from tests.support import (
    assert_rows_equal,
    at,
    dump_path,
    create_dataframe,
    march,
    read_table_rows,
)

NON_ARTICLE_PATTERN = re.compile(
    "(Special|File|Category|User|Talk|Wikipedia|Help|Portal|Draft):|Main_Page|-"
)


def lines_of(body: bytes | None) -> list[list[str]] | None:
    try:
        decompressed = gzip.decompress(body or b"no gzip")
    except (OSError, EOFError, zlib.error):
        return None
    return [
        line.decode(errors="replace").split(" ")
        for line in decompressed.splitlines()
        if line.strip()
    ]


def raw_rows(data_dir: str) -> list[tuple]:
    return [
        (file["url"], *(field or None for field in (fields + [""] * 3)[:4]))
        for file in read_table_rows(data_dir, "dump_files")
        for fields in lines_of(file["body"]) or []
    ]


def daily_totals(data_dir: str) -> list[tuple]:
    counts = defaultdict(list)
    for url, domain, title, count, _ in raw_rows(data_dir):
        try:
            date = datetime.datetime.strptime(
                url[-28:], "pageviews-%Y%m%d-%H%M%S.gz"
            ).date()
        except ValueError:
            continue
        if domain in ("en", "en.m") and title and not NON_ARTICLE_PATTERN.match(title):
            counts[date, title] += (
                [int(count)]
                if re.fullmatch(r"\s*[+-]?\d+\s*", count or "", re.ASCII)
                else []
            )
    return [
        (date, title, sum(views) if views else None)
        for (date, title), views in counts.items()
    ]


def test_raw_scan(spark, data_dir):
    assert_rows_equal(raw_file_scan(spark, data_dir), raw_rows(data_dir))


def test_monthly_silver(spark, data_dir):
    expected = [
        (2026, 3, date.day, *rest)
        for date, *rest in daily_totals(data_dir)
        if march(1) <= date <= march(31)
    ]
    assert_rows_equal(silver_month_from_files(spark, data_dir), expected)


def test_daily_silver(spark, data_dir):
    expected = [
        (2026, 3, 1, *row) for row in daily_totals(data_dir) if row[0] == march(1)
    ]
    assert_rows_equal(silver_single_day(spark, data_dir), expected)


def test_streaming_silver(spark, data_dir):
    assert_rows_equal(stream_files_to_silver(spark, data_dir), daily_totals(data_dir))


def test_file_health(spark, data_dir):
    def get_expected_health(file):
        body, lines = file["body"], lines_of(file["body"])
        if file["http_status"] >= 400 or body is None:
            return "not_served", None if body is None else len(body), None, None
        if lines is None:
            return (
                "damaged" if body.startswith(b"\x1f\x8b") else "not_gzip",
                len(body),
                None,
                None,
            )
        return (
            "ok" if lines else "empty",
            len(body),
            len(lines),
            sum(len(line) != 4 or "" in line for line in lines),
        )

    expected = [
        (file["url"], *get_expected_health(file))
        for file in read_table_rows(data_dir, "dump_files")
    ]
    assert_rows_equal(dump_file_health(spark, data_dir), expected)


@pytest.fixture
def lake(tmp_path):
    """Write two days of bronze files under a path that needs escaping. The truncated file is synthetic."""
    root = tmp_path / "my lake 100%"
    bodies = {
        dump_path(1, 0): gzip.compress(
            b"en Cat 5 0\nen.m Cat 7 0\nde Hund 3 0\nen Dog x 0\n"
        ),
        dump_path(1, 1): gzip.compress(b"en Cat 1000 0\n" * 1000)[:-4],
        dump_path(2, 0): gzip.compress(b"de Hund 3 0\n"),
    }
    for key, body in bodies.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body)
    return root


def test_corrupt_files_are_reported(spark, lake):
    scan = scan_dumps(spark, str(lake))
    assert (scan.files_seen, scan.files_read, scan.lines.count()) == (3, 2, 5)
    corrupt_files = build_month_from_files(
        str(lake), silver_table(spark, str(lake / "silver")), 2026, 3
    )
    assert len(corrupt_files) == 1 and corrupt_files[0].endswith(dump_path(1, 1))


def test_zero_byte_files_are_reported(spark, lake):
    (lake / dump_path(2, 1)).touch()
    scan = scan_dumps(spark, str(lake))
    assert (scan.files_seen, scan.files_read, scan.lines.count()) == (4, 2, 5)
    assert any(path.endswith(dump_path(2, 1)) for path in scan.damaged_files)
    (reported_path,) = report_zero_byte_dumps(spark, str(lake))
    assert unquote(reported_path).endswith(dump_path(2, 1))


@pytest.mark.parametrize("max_named", [1, 2])
def test_scanned_lines_are_independent_of_corrupt_file_report_limit(
    spark, lake, monkeypatch, max_named
):
    monkeypatch.setattr("pagetide.sources.dumps.MAX_NAMED_FILES", max_named)
    (lake / dump_path(2, 1)).touch()
    # Synthetic file with a byte-order mark, mixed line endings (CRLF, CR, LF) and an invalid UTF-8 byte.
    (lake / dump_path(2, 2)).write_bytes(
        gzip.compress(b"\xef\xbb\xbfen A 1\r\nen B\xff 2\r\r \n\xef\xbb\xbfen C")
    )
    scan = scan_dumps(spark, str(lake))
    assert (scan.files_seen, scan.files_read, len(scan.damaged_files)) == (
        5,
        3,
        max_named,
    )
    expected = [
        ("en", "Cat"),
        ("en.m", "Cat"),
        ("en", "Dog"),
        ("en", "A"),
        ("en", "B\ufffd"),
        ("\ufeffen", "C"),
    ]
    assert_rows_equal(
        scan.lines.filter("domain_code <> 'de'").select("domain_code", "page_title"),
        expected,
    )


def test_late_merge_is_noop_for_day_built_from_files(spark, lake):
    silver = silver_table(spark, str(lake / "silver"))
    build_day_from_files(str(lake), silver, 2026, 3, 1)
    late_df = create_dataframe(
        spark, [(1, dump_path(1), "en", "Cat", "5", "0", at(4))], "hourly_views"
    )
    assert merge_late_lines(late_df, silver).isEmpty()


def test_lines_are_counted_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr("pagetide.sources.dumps.READ_BYTES", 5)
    rng = random.Random(3)
    tokens = [b"a b c d", b"a", b" ", b"\n", b"\n", b"\r", b"\t", b"\f"]
    bodies = [
        gzip.compress(b"".join(rng.choices(tokens, k=count))) for count in range(150)
    ]
    health_df = check_file_health(
        create_dataframe(
            spark,
            [(str(n), 200, None, body) for n, body in enumerate(bodies)],
            "dump_files",
        )
    )
    expected = [
        (str(n), len(lines), sum(len(line) != 4 or "" in line for line in lines))
        for n, lines in enumerate(map(lines_of, bodies))
    ]
    assert_rows_equal(
        health_df.select("url", "line_count", "malformed_lines"), expected
    )


def test_day_report(spark, lake):
    silver = silver_table(spark, str(lake / "silver"))
    first, second, third = (
        build_day_from_files(str(lake), silver, 2026, 3, day) for day in (1, 2, 3)
    )
    assert (
        first.raw_rows,
        first.kept_rows,
        first.silver_rows,
        len(first.damaged_files),
    ) == (4, 3, 2, 1)
    assert (len(first.raw_sample), len(first.kept_sample), first.most_viewed) == (
        4,
        3,
        [("Cat", 12), ("Dog", None)],
    )
    assert (second.raw_rows, second.kept_rows, third.raw_rows) == (1, 0, 0)
    assert_rows_equal(
        silver.read(), [(2026, 3, 1, "Cat", 12), (2026, 3, 1, "Dog", None)]
    )


def test_bronze_rows_are_written_as_gzipped_plain_text(spark, tmp_path):
    rows = [
        (1, "b/year=2026/month=3/day=5/x.gz", "en", '"Open', None, "0", at(5)),
        (2, dump_path(5), "en", "Two words", "1", "0", at(5)),
        (3, "undated.gz", "en", "Cat", "1", "0", at(5)),
    ]
    assert (
        write_bronze_rows(create_dataframe(spark, rows, "hourly_views"), str(tmp_path))
        == 2
    )
    (file,) = tmp_path.glob("bronze/year=2026/month=03/day=05/*.gz")
    assert gzip.decompress(file.read_bytes()) == b'en "Open  0\n'
