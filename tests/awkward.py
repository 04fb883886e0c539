"""Small input tables covering edge cases. All values, including the corrupt files, are synthetic."""

from __future__ import annotations

import datetime
import gzip
import random

from tests.support import at, dump_path, march, silver_rows

BASE_URL = "https://dumps.example.org/pageviews"
MARCH_FOLDER = f"{BASE_URL}/2026/2026-03/"
MICROSECOND = datetime.timedelta(microseconds=1)

ARTICLES = [
    "Cat",
    "cat",
    "Dog",
    "",
    '"Open',
    "Back\\slash",
    "Ｚ",
    "𝔒",
    "special:x",
    "User_talk:Bo",
    "NULL",
    "nan",
]
ACCENTED = ["Caf%C3%A9", "Café", "cafe\u0301", "Caf%E9", "caf%E9"]
TITLE_VARIANTS = [*ACCENTED, "_A__b ", "A%20b", "A+b", "A%2Bb", "__", "é", "É", "5%"]
NON_ARTICLES = [
    "Special:X",
    "Talk:Cat",
    "Main_Page",
    "Main_Page_2",
    "-",
    "-x",
    None,
    "Two words",
    "Tab\tbed",
]
HUGE_COUNTS = ["2147483648", "9" * 20]
EDGE_CASE_COUNTS = [
    None,
    "",
    "x",
    "12.5",
    "1e3",
    "-3",
    "+4",
    "007",
    " 12 ",
    "\t5\n",
    "\x005",
    "٤٢",
    *HUGE_COUNTS,
    "0",
]
NON_NUMBERS = [None, "", "n/a", "NaN", "Infinity", "1e999", "1,250", "12d", "0x10"]
EDGE_CASE_NUMBERS = [*NON_NUMBERS, ".5", "5.", " 12 ", "-7", "-0.5", "1e2"]
EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2026-02-30",
    "2026-3-1",
    " 2026-03-01",
    "2026-03-02T23:59:59-08:00",
    "2024-02-29 x",
]
EDGE_CASE_PATHS = [
    "bronze/year=2026/month=3/day=5/pageviews-20260305-010000.gz",
    "bronze/year=2026/month=003/day=015/pageviews-20260315-013059.gz",
    "s3a://lake/bronze/year=2026/month=03/day=15/pageviews-20260314-230000.gz",
    "bronze/year=2026/month=02/day=29/pageviews-20260229-010000.gz",
    "bronze/year=2026/month=13/day=01/pageviews-20260301-240000.gz",
    "bronze/year=2025/month=03/day=15/pageviews-20260301-016100.gz",
    "bronze/year=2026/month=03/day=99999999999/PAGEVIEWS-20260301-010000.gz",
    "bronze/year=2026/month=03/day=02/pageviews-20260302-010000.gz.md5",
    "bronze/year=2026/month=03/unsorted/pageviews-20260308-020000.gz",
    "2026-03-01",
    "",
]


def _hourly_views(rng: random.Random) -> list[tuple]:
    rows = []
    for line_id in range(1500):
        day = rng.choice([0, 1, 2, 8, 15, 31, 32])
        hour = rng.choice([0, 1, 6, 7, 14, 23])
        path = (
            rng.choice(EDGE_CASE_PATHS) if rng.random() < 0.1 else dump_path(day, hour)
        )
        domain = rng.choice(
            ["en"] * 5 + ["en.m"] * 4 + ["de", "de.m", "media", "EN", "", None]
        )
        title = (
            "Cat" if rng.random() < 0.33 else rng.choice(ARTICLES * 2 + NON_ARTICLES)
        )
        count = (
            rng.choice(EDGE_CASE_COUNTS)
            if rng.random() < 0.2
            else str(rng.choice([1, 250, 499, 500, 1500]))
        )
        cutoffs = [at(day, hour + 3), at(day, hour + 24), at(day + 1, 6)]
        arrival_times = (
            [at(day, hour + 1)] * 6
            + cutoffs
            + [cutoff + MICROSECOND for cutoff in cutoffs]
            + [at(day + 9)]
        )
        line = (line_id, path, domain, title, count, rng.choice(["0", "0", "", None]))
        rows += [
            (*line, rng.choice(arrival_times))
            for _ in range(rng.choice([1, 1, 1, 2, 3]))
        ]
    return [*rows, (1500, dump_path(1), None, "", None, "", at(1, 1))]


def _daily_totals(rng: random.Random) -> list[tuple]:
    days = [day for day in [*range(-62, -56), *range(-12, 36)] if day not in (-3, 10)]
    view_counts = [
        None,
        0,
        -1,
        -3,
        1,
        1,
        250,
        499,
        500,
        500,
        1000,
        1000,
        1050,
        1250,
        3000,
    ]
    series = {
        title: {day: rng.choice(view_counts) for day in days if rng.random() < 0.8}
        for title in ARTICLES + TITLE_VARIANTS
    }
    series["Flat"] = dict.fromkeys(days, 700)
    series["Flat_twin"] = dict.fromkeys(days, 700)
    series["Once"] = {31: 10**12}
    series["Unread"] = {1: None, 2: None}
    series["Last_year"] = {-364: 900, 1: 1800}
    series["Step"] = {day: 40 if day < 15 else 4000 for day in days}
    series["Borderline"] = {day: 1000 if day == 20 else 10 for day in range(11, 21)}
    series["Layered"] = {
        day: {5: 10**9, 7: 10**6, 9: 10**3}.get(day, 10) for day in days
    }
    for i in range(30):
        peak_days = set(
            rng.sample(range(-11, 34, 2)[: rng.choice([6, 16])], rng.choice([3, 4, 5]))
        )
        if i % 3 == 0:
            peak_days = set(rng.sample(range(-11, 34, 2), rng.randint(9, 15)))
        series[f"Story_{i}"] = {
            day: 2500 if day in peak_days else rng.choice([100, 500]) for day in days
        }
    invalid_date_rows = [
        ("Cat", 9, 2026, 3, 0),
        ("Cat", 9, 2026, 2, 29),
        ("Dog", None, 2026, 13, 1),
        ("Lost", 9, 2026, 3, 101),
    ]
    return [*silver_rows(series), *invalid_date_rows, ("Cat", 9, 2026, 3, -1)]


def _dump_files() -> list[tuple]:
    valid_lines = (
        b"en Cat 5 0\nen.m Cat 7 0\nde Hund 3 0\nen Special:X 9 0\nen Dog 600 0\n"
    )
    edge_case_lines = (
        b'en "Open 8 0\r\nen Back\\slash 2 0\ren  4 0\n\n \t \nen Short\nen Long 2 0 more\nen Bad x 0\n'
        b"en\tTabs\t1\t0\n en 1 0\nen Caf\xc3\xa9 1 0\nen Caf\xe9 1 0\nen \xed\xa0\x80\xf0\x9f 1 0\n#en Hash 1 0\n"
        b"en Nul\x00 1 0\nen Line\xe2\x80\xa8Sep\x0b 1 0\n\xc2\xa0\nen Cat 5 0\nen Cat 5 0"
    )
    large_gzip = gzip.compress(
        b"".join(b"en Title_%d %d 0\n" % (n % 50, n) for n in range(40_000))
    )
    valid_gzip = gzip.compress(valid_lines)
    responses = [
        (200, valid_gzip),
        (200, gzip.compress(edge_case_lines)),
        (
            200,
            gzip.compress(b"en Spl") + gzip.compress(b"") + gzip.compress(b"it 3 0\n"),
        ),
        (200, gzip.compress(b"")),
        (200, gzip.compress(b"\n  \n")),
        (200, large_gzip),
        (200, large_gzip[:-9]),
        (200, valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]),
        (200, valid_gzip + b"trailing text"),
        (200, b"<html>Moved</html>"),
        (200, b"\x1f"),
        (200, b""),
        (200, None),
        (399, valid_gzip),
        (400, valid_gzip),
        (404, None),
    ]
    files = [
        (
            f"{MARCH_FOLDER}pageviews-20260301-{hour:02d}0000.gz",
            status,
            at(1, hour + 1) if hour != 4 else None,
            body,
        )
        for hour, (status, body) in enumerate(responses)
    ]
    extra_files = {
        f"{MARCH_FOLDER}pageviews-20260302-000000.gz": gzip.compress(
            b"en Dog 900 0\nen Cat 1 0\n"
        ),
        "https://mirror.example.org/pageviews-20260302-000000.gz": gzip.compress(
            b"en Dog 1200 0\n"
        ),
        "https://unserved.example.org/pageviews-20260302-000000.gz": None,
        f"{MARCH_FOLDER}pageviews-20260302-000000.gz.md5": valid_gzip,
        f"{MARCH_FOLDER}pageviews-20260332-000000.gz": valid_gzip,
        f"{BASE_URL}/2026/2026-04/pageviews-20260401-000000.gz": valid_gzip,
    }
    return files + [(url, 200, at(2), body) for url, body in extra_files.items()]


def _listing_pages() -> list[tuple]:
    hourly_links = "".join(
        f'<a href="pageviews-20260301-{hour:02d}0000.gz">file</a>\n'
        for hour in range(17, -1, -1)
    )
    edge_case_links = """
        <A HREF='../2026-03/pageviews-20260302-000000.gz'>up and down</A>
        <a title="a > b" href = pageviews&#45;20260302-000000.gz.md5>checksum</a>
        <a href="//mirror.example.org/pageviews-20260302-000000.gz">mirror</a>
        <a href="https://unserved.example.org/pageviews-20260302-000000.gz">gone</a>
        <a href="/pageviews/2026/2026-03/pageviews-20260332-000000.gz">no date</a>
        <!-- <a href="pageviews-20260303-000000.gz">comment</a> -->
        <script>document.write('<a href="pageviews-20260304-000000.gz">')</script>
        <a data-href="pageviews-20260305-000000.gz" href="notes.txt">pageviews-20260306-000000.gz</a>
        <link href="pageviews-20260307-000000.gz"><a href="PAGEVIEWS-20260308-000000.gz">case</a><a href>bare</a>
    """
    return [
        (MARCH_FOLDER, at(2), hourly_links),
        (MARCH_FOLDER, at(2), hourly_links),
        (MARCH_FOLDER, at(3), edge_case_links + hourly_links),
        (MARCH_FOLDER, at(4), None),
        (
            f"{BASE_URL}/2026/2026-04/",
            at(33),
            '<a href="./pageviews-20260401-000000.gz">',
        ),
    ]


def _upload_log(rng: random.Random, files: list[tuple]) -> list[tuple]:
    delays = [
        -MICROSECOND,
        datetime.timedelta(0),
        datetime.timedelta(seconds=59.999999),
        datetime.timedelta(hours=12),
    ]
    delays += [delays[-1] + MICROSECOND]
    attempts = [
        (
            url,
            (modified_at or at(1)) + rng.choice(delays),
            rng.choice(["ok", "ok", "OK", "failed", None]),
            None,
        )
        for url, _, modified_at, _ in files
        for _ in range(rng.choice([0, 1, 2, 5]))
    ]
    return [
        (attempt_id, *attempt)
        for attempt_id, attempt in enumerate(
            [*attempts, ("elsewhere", at(1), "ok", "a\nb")]
        )
    ]


def _dashboard_feed(rng: random.Random) -> list[tuple]:
    def random_number() -> str | None:
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.3
            else str(rng.choice([0, 5, 5, 1250]))
        )

    def random_date() -> str | None:
        return (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.2
            else str(march(rng.choice([1, 1, 2, 5])))
        )

    row_ids = rng.sample(range(-50, 5000), 400)
    titles = [*ARTICLES, *["Cat"] * 7, "Cat ", None]
    return [
        (row_id, rng.choice(titles), random_date(), random_number(), random_number())
        for row_id in row_ids
    ]


def _title_redirects() -> list[tuple]:
    chain = ["Step", *(f"Unseen_{i}" for i in range(17)), "Cat"]
    return [
        *((source, target, at(1)) for source, target in zip(chain, chain[1:])),
        *[("cat", "Cat", at(1))] * 2,
        ("Dog", "Cat", at(1)),
        ("Dog", None, at(2)),
        ("Flat", None, at(2)),
        ("Flat", "𝔒", at(2)),
        ("Flat", "Ｚ", at(2)),
        ("Once", "Once", at(1)),
        ("Story_1", "Story_2", at(1)),
        ("Story_2", "Story_3", at(1)),
        ("Story_3", "Story_2", at(1)),
        ("", "Nowhere", at(1)),
        ("nan", "", at(1)),
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    files = _dump_files()
    return {
        "hourly_views": _hourly_views(rng),
        "daily_totals": _daily_totals(rng),
        "dump_files": files,
        "listing_pages": _listing_pages(),
        "upload_log": _upload_log(rng, files),
        "dashboard_feed": _dashboard_feed(rng),
        "title_redirects": _title_redirects(),
        "traffic_labels": [
            ("Cat", 1, at(36)),
            ("Cat", 0, at(37)),
            ("Cat", None, at(43)),
            ("Dog", 0, at(42)),
            ("Dog", 1, at(42)),
            ("cat", 1, at(42) - MICROSECOND),
            ("Ｚ", None, at(36)),
            ("Nowhere", 1, at(36)),
        ],
        "site_codes": [
            ("en", "en", "desktop", "encyclopedia"),
            ("en.m", "en", "mobile", "encyclopedia"),
            ("de", "de", "desktop", "encyclopedia"),
            ("de.m", "de", "mobile", "encyclopedia"),
            ("media", None, "desktop", "media"),
            ("sv.b", "sv", "desktop", "books"),
        ],
    }
