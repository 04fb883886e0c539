"""Helpers for parsing dump file names, extracting download links and building bronze storage keys."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# An hourly dump is named pageviews-YYYYMMDD-HHMMSS.gz; group 1 captures YYYYMMDD.
DUMP_NAME_PATTERN = r"pageviews-([0-9]{8})-[0-9]{6}\.gz"

BRONZE_FOLDER = "bronze"


def build_listing_url(year: int, month: int, base_url: str = "") -> str:
    """Build the URL of a month's directory listing, or just its path suffix if ``base_url`` is empty."""
    return f"{base_url.rstrip('/')}/{year:04d}/{year:04d}-{month:02d}/"


def extract_dump_date_digits(url: Column) -> Column:
    """Extract the unvalidated YYYYMMDD string from a URL ending in a dump file name, or null for other URLs."""
    return F.nullif(F.regexp_extract(url, DUMP_NAME_PATTERN + r"\z", 1), F.lit(""))


def split_date_digits(date_digits: Column) -> dict[str, Column]:
    """Split YYYYMMDD into ``year``, ``month`` and ``day`` string columns."""
    return {
        "year": date_digits.substr(1, 4),
        "month": date_digits.substr(5, 2),
        "day": date_digits.substr(7, 2),
    }


def file_name(url: Column) -> Column:
    """Return the part of the URL after the last slash."""
    return F.substring_index(url, "/", -1)


def bronze_key(date_digits: Column, name: Column) -> Column:
    """``bronze/year=YYYY/month=MM/day=DD/<name>``; null if the digits are."""
    partition_dirs = (
        F.concat(F.lit(f"/{key}="), value)
        for key, value in split_date_digits(date_digits).items()
    )
    return F.concat(F.lit(BRONZE_FOLDER), *partition_dirs, F.lit("/"), name)


class _AnchorParser(HTMLParser):
    """HTML parser that collects anchor ``href`` values, ignoring comments and scripts."""

    def __init__(self) -> None:
        super().__init__()
        self.hrefs: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.hrefs.add(
                next((value for name, value in attrs if name == "href"), None) or ""
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a malformed ``<![`` section as a browser does; the standard parser would raise an error."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


def _resolve_url(page_url: str, href: str) -> str:
    """Resolve ``href`` against the page URL.

    A malformed URL is returned unchanged so that it is reported as a failed download.
    """
    try:
        return urljoin(page_url, href)
    except ValueError:
        return href


def _extract_page_links(page_url: str, html: str | None) -> list[dict[str, str]]:
    parser = _AnchorParser()
    parser.feed(html or "")
    matches = ((href, re.search(DUMP_NAME_PATTERN, href)) for href in parser.hrefs)
    return [
        {"url": _resolve_url(page_url, href), "digits": match[1]}
        for href, match in matches
        if match
    ]


def _extract_page_links_batch(page_urls: pd.Series, pages: pd.Series) -> pd.Series:
    return pd.Series(map(_extract_page_links, page_urls, pages), dtype=object)


def extract_dump_links(page_url: Column, html: Column) -> Column:
    """Extract a page's dump links as an array of structs with the absolute ``url`` and YYYYMMDD ``digits``."""
    return F.pandas_udf(
        _extract_page_links_batch, "array<struct<url: string, digits: string>>"
    )(page_url, html)
