"""Pure-Python reference implementation that computes the download site's expected links and files."""

import hashlib
import html
import re
from collections import defaultdict
from urllib.parse import urljoin

from tests.support import read_table_rows

COMMENT_OR_SCRIPT = re.compile(r"<!--.*?-->|<script.*?</script>", re.DOTALL)
HREF = re.compile(
    r"""<a(?:"[^"]*"|[^>"])*?\shref\s*=\s*["']?([^"'\s>]+)""", re.IGNORECASE
)


def listed_links(data_dir: str, url_suffix: str = "") -> dict[tuple, list]:
    """Map each link's (URL, file name, year, month, day, storage key) to the fetch times of the pages listing it."""
    links = defaultdict(list)
    for page in read_table_rows(data_dir, "listing_pages"):
        for href in (
            HREF.findall(COMMENT_OR_SCRIPT.sub("", page["html"] or ""))
            if page["page_url"].endswith(url_suffix)
            else []
        ):
            url = urljoin(page["page_url"], html.unescape(href))
            if date_match := re.search(r"pageviews-(\d{4})(\d\d)(\d\d)-\d{6}\.gz", url):
                file_name = url.rpartition("/")[2]
                key = date_match.expand(r"bronze/year=\1/month=\2/day=\3/") + file_name
                links[(url, file_name, *date_match.groups(), key)].append(
                    page["fetched_at"]
                )
    return links


def served_bodies(data_dir: str) -> dict[str, bytes]:
    files = read_table_rows(data_dir, "dump_files")
    return {
        file["url"]: file["body"]
        for file in files
        if file["http_status"] < 400 and file["body"] is not None
    }


def expected_march_manifest(data_dir: str) -> list[tuple]:
    bodies = served_bodies(data_dir)
    return [
        (
            (
                url,
                key,
                "landed",
                len(bodies[url]),
                hashlib.sha256(bodies[url]).hexdigest(),
            )
            if url in bodies
            else (url, key, "failed", None, None)
        )
        for url, *_, key in sorted(listed_links(data_dir, "/2026/2026-03/"))
    ]
