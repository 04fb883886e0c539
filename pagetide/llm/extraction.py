"""Extract the main text of web pages by comparing each page with its nearest neighbour on the same site.

Pages with similar URLs share a template. Each host's paths are sorted, each page's lines are aligned with those of
the nearest other path, and the shared lines are removed. Markup heuristics cover what the comparison cannot:
boilerplate that varies between pages, such as adverts and comments, and hosts with only one page.

Neighbours are compared by outline: an array with one four-byte hash per line. The sort is distributed, so a host
can have any number of pages.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.llm.alignment import find_lcs_positions
from pagetide.llm.expressions import null_to_empty
from pagetide.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PLAIN,
    Line,
    parse_page_lines,
)
from pagetide.llm.tables import read_corpus
from pagetide.operators.ordering import with_row_numbers

URL_PARTS_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
TRACKING_PARAMETER_PATTERN = r"[?&](?:utm_\w+|ref|fbclid|gclid)=[^&]*"

# A neighbour sharing more than this fraction of a page's text may duplicate the article, not just the template.
MAX_TEMPLATE_SHARE = 0.5

# Minimum fraction of the text left after boilerplate removal that a region needs to qualify as the article.
MIN_ARTICLE_SHARE = 0.25

PAGES_PER_BATCH = 500


def _hash_lines(lines: list[Line]) -> array:
    return array("I", [zlib.crc32(line.text.encode()) for line in lines])


def _find_template_lines(
    lines: list[Line], path: str, neighbours: list[dict]
) -> set[int]:
    """Return the indices of the lines shared with the nearest neighbour, by longest common path prefix.

    If these cover most of the page, keep only those that the other neighbour also has. If they cover the whole
    page, the neighbours are duplicates and cannot identify the template, so return an empty set.
    """
    sorted_neighbours = sorted(
        neighbours,
        key=lambda n: (-len(os.path.commonprefix([path, n["path"]])), n["path"]),
    )
    lengths = [len(line.text) * (line.zone != FURNITURE) for line in lines]
    line_hashes, shared_indices = _hash_lines(lines), set(range(len(lines)))
    for neighbour in sorted_neighbours:
        shared_indices &= find_lcs_positions(
            line_hashes, array("I", neighbour["outline"])
        )
        if sum(lengths[i] for i in shared_indices) <= MAX_TEMPLATE_SHARE * sum(lengths):
            break
    return (
        shared_indices
        if sum(lengths[i] for i in shared_indices) < sum(lengths)
        else set()
    )


def _select_main_lines(lines: list[Line], shared_indices: set[int]) -> list[Line]:
    """Drop shared lines and boilerplate, then narrow the remainder to the headline and its article.

    Within a content zone, a shared line styled like the page's unique paragraphs is kept as a quotation.
    """
    content_styles = {
        line.style
        for i, line in enumerate(lines)
        if line.zone in (MAIN, ARTICLE) and i not in shared_indices
    }
    lengths = {
        i: len(line.text)
        for i, line in enumerate(lines)
        if line.zone != FURNITURE
        and (
            i not in shared_indices
            or (line.zone != PLAIN and line.style in content_styles)
        )
    }
    headline_indices = [i for i in lengths if lines[i].is_headline]
    headline_index = max(headline_indices, key=lambda i: lines[i].zone, default=None)
    min_chars = MIN_ARTICLE_SHARE * sum(lengths.values())

    article_indices = {i for i in lengths if lines[i].zone == ARTICLE}
    if (headline_index in article_indices and len(article_indices) > 2) or sum(
        map(lengths.get, article_indices - {headline_index})
    ) >= min_chars:
        return [
            lines[i] for i in lengths if i in article_indices or i == headline_index
        ]
    region_lengths = {
        i: length
        for i, length in lengths.items()
        if lines[i].zone != PLAIN or i == headline_index
    }
    if (
        sum(region_lengths.values()) - region_lengths.get(headline_index, 0)
        >= min_chars
    ):
        lengths = region_lengths
    if headline_index is None:
        return [lines[i] for i in lengths]
    styles = _find_article_styles(lines, lengths, headline_index)
    return [lines[i] for i in lengths if lines[i].style in styles]


def _find_article_styles(
    lines: list[Line], lengths: dict[int, int], headline_index: int
) -> set[int]:
    """Collect styles from the headline's containers, innermost first, until they cover enough non-headline text."""
    chars_by_style: Counter[int] = Counter()
    for i in lengths.keys() - {headline_index}:
        chars_by_style[lines[i].style] += lengths[i]
    depths = [-1, *(line.shared_depth for line in lines[1:]), -1]
    styles = {lines[headline_index].style}
    start = headline_index
    stop = headline_index + 1
    chars_needed = MIN_ARTICLE_SHARE * chars_by_style.total()
    while chars_needed > 0:
        depth, new_indices = max(depths[start], depths[stop]), [headline_index]
        while depths[start] >= depth:
            start -= 1
            new_indices.append(start)
        while depths[stop] >= depth:
            new_indices.append(stop)
            stop += 1
        new_styles = {lines[i].style for i in new_indices if i in lengths}
        styles |= new_styles
        chars_needed -= sum(chars_by_style.pop(style, 0) for style in new_styles)
    return styles


def _add_outline(page: dict) -> dict:
    return page | {"outline": _hash_lines(parse_page_lines(page["html"])).tobytes()}


def _compress_page(page: dict) -> dict:
    """Add the page's compressed lines, which are shuffled instead of its HTML and are about half the size."""
    return page | {
        "lines": zlib.compress(
            json.dumps(parse_page_lines(page["html"]), ensure_ascii=False).encode(), 1
        )
    }


def _extract_page_text(page: dict) -> dict:
    lines = [Line(*line) for line in json.loads(zlib.decompress(page["lines"]))]
    shared_indices = _find_template_lines(lines, page["path"], page["neighbours"] or [])
    text = "\n\n".join(line.text for line in _select_main_lines(lines, shared_indices))
    return page | {
        "text": text,
        "n_chars": len(text),
        "n_shared_lines": len(shared_indices),
    }


def _map_pages(
    pages: DataFrame,
    transform: Callable[[dict], dict],
    passthrough_columns: list[str],
    added_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each page, returning ``passthrough_columns`` and the columns in ``added_ddl``."""
    schema = StructType(
        [
            *(pages.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(added_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), PAGES_PER_BATCH):
                rows = batch.slice(offset, PAGES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [transform(row) for row in rows], arrow_schema
                )

    return pages.mapInArrow(transform_batches, schema)


def _find_neighbour_pages(pages: DataFrame) -> DataFrame:
    """Collect ``neighbours`` per ``host`` and ``path``: the host's previous and next paths with their outlines."""
    outlines = _map_pages(
        pages.select("host", "path", "html"),
        _add_outline,
        ["host", "path"],
        "outline binary",
    )
    deduplicated_outlines = outlines.groupBy("host", "path").agg(
        F.max("outline").alias("outline")
    )
    is_current_page = F.col("step") == 0
    return (
        with_row_numbers(deduplicated_outlines, [], place=["host", "path"])
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("host", (F.col("place") + F.col("step")).alias("seat"))
        .agg(
            F.max(F.when(is_current_page, F.col("path"))).alias("path"),
            F.collect_list(F.when(~is_current_page, F.struct("path", "outline"))).alias(
                "neighbours"
            ),
        )
        .drop("seat")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_shared_lines`` (template lines).

    The text consists of the retained blocks in page order, separated by blank lines. The HTML is parsed in full,
    however long or malformed. URLs that differ only in scheme, fragment or tracking parameters normalize to the same
    path, so two fetches of a page are never compared. Ties between neighbours go to the path that sorts first.

    Each input row produces one output row, including duplicates and rows with a null id. Null HTML produces empty
    text, and invalid UTF-8 is replaced with U+FFFD. A page whose URL has no host has no neighbours and is extracted
    using markup heuristics alone. Other columns are ignored.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    normalized_pages = pages.select(
        "page_id",
        "url",
        F.make_valid_utf8("html").alias("html"),
        F.lower(host).alias("host"),
        # Pages without a host never match in the join; a synthetic path spreads them across tasks to avoid skew.
        F.when(host == "", F.hex(F.xxhash64("page_id", "html")))
        .otherwise(F.regexp_replace(path, TRACKING_PARAMETER_PATTERN, ""))
        .alias("path"),
    )
    compressed_pages = _map_pages(
        normalized_pages,
        _compress_page,
        ["page_id", "url", "host", "path"],
        "lines binary",
    )
    pages_with_neighbours = compressed_pages.join(
        _find_neighbour_pages(normalized_pages.where(F.col("host") != "")),
        ["host", "path"],
        "left",
    )
    return _map_pages(
        pages_with_neighbours,
        _extract_page_text,
        ["page_id", "url"],
        "text string, n_chars bigint, n_shared_lines bigint",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table and extract the main text of every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
