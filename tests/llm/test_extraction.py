"""Tests for main-text extraction on synthetic pages with known articles, and for LCS alignment against the standard DP algorithm."""

import html
import random
import re

import pytest

from pagetide.llm.alignment import find_lcs_positions
from pagetide.llm.extraction import extract_main_text, page_texts
from pagetide.llm.html_lines import FURNITURE, parse_page_lines
from pagetide.llm.tables import SCHEMAS
from tests.llm.corpus import make_prose, with_extra_columns
from tests.support import assert_rows_equal, create_dataframe, read_table_rows

MARKUP_CASES = {
    "<p>a <b>b</b>c<br>d<br> <br>e<p>f &amp;amp; &lt;g&gt; &#233;&nbsp;\n h": [
        "a bc d",
        "e",
        "f &amp; <g> é h",
    ],
    '<script>var t="</p>";</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">1 < 2</p><!-- open': [
        "1 < 2"
    ],
    "<ul><li class=ad>x<li>one<li>two</ul><table><td>3<td>4</table></b>5": [
        "one",
        "two",
        "3",
        "4",
        "5",
    ],
    "<header>x</header><nav>x</nav><aside>x</aside><form>x</form><footer>x</footer><p hidden>x<p>kept": [
        "kept"
    ],
    "<body class=sidebar><div class='has-sidebar'>a<div id=comments><article>x</article></div>b": [
        "a",
        "b",
    ],
    "<article><header><h1>Title</h1><p>by x</header><p>a <button>x</button>b<svg/> c": [
        "Title",
        "a b c",
    ],
    "<form><div>x</div><main><article><a href=/a/>link</a></main></form><p><a>Home</a> <a>News</a>": [
        "link"
    ],
    "a&#" + "9" * 5000 + ";b&#xD800;": ["a\ufffdb\ufffd"],
    "<div>" * 20_000 + "deep" + "</b>" * 20_000 + "<a " * 20_000: ["deep"],
}


def unmarked_page(template_name, article):
    """Build a page whose markup does not distinguish boilerplate from article text."""
    first, *rest = article.split("\n")
    lines = [
        f"Welcome to {template_name}",
        first,
        f"Try {template_name} today",
        *rest,
        f"Made by {template_name}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def run_extraction(spark, pages):
    return extract_main_text(
        with_extra_columns(
            create_dataframe(spark, pages, SCHEMAS["pages"]),
            "host path lines text place",
        )
    )


@pytest.mark.parametrize("page", MARKUP_CASES, ids=lambda page: page[:20])
def test_parses_html_into_lines(page):
    assert [
        line.text for line in parse_page_lines(page) if line.zone != FURNITURE
    ] == MARKUP_CASES[page]


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        left, right = (
            rng.choices(range(rng.randint(1, 8)), k=rng.randint(0, 14))
            for _ in range(2)
        )
        lengths = [0] * (len(right) + 1)
        for left_item in left:
            prev_lengths = list(lengths)
            for i, right_item in enumerate(right):
                lengths[i + 1] = (
                    prev_lengths[i] + 1
                    if left_item == right_item
                    else max(prev_lengths[i + 1], lengths[i])
                )
        positions, remaining = find_lcs_positions(left, right), iter(right)
        assert len(positions) == lengths[-1] and all(
            left[i] in remaining for i in sorted(positions)
        )


def test_diffing_removes_section_templates_across_partition_boundaries(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    pages, expected = [], []
    for page_id in range(90):
        host = "hot" if page_id < 66 else f"site{page_id // 6}"
        section = ["news", "blog", "shop"][page_id % 3]
        url = f"https://{host}.example.org/{section}/{page_id}"
        text = make_prose(page_id).replace("\n", "\n\n")
        pages.append(
            (page_id, url, unmarked_page(f"{host} {section}", make_prose(page_id)))
        )
        expected.append((page_id, url, text, len(text), 3))
    assert_rows_equal(run_extraction(spark, pages), expected)


def test_duplicate_pages_retain_article_text(spark):
    article = make_prose(1, 20)
    other_article = make_prose(2, 20)
    page = unmarked_page("us", article)
    plain_page = f"<p>{article}"
    pages = [
        (1, "http://a.example.org/x/1", page),
        (1, "http://a.example.org/x/1", page),
        (2, "HTTPS://A.example.org/x/1?utm_source=feed#top", page),
        (3, "http://a.example.org/x/1/print", page),
        (4, "http://a.example.org/w", unmarked_page("us", other_article)),
        (5, "http://a.example.org/y", unmarked_page("us", other_article)),
        (6, "http://b.example.org/1", plain_page),
        (7, "http://b.example.org/2", plain_page),
    ]
    expected = [
        (page_id, other_article if page_id in (4, 5) else article)
        for page_id, *_ in pages
    ]
    assert_rows_equal(run_extraction(spark, pages).select("page_id", "text"), expected)


def test_removes_shared_divs_but_keeps_shared_paragraphs_inside_article(spark):
    layout = "<p>Teaser {0}<article><p>Quoted twice.<p>{1}<div class=k7>Tell a friend</div></article>"
    pages = [
        (n, f"http://example.org/{n}", layout.format(n, make_prose(n, 20)))
        for n in range(2)
    ]
    expected = [(n, f"Quoted twice.\n\n{make_prose(n, 20)}") for n in range(2)]
    assert_rows_equal(run_extraction(spark, pages).select("page_id", "text"), expected)


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=k1>{advert}</div><div class=k2><h1>{0}</h1><p>{1}<p>{2}</div><div class=k3>{comments}</div>",
        "<table><tr><td class=k1>{advert}<td><div><h1>{0}</h1></div><div>{1}</div><div>{2}</div></table>{comments}",
        "<main><section><h1><a>{0}</a></h1><p>{1}</section><div>{advert}</div><section><p>{2}</section>{comments}",
        "<h1>The Site</h1><h1>{0}</h1><article><p>{1}<p>{2}</article>{comments}",
    ],
)
def test_removes_unmarked_page_specific_ads_and_comments(spark, layout):
    pages, expected = [], []
    for n in range(3):
        blocks = [f"Headline {n}", make_prose(n, 20), make_prose(10 + n, 20)]
        comments = "".join(
            f"<div class=k4><b>Reader {n}</b><p>{make_prose(20 * k + n, 20)}</div>"
            for k in (1, 2, 3)
        )
        pages.append(
            (
                n,
                f"http://example.org/{n}",
                layout.format(*blocks, advert=make_prose(99 + n, 9), comments=comments),
            )
        )
        expected.append((n, "\n\n".join(blocks)))
    assert_rows_equal(run_extraction(spark, pages).select("page_id", "text"), expected)


def test_handles_edge_case_pages(spark):
    long_article = make_prose(3, 100_000)
    pages = [
        (1, None, "<nav>x</nav>alone"),
        (None, "no address", "<p>alone<p>too"),
        (2, "http://example.org/", None),
        (3, "http://example.org/a", ""),
        (4, "http://example.org/b/1", unmarked_page("us", long_article)),
        (5, "http://example.org/b/2", unmarked_page("us", "😀")),
    ]
    texts = ["alone", "alone\n\ntoo", "", "", long_article.replace("\n", "\n\n"), "😀"]
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert_rows_equal(run_extraction(spark, pages).drop("n_shared_lines"), expected)
    assert run_extraction(spark, []).collect() == []


def test_extracts_complete_articles_from_sample(spark, sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in read_table_rows(sample, "pages")
    ]
    assert_rows_equal(page_texts(spark, sample).select("page_id", "text"), expected)
