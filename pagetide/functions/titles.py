"""Article traffic filters and title normalization."""

from __future__ import annotations

import operator
import unicodedata
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Domain codes of the English desktop and mobile sites.
DESKTOP_DOMAIN = "en"
MOBILE_DOMAIN = "en.m"

# Prefixes of non-article titles: other namespaces, the main page and the "-" placeholder.
NON_ARTICLE_PREFIXES = (
    "Special:",
    "File:",
    "Category:",
    "User:",
    "Talk:",
    "Wikipedia:",
    "Help:",
    "Portal:",
    "Draft:",
    "Main_Page",
    "-",
)


@dataclass(frozen=True)
class ArticleRules:
    """Allowed domains and rejected title prefixes. Both are matched case-sensitively."""

    domains: tuple[str, ...] = (DESKTOP_DOMAIN, MOBILE_DOMAIN)
    rejected_prefixes: tuple[str, ...] = NON_ARTICLE_PREFIXES

    def keeps_domain(self) -> Column:
        """Check whether ``domain_code`` is an allowed domain."""
        return F.col("domain_code").isin(*self.domains)

    def keeps_title(self) -> Column:
        """Check whether ``page_title`` is non-null and has no rejected prefix."""
        title = F.col("page_title")
        return reduce(
            operator.and_,
            (~title.startswith(p) for p in self.rejected_prefixes),
            title.isNotNull(),
        )

    def keeps_row(self) -> Column:
        """Check whether a bronze row is article traffic."""
        return self.keeps_domain() & self.keeps_title()

    def rejected_prefix(self) -> Column:
        """Return the rejected prefix that ``page_title`` starts with, or null if none matches."""
        matches = (
            F.when(F.col("page_title").startswith(p), p) for p in self.rejected_prefixes
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))


ENGLISH_ARTICLES = ArticleRules()


def _normalize_title(title: str) -> str:
    try:
        decoded = unquote_to_bytes(title).decode()
    except UnicodeDecodeError:
        decoded = title
    return unicodedata.normalize("NFC", decoded)


def _normalize_titles(titles: pd.Series) -> pd.Series:
    return titles.map(_normalize_title, na_action="ignore")


def canonical_title(title: Column) -> Column:
    """Normalize a title to its canonical spelling.

    Percent-decodes once, applies Unicode NFC, collapses spaces and underscores to single underscores, trims
    them from both ends and capitalizes a leading ASCII letter. Only titles with a percent sign or a
    non-ASCII character are passed to the pandas UDF.
    """
    udf_input = F.when(title.rlike(r"[%\P{ASCII}]"), title)
    normalized = F.coalesce(F.pandas_udf(_normalize_titles, "string")(udf_input), title)
    cleaned = F.btrim(F.regexp_replace(normalized, "[ _]+", "_"), F.lit("_"))
    first_char = F.substring(cleaned, 1, 1)
    return F.when(
        first_char.between("a", "z"),
        F.concat(F.upper(first_char), F.substr(cleaned, F.lit(2))),
    ).otherwise(cleaned)
