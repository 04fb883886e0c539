"""A trigram inverted index that prefilters candidate documents for regex search.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Both the index and the queries are
lowercased, so one index supports case-sensitive and case-insensitive patterns.

Posting lists are split into segments of 64 document IDs, each stored as a 64-bit bitmap. This spreads
high-frequency trigrams across tasks to avoid skew and reduces posting list intersection to a bitwise AND.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import or_zero
from pagetide.llm.expressions import find_all, null_to_empty, get_unused_column_name
from pagetide.sources.storage import materialize

# Expand a subpattern into its exact matches only while there are at most this many.
MAX_EXACT_STRINGS = 16

SEGMENT_BITS = 6


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR over trigrams and nested queries. A trigram matches if it occurs in the text."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


# The query for a pattern with no required trigrams; it matches every document.
MATCH_ALL = TrigramQuery(True, frozenset())

# The result of analyzing a subpattern: the exact set of strings it can match, or else a trigram query.
RegexInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies. Fall back to ``MATCH_ALL`` for Java-only regex syntax."""
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _joined(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = set(queries)
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts.discard(MATCH_ALL)
    return parts.pop() if len(parts) == 1 else TrigramQuery(needs_all, frozenset(parts))


def _to_query(known: RegexInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    minimal = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _joined(
        False,
        (
            TrigramQuery(True, frozenset(s[i : i + 3] for i in range(len(s) - 2)))
            for s in minimal
        ),
    )


def _analyze_sequence(elements: Iterable[tuple]) -> RegexInfo:
    conjuncts: list[RegexInfo] = []
    exact_strings = {""}
    for info in (_analyze_element(*element) for element in elements):
        if isinstance(info, TrigramQuery):
            conjuncts += [exact_strings, info]
            exact_strings = {""}
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _joined(True, map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternatives(alternatives: Sequence[RegexInfo]) -> RegexInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _joined(False, map(_to_query, alternatives))


def _analyze_element(opcode: int, operand: object) -> RegexInfo:
    match opcode, operand:
        case syntax.LITERAL, code_point if 0x20 <= code_point < 0x7F:
            return {chr(code_point).lower()}
        case syntax.IN, members:
            if (syntax.LITERAL, ord("[")) in members:
                raise re.error("Java may read this as a nested class")
            return _analyze_alternatives(
                [_analyze_element(*member) for member in members]
            )
        case syntax.BRANCH, (_, branches):
            return _analyze_alternatives(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyze_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if min_count:
                return _to_query(
                    _analyze_sequence(list(subpattern) * min(min_count, 3))
                )
            return (
                _analyze_alternatives([{""}, _analyze_sequence(subpattern)])
                if max_count == 1
                else MATCH_ALL
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _build_trie_pattern(strings: Collection[str]) -> str:
    """Build a trie-structured regex for equal-length strings, so a non-matching branch fails after one character."""
    if strings == [""]:
        return ""
    by_prefix = groupby(sorted(strings), key=lambda s: s[0])
    return f"(?:{'|'.join(re.escape(prefix) + _build_trie_pattern([s[1:] for s in group]) for prefix, group in by_prefix)})"


def _bitmap_position() -> tuple[Column, Column]:
    """Return a document's segment and bitmask. Colliding rows share trigrams, which only adds false positives."""
    numeric_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        numeric_id.bitwiseAND(2**SEGMENT_BITS - 1).cast("int"),
    )
    return F.shiftright(numeric_id, SEGMENT_BITS), mask


def build_trigram_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build posting lists for the given trigrams, with one ``documents`` bitmap per ``trigram`` and ``segment``."""
    segment, mask = _bitmap_position()
    # Prefilter with three character classes to reject most positions before evaluating the trie.
    prefilter = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*trigrams)
    )
    matches = F.array_distinct(
        find_all(
            F.lower(null_to_empty("text")),
            f"(?={prefilter})(?=({_build_trie_pattern(trigrams)}))",
            1,
        )
    )
    entries = docs.select(
        segment.alias("segment"), mask.alias("bit"), F.explode(matches).alias("trigram")
    )
    return entries.groupBy("trigram", "segment").agg(F.bit_or("bit").alias("documents"))


def _evaluate_query(query: TrigramQuery | str, postings: Column) -> Column:
    """Evaluate the query against a segment's postings map and return the bitmap of matching documents."""
    if isinstance(query, str):
        return or_zero(postings[query])
    bitmaps = [_evaluate_query(part, postings) for part in query.parts]
    return reduce(
        lambda acc, bitmap: (
            acc.bitwiseAND(bitmap) if query.needs_all else acc.bitwiseOR(bitmap)
        ),
        bitmaps,
    )


def with_candidate_flags(
    docs: DataFrame, patterns: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, an array with one flag per pattern that is false only if the index rules out a match."""
    queries = [build_trigram_query(pattern) for pattern in patterns]
    indexable = [query for query in queries if query != MATCH_ALL]
    if not indexable:
        return docs.withColumn(output_col, F.array_repeat(F.lit(True), len(queries)))

    join_key = get_unused_column_name(docs, "segment")
    hits_col = get_unused_column_name(docs, "hits")
    segments = (
        build_trigram_postings(
            docs, set().union(*(query.trigrams() for query in indexable))
        )
        .groupBy(F.col("segment").alias(join_key))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "documents"))).alias(
                "postings"
            )
        )
        .select(
            join_key,
            F.array(
                *(_evaluate_query(query, F.col("postings")) for query in indexable)
            ).alias(hits_col),
        )
    )
    # Materialize the candidate segments so Spark knows their size and broadcasts them only if they are small.
    segments = materialize(
        segments.filter(F.exists(hits_col, lambda bitmap: bitmap != 0))
    )

    segment, mask = _bitmap_position()
    flags = (
        (
            F.lit(True)
            if query == MATCH_ALL
            else or_zero(F.col(hits_col)[indexable.index(query)]).bitwiseAND(mask) != 0
        )
        for query in queries
    )
    return (
        docs.withColumn(join_key, segment)
        .join(segments, join_key, "left")
        .withColumn(output_col, F.array(*flags))
        .drop(join_key, hits_col)
    )
