"""License detection using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of each template word. The words with the highest inverse document
frequency are indexed with their template offsets. In the second pass, each indexed word in a document votes for
the position where its template would start. Positions with enough votes are verified against the full template
and its key phrases. The index is embedded in the query plan, so no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.expressions import (
    TERM_SEPARATORS,
    nested_literal,
    let,
    null_to_empty,
    array_indices,
    integer_divide,
    record,
    split_terms,
    with_struct_fields,
)
from pagetide.llm.license_templates import FAMILY_TEMPLATES, TEMPLATES, LicenseTemplate
from pagetide.llm.tables import read_corpus

# Matching postings required before a position is verified; templates under five words require fewer.
MIN_MATCHING_POSTINGS = 3

# Maximum number of positions that insertions or deletions may shift a word in a notice.
NOTICE_DRIFT = 3

# A name alone is weaker evidence than a notice: the text may only be mentioning the license.
NAME_SCORE = 0.5

TEMPLATE_TYPE = "struct<label string, words array<string>, phrases array<string>, needed int, votes int, drift int>"


def _tokenize_template(text: str) -> list[str]:
    return [word for word in re.split(TERM_SEPARATORS, text.lower()) if word]


def _tokenize_document() -> Column:
    return split_terms(null_to_empty("text"))


def compute_document_frequencies(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, int]:
    """Count the documents that contain each template word."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_template(template.text)}
    )
    matched_words = F.array_distinct(
        F.filter(_tokenize_document(), lambda word: word.isin(vocabulary))
    )
    return dict(
        docs.select(F.explode(matched_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )


class TemplateIndex:
    """Positional inverted index of each template's rarest words.

    If a template allows ``m`` missing words and requires ``v`` matching postings, its ``m + v`` rarest words are
    indexed. This leaves enough postings to find the template regardless of which words a document replaces.

    A candidate match is encoded as the integer ``start * len(templates) + template_id``. A posting is the
    candidate that its word would vote for at position 0 of a document.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        frequencies: Mapping[str, int],
        min_coverage: float,
    ) -> None:
        self.postings: dict[str, list[int]] = defaultdict(list)
        self._count = len(templates)
        entries = []
        for template_id, template in enumerate(templates):
            words = _tokenize_template(template.text)
            min_words = (
                math.ceil(min_coverage * len(words))
                if template.key_phrases
                else len(words)
            )
            min_votes = min(MIN_MATCHING_POSTINGS, math.ceil(min_words / 2))
            rarest = sorted(
                (frequencies.get(word, 0), offset) for offset, word in enumerate(words)
            )
            for _, offset in rarest[: len(words) - min_words + min_votes]:
                self.postings[words[offset]].append(template_id - offset * self._count)
            phrases = [
                f" {' '.join(_tokenize_template(phrase))} "
                for phrase in template.key_phrases or [template.text]
            ]
            drift = NOTICE_DRIFT if template.key_phrases else 0
            entries.append(
                dict(
                    label=template.label,
                    words=words,
                    phrases=phrases,
                    needed=min_words,
                    votes=min_votes,
                    drift=drift,
                )
            )
        self._templates = nested_literal(entries, f"array<{TEMPLATE_TYPE}>")

    def matches(self, words: Column) -> Column:
        """Return the verified matches in a document's words, ordered by start position."""
        results = F.transform(
            self._agreed_places(words),
            lambda candidate: self._verified(words, candidate),
        )
        return F.array_compact(results)

    def _number(self, candidate: Column) -> Column:
        return F.pmod(candidate, F.lit(self._count)).cast("int")

    def _agreed_places(self, words: Column) -> Column:
        postings = nested_literal(self.postings, "map<string, array<bigint>>")

        def get_votes(pos: Column) -> Column:
            return F.transform(
                postings[F.get(words, pos)],
                lambda posting: posting + pos.cast("long") * self._count,
            )

        def filter_by_min_votes(votes: Column) -> Column:
            def starts_qualifying_run(candidate: Column, pos: Column) -> Column:
                min_votes = F.get(self._templates, self._number(candidate))["votes"]
                return (F.get(votes, pos + min_votes - 1) == candidate) & ~F.get(
                    votes, pos - 1
                ).eqNullSafe(candidate)

            return F.filter(votes, starts_qualifying_run)

        hits = F.filter(
            array_indices(words),
            lambda pos: F.get(words, pos).isin(list(self.postings)),
        )
        return let(
            F.sort_array(F.flatten(F.transform(hits, get_votes))), filter_by_min_votes
        )

    def _verified(self, words: Column, candidate: Column) -> Column:
        start = integer_divide(candidate - self._number(candidate), self._count).cast(
            "int"
        )

        def match_template(template: Column) -> Column:
            length = F.size(template["words"])
            drift = template["drift"]

            def slice_with_drift(offset: Column, count: Column) -> Column:
                slice_start = F.greatest(offset - drift, F.lit(0))
                return F.slice(
                    words,
                    slice_start + 1,
                    F.greatest(offset + count + drift - slice_start, F.lit(0)),
                )

            passage = F.concat_ws(
                " ", F.lit(""), slice_with_drift(start, length), F.lit("")
            )
            has_key_phrases = F.forall(
                template["phrases"], lambda phrase: passage.contains(phrase)
            )
            matched_count = F.size(
                F.filter(
                    template["words"],
                    lambda w, pos: F.array_contains(
                        slice_with_drift(start + pos, F.lit(1)), w
                    ),
                )
            )
            details = record(
                label=template["label"],
                start=F.greatest(start, F.lit(0)).cast("long"),
                is_name=drift == 0,
                coverage=matched_count / length,
            )
            return F.when(
                has_key_phrases & (matched_count >= template["needed"]), details
            )

        return let(F.get(self._templates, self._number(candidate)), match_template)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, with each match's ``label``, ``start`` word, ``is_name`` and ``coverage``.

    Case and ASCII punctuation are ignored. Every occurrence of a name is reported. A notice must contain its key
    phrases and ``min_coverage`` of its words; one with insertions or deletions may match at several start positions.

    All rows are preserved, including duplicates and null ids. Null text has zero words, long texts are not truncated,
    and existing columns with the output names are overwritten. Matches with the same start are in template order.
    """
    index = TemplateIndex(
        templates, compute_document_frequencies(docs, templates), min_coverage
    )

    def scan_words(words: Column) -> Column:
        return record(n_words=F.size(words).cast("long"), licenses=index.matches(words))

    return with_struct_fields(docs, let(_tokenize_document(), scan_words))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's mentions of the four major license families, all matched labels and the best score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    all_matches = F.col("licenses")
    family_matches = F.filter(
        all_matches,
        lambda match: match["is_name"]
        & match["label"].isin([template.label for template in FAMILY_TEMPLATES]),
    )
    scores = F.transform(
        all_matches,
        lambda match: F.when(match["is_name"], NAME_SCORE).otherwise(match["coverage"]),
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )
