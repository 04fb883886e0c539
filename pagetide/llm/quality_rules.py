"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.expressions import (
    count_matches,
    let,
    null_to_empty,
    record,
    total,
    with_struct_fields,
    split_words,
)
from pagetide.llm.tables import read_corpus

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"[.!?…。！？।؟]"
MENU_SEPARATORS = ("|", ">", "»", "›", "·", "•")

# Patterns for whole lines of site navigation and for boilerplate phrases around an article.
MENU_LINE_PATTERN = (
    r"(?i)^\W*+(home|menu|search|next|previous|back to top|skip to (main )?content|read more|share|print"
    r"|(log|sign) ?(in|out|up)|about us|contact us)\W*+$"
)
BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|privacy policy|cookie policy|uses? cookies|terms of (use|service)|enable javascript"
    r"|subscribe to our|lorem ipsum"
)

REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Document-level thresholds, followed by line-level thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4

    max_symbol_share: float = 0.1
    max_echo_share: float = 0.4
    max_unpunctuated_share: float = 0.5
    max_separator_share: float = 0.2
    small_print_chars: int = 200

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule a non-blank line violates, or null if it passes."""
        parts = record(
            words=F.array_remove(F.split(line, " "), ""), length=F.length(line)
        )
        return let(
            parts,
            lambda fields: self._first_broken(line, fields["words"], fields["length"]),
        )

    def _first_broken(self, line: Column, words: Column, length: Column) -> Column:
        def exceeds_threshold(
            matched_words: Column, min_count: int, max_share: float
        ) -> Column:
            return let(
                F.size(matched_words),
                lambda count: (count >= min_count)
                & (count > max_share * F.size(words)),
            )

        separators = F.filter(
            words,
            lambda word: (F.octet_length(word) <= 3) & word.isin(*MENU_SEPARATORS),
        )
        exclamations = F.filter(words, lambda word: word.endswith("!!"))
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i + 1)
        )
        is_all_caps = ~line.rlike(r"[\p{Ll}\p{Lo}]") & (
            count_matches(line, r"\p{Lu}+") >= 5
        )
        unpunctuated_chars = length - F.length(
            F.regexp_extract(line, f"(?s)^.*{SENTENCE_END_PATTERN}", 0)
        )
        return (
            F.when(
                exceeds_threshold(separators, 2, self.max_separator_share)
                | line.rlike(MENU_LINE_PATTERN),
                "navigation",
            )
            .when(
                (length <= self.small_print_chars) & line.rlike(BOILERPLATE_PATTERN),
                "boilerplate",
            )
            .when(
                count_matches(line, SYMBOL_PATTERN) > self.max_symbol_share * length,
                "symbols",
            )
            .when(
                is_all_caps
                | (
                    line.contains("!!")
                    & exceeds_threshold(exclamations, 3, self.max_echo_share)
                ),
                "shouting",
            )
            .when(
                exceeds_threshold(consecutive_repeats, 3, self.max_echo_share),
                "stutter",
            )
            .when(
                ~line.endswith(".")
                & (unpunctuated_chars > self.max_unpunctuated_share * length),
                "unpunctuated",
            )
        )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. Integers sort much faster than strings, so each n-gram is first packed
    into a long with its hash in the high 32 bits and its position in the low 32. Only n-grams with a duplicate hash
    are sorted again by text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(REPEAT_NGRAM_SIZE)]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda entry, i: key(entry).isin(
                    *(key(F.get(ordered, i + n)) for n in (-1, 1))
                ),
            )

        return let(F.sort_array(entries), keep_adjacent_duplicates)

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return record(text=F.concat_ws(" ", *get_ngram(pos)), at=pos)

    packed_hashes = F.transform(
        words,
        lambda _, pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos),
    )
    candidates = find_duplicates(packed_hashes, lambda packed: F.shiftright(packed, 32))
    duplicates = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda entry: entry["text"]
    )
    spans = F.transform(
        duplicates["at"],
        lambda pos: F.array(*(pos + offset for offset in range(REPEAT_NGRAM_SIZE))),
    )
    return F.size(F.array_distinct(F.flatten(spans))).cast("long")


def _compute_word_metrics(words: Column) -> Column:
    return record(
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_repeat_words=_count_repeated_words(words),
    )


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    # Replace each blank line with a unique sentinel (a newline plus its index) so it survives deduplication.
    distinct_lines = F.array_distinct(
        F.transform(
            lines,
            lambda line, i: F.when(line.rlike(r"\S"), line).otherwise(
                F.format_string("\n%d", i)
            ),
        )
    )

    def check_line(line: Column) -> Column:
        blank = record(
            line=F.get(lines, F.substr(line, F.lit(2)).cast("int")),
            rule=F.lit(None).cast("string"),
        )
        return F.when(line.startswith("\n"), blank).otherwise(
            record(line=line, rule=rules.broken_by(line))
        )

    def summarize_results(results: Column) -> Column:
        valid_lines = F.filter(results, lambda result: result["rule"].isNull())["line"]
        chars_before, chars_after = (
            total(F.transform(arr, lambda line: F.length(line)))
            for arr in (lines, valid_lines)
        )
        return record(
            n_dup_lines=(F.size(lines) - F.size(results)).cast("long"),
            n_removed_lines=(F.size(lines) - F.size(valid_lines)).cast("long"),
            broken_rules=F.sort_array(
                F.array_distinct(F.array_compact(results["rule"]))
            ),
            lost_share=F.coalesce(
                1 - F.try_divide(chars_after, chars_before), F.lit(0.0)
            ),
            clean_text=F.array_join(valid_lines, "\n"),
        )

    return let(F.transform(distinct_lines, check_line), summarize_results)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document, without a shuffle.

    A line is removed if it duplicates an earlier line or violates a line rule; blank lines are preserved.
    ``base_failed`` flags documents that are too short or consist mostly of repeated word trigrams. Other documents
    are kept unless ``lost_share``, the fraction of characters removed, is too high. Values equal to a threshold pass.

    All rows are preserved, including duplicates and rows with a null id. Null and empty texts have no words and are
    marked as rejected. Long texts are not truncated. Existing columns with the same names are overwritten.
    """
    text = null_to_empty("text")
    n_words = F.col("n_words")
    metrics_df = with_struct_fields(docs, let(split_words(text), _compute_word_metrics))
    cleaned_df = with_struct_fields(
        metrics_df, let(F.split(text, "\n"), lambda lines: _clean_lines(lines, rules))
    )
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return cleaned_df.withColumns(
        {
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "base_failed": base_failed,
            "kept": is_kept,
        }
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, along with the supporting metrics."""
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_share",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )
