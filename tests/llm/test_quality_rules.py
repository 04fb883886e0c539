"""Tests for the quality rules, using reference metrics, per-line cases and the sample dataset's labels."""

import re
from collections import Counter

from pyspark.sql import functions as F

from pagetide.llm.quality_rules import QualityRules, apply_quality_rules, quality_report
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    make_prose,
    uses_python_udf,
    make_vocabulary,
    with_extra_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows

# Synthetic lines mapped to the rule each one violates (None if the line is valid).
LABELED_LINES = {
    "Home | News | Sport | Contact": "navigation",
    "« Back to top": "navigation",
    "This site uses cookies to count visits.": "boilerplate",
    "buy### now$$$ cheap%%%.": "symbols",
    "THIS IS THE BEST OFFER EVER.": "shouting",
    "wow!! such!! offer!! here!!": "shouting",
    "go go go to to to it.": "stutter",
    "red green blue yellow": "unpunctuated",
    "Since a > b, the sum is $5 more.": None,
    "It is a very very long and winding road. Source": None,
    "这是一个句子。": None,
}


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_and_filtering_agrees_with_labels(
    spark, sample, tmp_path
):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ] + edge_case_texts()
    texts += enumerate(
        [
            "a a a",
            "a a a a",
            "a b c x a b c a b",
            "a b a b",
            "x\n\nx\n \n \nx \n1\n\n1",
        ],
        start=-100,
    )
    report = quality_report(spark, write_corpus(tmp_path, texts))
    rows = report.collect()
    assert_rows_equal(
        [row[:7] for row in rows], [reference_quality_metrics(*text) for text in texts]
    )
    assert not any(row.kept and row.base_failed for row in rows)
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    correct = [
        row.kept == true_labels[row.doc_id]
        for row in rows
        if row.doc_id in true_labels and not row.base_failed
    ]
    assert sum(correct) >= 0.99 * len(correct)
    assert not uses_python_udf(report) and "Exchange" not in get_physical_plan(report)


def test_detects_each_line_rule_violation(spark):
    violations_df = documents(spark, enumerate(LABELED_LINES)).select(
        "text", QualityRules().broken_by(F.col("text"))
    )
    assert dict(violations_df.collect()) == LABELED_LINES


def test_removes_invalid_and_duplicate_lines_but_keeps_blank_lines(spark):
    first = make_prose(1, 20)
    second = make_prose(2, 60)
    text = f"Home | News | Sport\n{first}\n\n \n\n{second}\n{first}\nAll rights reserved.\n"
    row = apply_quality_rules(documents(spark, [(1, text)])).first()
    assert row.kept and row.clean_text == f"{first}\n\n \n\n{second}\n"
    assert (row.n_removed_lines, row.broken_rules) == (3, ["boilerplate", "navigation"])


def test_filters_documents_at_threshold_boundaries(spark):
    def make_repetitive_text(n_unique_words):
        return (
            " ".join(
                make_vocabulary(1, 15)
                + make_vocabulary(1, 15)
                + make_vocabulary(2, n_unique_words)
            )
            + "."
        )

    clean_line = " ".join(make_vocabulary(3, 100))[:599] + "."
    texts = [
        make_prose(1, 50),
        make_prose(1, 49),
        make_repetitive_text(30),
        make_repetitive_text(29),
        *(f"{clean_line}\n{'#' * n}" for n in (400, 401)),
    ]
    rows = (
        apply_quality_rules(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True, False] * 3


def test_handles_empty_input_and_column_name_collisions(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
    row = apply_quality_rules(
        with_extra_columns(
            documents(spark, [(1, make_prose(1))]), "kept n_words fields line"
        )
    ).first()
    assert (row.kept, row.n_words, row.fields, row.clean_text) == (
        True,
        120,
        "extra",
        make_prose(1),
    )
