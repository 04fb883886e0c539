"""Tests for the license scanner, using a naive phrase search as the reference and modified license notices."""

import re

import pytest

from pagetide.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, LicenseTemplate
from pagetide.llm.licenses import (
    TemplateIndex,
    compute_document_frequencies,
    license_report,
    scan_licenses,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    make_prose,
    uses_python_udf,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
LICENSE_MENTIONS = [
    "MIT License",
    "license mit",
    "cc by cc by, CC-BY\ncc_by; acc by, cc bye, ccé by",
    "GNU General Public and general public license, the gnu GNU general\tpublic LICENSE.",
    "apache apache license license apache 2 license MİT license",
    "public license",
    "mit license " * 3000,
]


def reference_license_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def detect_license_coverage(spark, texts):
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        {match.label: match.coverage for match in row.licenses if not match.is_name}
        for row in rows
    ]


def test_index_finds_all_license_family_mentions(spark, sample, tmp_path):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]
    texts += [*edge_case_texts(), *enumerate(LICENSE_MENTIONS, start=-100)]
    report = license_report(spark, write_corpus(tmp_path, texts))
    rows = report.collect()
    assert_rows_equal(
        [row[:6] for row in rows], [reference_license_matches(*text) for text in texts]
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )
    assert not uses_python_udf(report) and "Exchange" not in get_physical_plan(report)


def test_each_notice_matches_only_its_own_license(spark):
    texts = [
        f"{make_prose(1)}\n# {notice.text.upper()}\n{make_prose(2)}"
        for notice in NOTICE_TEMPLATES
    ]
    assert detect_license_coverage(spark, texts) == [
        {notice.label: 1.0} for notice in NOTICE_TEMPLATES
    ]


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    mit = next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit")
    # The modified notices are synthetic test data.
    replaced = mit.replace("associated documentation files", "other printed matter")
    extended = mit.replace("any person", "any natural or legal person")
    prefix_removed = mit.removeprefix("Permission is ")
    key_phrase_changed = mit.replace("free of charge", "for a fee")
    truncated = mit[:60] + " without restriction"
    coverages = detect_license_coverage(
        spark, [replaced, extended, prefix_removed, key_phrase_changed, truncated]
    )
    assert [coverage.get("mit") for coverage in coverages] == pytest.approx(
        [26 / 29, 1.0, 27 / 29, None, None]
    )


def test_indexes_only_words_with_low_document_frequency(spark):
    templates = [LicenseTemplate("made-up", "alpha beta gamma delta")]
    frequencies = compute_document_frequencies(
        documents(spark, [(1, "alpha Alpha gamma"), (2, "gamma alpha beta")]), templates
    )
    assert frequencies == {"alpha": 2, "gamma": 2, "beta": 1}
    assert TemplateIndex(templates, frequencies, 0.8).postings == {
        "delta": [-3],
        "beta": [-1],
    }


def test_handles_empty_input_and_column_name_collisions(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    docs = with_extra_columns(
        documents(spark, [(1, "CC BY-SA")]), "licenses word fields"
    )
    row = scan_licenses(docs, TEMPLATES).first()
    assert [match.label for match in row.licenses] == [
        "cc-by",
        "cc-by-sa",
    ] and row.word == row.fields == "extra"
