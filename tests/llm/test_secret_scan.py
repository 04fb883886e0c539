"""Tests comparing the secret scanner with a brute-force run of every rule on every text. All credentials are fake."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pagetide.llm.secret_scan import (
    PLACEHOLDER,
    RULES,
    SecretRule,
    redact_text,
    scan_secrets,
    secret_report,
)
from pagetide.llm.trigram_index import (
    MATCH_ALL,
    build_trigram_query,
    with_candidate_flags,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    make_prose,
    uses_python_udf,
    sha256,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, read_table_rows

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
BASE_CASES = [
    '😀 é Token = "' + "ab12" * 10 + '" and PassWd:abcdefghijkl, apikey=abcdefghijk',
    "token=secret = abcdefghijklmnop",
    "'API_KEY': 'x/y+z.1234-5678=' AKIA" + "Q" * 13 + " AKIAAKIA" + "7" * 16,
    "a" * 15 + "g" + "f" * 16 + "F" + "0" * 20,
    "toKen = abcdefghijklmnop",
    "😀" * 1023 + "\n" + ("é " + "c0" * 8) * 2000,
]
FORMAT_CASES = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "Z" * 36,
    "slack": "xoxb-" + "Z" * 12,
    "google": "AIza" + "Z" * 35,
    "stripe": "sk_live_" + "Z" * 16,
    "jwt": ".".join(["eyJ" + "Z" * 8] * 3),
    "bearer": "Bearer " + "Z" * 32,
    "url_password": "https://someone:made-up@example.org/",
}


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        holds(subquery, text) for subquery in query.parts
    )


def test_trigram_index_has_no_false_negatives(spark, sample, tmp_path):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ] + edge_case_texts()
    texts += [
        *enumerate(BASE_CASES, start=-100),
        (None, BASE_CASES[0]),
        (-6, BASE_CASES[2]),
        (-65, BASE_CASES[0]),
    ]
    expected = []
    for doc_id, text in texts:
        spans = ",".join(reference_secret_spans(text))
        expected.append(
            (
                doc_id,
                *(spans.count(kind) for kind, *_ in REFERENCE_RULES),
                sha256(spans),
                spans,
            )
        )
    report = secret_report(spark, write_corpus(tmp_path, texts))
    assert_rows_equal(report, expected)
    assert not uses_python_udf(report)


def test_reports_full_assignment_but_redacts_only_value(spark, tmp_path):
    texts = [(1, '😀 token = "0123456789abcdef" password: short')]
    spans = "assign:2:27,hex:11:27"
    assert_rows_equal(
        secret_report(spark, write_corpus(tmp_path, texts)),
        [(1, 1, 0, 1, sha256(spans), spans)],
    )
    redacted_df = scan_secrets(documents(spark, texts)).select(
        redact_text(F.col("text"), F.col("secrets"))
    )
    assert_rows_equal(redacted_df, [(f'😀 token = "{PLACEHOLDER}" password: short',)])


def test_detects_each_known_credential_format(spark):
    scanned_df = scan_secrets(
        documents(
            spark, enumerate(f"see {text} here" for text in FORMAT_CASES.values())
        )
    )
    kinds = scanned_df.orderBy("doc_id").select("secrets.kind").collect()
    assert [row.kind for row in kinds] == [[kind] for kind in FORMAT_CASES]


def test_only_rules_without_required_trigrams_run_on_clean_text(spark):
    docs = documents(
        spark, [(1, make_prose(1)), (2, "a TOKEN of thanks"), (3, "tok ken")]
    )
    rows = (
        with_candidate_flags(docs, [rule.pattern for rule in RULES], "flags")
        .orderBy("doc_id")
        .collect()
    )
    candidate_kinds = [
        [rule.kind for rule, flag in zip(RULES, row.flags) if flag] for row in rows
    ]
    assert candidate_kinds == [["hex"], ["assign", "hex"], ["hex"]]


@pytest.mark.parametrize(
    "pattern", [r"[0-9a-f]+", "abc|d", "(abc)*", r"\p{L}abc", "[x[y]]abc", "ab.c"]
)
@pytest.mark.filterwarnings("ignore:Possible nested set")
def test_patterns_without_required_trigrams_compile_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_matches_whenever_regex_matches():
    rng, n_selective = random.Random(1), 0
    atoms = [
        "a",
        "b",
        "C",
        "ab",
        "[ab]",
        "[^a]",
        ".",
        "(?:ab|bC|a)",
        "(?:abC|Cba)",
        "(?:a(?=b))",
    ]
    texts = ["".join(rng.choices("abC", k=9)) for _ in range(200)]
    for _ in range(400):
        pattern = "".join(
            rng.choice(atoms) + rng.choice(["", "", "", "?", "+", "*", "{2}"])
            for _ in range(4)
        )
        query = build_trigram_query(pattern)
        assert all(
            holds(query, text) for text in texts if re.search(pattern, text)
        ), pattern
        n_selective += query != MATCH_ALL
    assert n_selective > 100


def test_redaction_replaces_merged_secret_spans_and_preserves_other_text(spark):
    texts = [*BASE_CASES, *FORMAT_CASES.values(), "f" * 16, make_prose(1), "", None]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)))
    rows = scanned_df.withColumn(
        "clean", redact_text(F.col("text"), F.col("secrets"))
    ).collect()
    for row in rows:
        secret_positions = {
            pos for secret in row.secrets for pos in range(secret.start, secret.end)
        }
        masked_text = row.text and "".join(
            "\0" if pos in secret_positions else char
            for pos, char in enumerate(row.text)
        )
        assert row.clean == (masked_text and re.sub("\0+", PLACEHOLDER, masked_text))
        assert not reference_secret_spans(row.clean)


def test_handles_empty_input_and_column_name_collisions(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
    docs = with_extra_columns(
        documents(spark, [(1, "pin 1234")]), "segment hits may_match secrets trigram"
    )
    for rule in (SecretRule("pin", r"pin (\d+)", 1), SecretRule("pin", r"\d+")):
        row = scan_secrets(docs, [rule]).first()
        assert (
            row.secrets == [("pin", 4, 8)]
            and row.segment == row.hits == row.may_match == "extra"
        )
