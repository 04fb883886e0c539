"""Detect and redact credentials, using a trigram index to prefilter candidate documents for each rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.numbers import or_zero
from pagetide.llm.expressions import (
    find_all,
    let,
    null_to_empty,
    integer_divide,
    record,
    prefix_scan,
    get_unused_column_name,
    with_struct_fields,
)
from pagetide.llm.tables import read_corpus
from pagetide.llm.trigram_index import with_candidate_flags


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Capture group ``group`` holds the secret; it must be non-empty and end where the match ends. Matches are
    leftmost and non-overlapping, and those with a secret shorter than ``min_length`` are dropped afterwards.
    A span covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]{32,}=*)", 1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
)

RULES = BASE_RULES + FORMAT_RULES
PLACEHOLDER = "[REDACTED]"

# Report spans cover the whole assignment, including the name. Redaction keeps the name and masks only the value.
REPORT_RULES = (
    tuple(replace(rule, whole_match=True) for rule in BASE_RULES) + FORMAT_RULES
)

# Substring cost is linear in the start offset, so long texts are first split into chunks of this size.
CHUNK_CHARS = 1024


def _find_verified_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the secret spans for one rule. End offsets are the cumulative lengths of matches and preceding gaps."""
    segment_lengths = F.zip_with(
        F.split(text, rule.pattern),
        find_all(text, rule.pattern),
        lambda gap, match: F.length(gap) + F.length(match),
    )
    spans = F.zip_with(
        prefix_scan(segment_lengths),
        find_all(text, rule.pattern, 0 if rule.whole_match else rule.group),
        lambda end, match: record(
            start=end - F.length(match),
            rank=F.lit(rank),
            end=end,
            kind=F.lit(rule.kind),
        ),
    )
    secrets = find_all(text, rule.pattern, rule.group)
    valid_spans = F.zip_with(
        spans,
        secrets,
        lambda span, secret: F.when(F.length(secret) >= rule.min_length, span),
    )
    return F.array_compact(valid_spans)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start offset, with ties broken by rule order. Spans from different rules may overlap.
    A rule with no required trigrams runs on every document.

    All rows are preserved, including duplicates and rows with a null or non-unique ``doc_id``. Null text has no
    secrets, and long texts are not truncated. Only an existing ``secrets`` column is overwritten.
    """
    text = null_to_empty("text")
    flags_col = get_unused_column_name(docs, "may_match")
    spans_by_rule = (
        F.when(
            F.col(flags_col)[rank] & text.rlike(rule.pattern),
            _find_verified_spans(text, rule, rank),
        )
        for rank, rule in enumerate(rules)
    )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
    secrets = F.transform(
        sorted_spans,
        lambda span: record(kind=span["kind"], start=span["start"], end=span["end"]),
    )
    flagged_df = with_candidate_flags(docs, [rule.pattern for rule in rules], flags_col)
    return with_struct_fields(flagged_df, record(secrets=secrets)).drop(flags_col)


def redact_text(
    text: Column, secrets: Column, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each run of adjacent or overlapping ``secrets`` with one placeholder. Null text stays null."""

    def replace_spans(parts: Column) -> Column:
        chunks = parts["pieces"]
        running_max_ends = parts["covered_to"]

        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                integer_divide(offset, CHUNK_CHARS).cast("int")
                for offset in (start, end)
            )
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.substr(chunk_text, start % CHUNK_CHARS + 1, end - start)

        def build_segment(secret: Column, i: Column) -> Column:
            prev_end = or_zero(F.get(running_max_ends, i - 1))
            is_run_start = (i == 0) | (secret["start"] > prev_end)
            return F.when(
                is_run_start,
                F.concat(slice_text(prev_end, secret["start"]), F.lit(placeholder)),
            )

        return F.concat_ws(
            "",
            F.transform(secrets, build_segment),
            F.substr(text, F.array_max(running_max_ends) + 1),
        )

    parts = record(
        pieces=find_all(text, f"(?s).{{1,{CHUNK_CHARS}}}+"),
        covered_to=prefix_scan(secrets["end"], F.greatest),
    )
    return F.when(F.size(secrets) > 0, let(parts, replace_spans)).otherwise(text)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the base kinds. Secret values are omitted."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus(spark, data_dir), REPORT_RULES).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
