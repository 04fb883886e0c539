"""Command-line interface for the text operators. Each command reads one Parquet table and writes a new output."""

from __future__ import annotations

import argparse
import math
from argparse import Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm import packing
from pagetide.llm.chat import WindowBudget, build_chat_windows
from pagetide.llm.extraction import extract_main_text
from pagetide.llm.fingerprints import compute_weighted_fingerprints
from pagetide.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pagetide.llm.licenses import scan_licenses
from pagetide.llm.mixing import MixSettings, fixed_weights, plan_mix
from pagetide.llm.quality_model import RuleEnsemble, Training, fit_rule_ensemble
from pagetide.llm.quality_rules import QualityRules, apply_quality_rules
from pagetide.llm.secret_scan import redact_text, scan_secrets
from pagetide.llm.tokens import tokenize_into_pieces
from pagetide.session import cluster_session, local_session
from pagetide.sources.storage import Location, save


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of web pages."""
    return extract_main_text(pages)


def clean(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    checked_docs = apply_quality_rules(
        docs, QualityRules(min_words=args.min_words, max_lost_share=args.max_lost_share)
    )
    return _replace_text(checked_docs.filter("kept"), F.col("clean_text")).drop(
        "clean_text", "kept", "base_failed"
    )


def learn_quality(docs: DataFrame, args: Namespace) -> str:
    """Train a quality classifier on labelled documents and write its rules as JSON."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return fit_rule_ensemble(
        docs, labels, Training(max_examples=args.max_examples)
    ).to_json()


def score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents with a saved quality classifier and drop those below the minimum score."""
    model_path = Location(docs.sparkSession, args.model)
    if not model_path.exists():
        raise FileNotFoundError(f"There is no model at {model_path}")
    return (
        RuleEnsemble.from_json(model_path.read_text())
        .score(docs)
        .filter(F.col("score") >= args.min_score)
    )


def licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the licence names and notices found in each document."""
    return scan_licenses(docs)


def redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace secrets with a placeholder and record their types and offsets in the original text."""
    return _replace_text(
        scan_secrets(docs), redact_text(F.col("text"), F.col("secrets"))
    )


def group(docs: DataFrame, args: Namespace) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(docs, Similarity(args.width, args.threshold))


def deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per near-duplicate group."""
    return drop_near_duplicates(docs, Similarity(args.width, args.threshold))


def fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Fingerprint documents so that their weighted similarity can be estimated without the texts."""
    return compute_weighted_fingerprints(docs)


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mix sources into shuffled shards according to target weights."""
    settings = MixSettings(
        volume=args.volume, max_epochs=args.max_epochs, seed=args.seed
    )
    return plan_mix(
        docs, fixed_weights(dict(args.weights), args.other_weight), settings
    ).apply(docs)


def chat(turns: DataFrame, args: Namespace) -> DataFrame:
    """Format conversations as training windows with loss masks."""
    return build_chat_windows(
        turns, WindowBudget(tokens=args.tokens, history_tokens=args.history_tokens)
    )


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into sequences."""
    pieces = tokenize_into_pieces(docs, args.tokens, args.tokenizer, args.end_id)
    return packing.assemble_sequences(packing.pack(pieces, args.tokens))


def source_weight(text: str) -> tuple[str, float]:
    """Parse ``SOURCE=WEIGHT``, raising ``ValueError`` unless the weight is finite and non-negative."""
    source, weight = text.rsplit("=", 1)
    if not 0 <= float(weight) < math.inf:
        raise ValueError(f"{weight} is not a weight")
    return source, float(weight)


OPTIONS = {
    "--min-words": dict(
        type=int, default=QualityRules.min_words, help="shorter documents go"
    ),
    "--max-lost-share": dict(
        type=float,
        default=QualityRules.max_lost_share,
        help="documents that lose more text go",
    ),
    "--labels": dict(required=True, help="Parquet table of doc_id and quality, 0 or 1"),
    "--max-examples": dict(
        type=int, default=Training.max_examples, help="labelled documents to learn from"
    ),
    "--model": dict(required=True, help="file written by learn-quality"),
    "--min-score": dict(type=float, default=0.0, help="documents that score lower go"),
    "--width": dict(type=int, default=Similarity.width, help="words in a shingle"),
    "--threshold": dict(
        type=Fraction,
        default=Similarity.threshold,
        help="least Jaccard similarity of a link",
    ),
    "--weights": dict(
        type=source_weight, nargs="+", required=True, metavar="SOURCE=WEIGHT"
    ),
    "--other-weight": dict(
        type=float, default=0.0, help="weight of each source that is not named"
    ),
    "--volume": dict(
        type=float,
        default=MixSettings.volume,
        help="words of the mix per word of the corpus",
    ),
    "--max-epochs": dict(
        type=int,
        default=MixSettings.max_epochs,
        help="how often a document may be taken",
    ),
    "--seed": dict(type=int, default=MixSettings.seed),
    "--tokens": dict(
        type=int,
        default=packing.SEQUENCE_TOKENS,
        help="most tokens in a window or sequence",
    ),
    "--history-tokens": dict(
        type=int,
        default=WindowBudget.history_tokens,
        help="most tokens of repeated turns",
    ),
    "--tokenizer": dict(
        help="tokenizer file; by default the standard one in TOKENIZER_DIR"
    ),
    "--end-id": dict(type=int, default=0, help="token id that follows each document"),
}

COMMANDS: dict[Callable[[DataFrame, Namespace], DataFrame | str], str] = {
    extract: "",
    clean: "--min-words --max-lost-share",
    learn_quality: "--labels --max-examples",
    score: "--model --min-score",
    licenses: "",
    redact: "",
    group: "--width --threshold",
    deduplicate: "--width --threshold",
    fingerprint: "",
    mix: "--weights --other-weight --volume --max-epochs --seed",
    chat: "--tokens --history-tokens",
    pack: "--tokens --tokenizer --end-id",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using each function's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="pagetide.llm", description="Prepare text for training language models."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="path that does not exist yet")
        for name in options.split():
            subparser.add_argument(name, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An output that exists already is refused before any work is done."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = (
        local_session(args.local) if args.local else cluster_session("pagetide-text")
    )
    output_path = Location(spark, args.output)
    try:
        if output_path.exists():
            raise FileExistsError(f"{output_path} exists already; choose another path")
        result = args.job(spark.read.parquet(args.input), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if isinstance(result, str):
        output_path.write_text(result)
    else:
        save(result, args.output)
