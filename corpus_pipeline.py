"""Turn raw documents into packed training sequences: clean, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema and drop extra columns.
Empty input yields empty output. See each stage's operator for how nulls, duplicate rows and long texts are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.jaccard_join import drop_near_duplicates
from pagetide.llm.mixing import cycled_weights, plan_mix
from pagetide.llm.packing import build_packing_manifest
from pagetide.llm.quality_rules import apply_quality_rules
from pagetide.llm.secret_scan import redact_text, scan_secrets
from pagetide.llm.tables import read_corpus
from pagetide.session import cluster_session
from pagetide.sources.storage import save, create_scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return (
        docs.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def clean_and_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and remove their failing lines. Null and empty texts are dropped."""
    return _replace_text(apply_quality_rules(docs).filter("kept"), F.col("clean_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected secrets with placeholders, keeping every document."""
    return _replace_text(
        scan_secrets(docs), redact_text(F.col("text"), F.col("secrets"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources into shuffled shards. A document sampled twice yields two rows with the same ID."""
    return plan_mix(docs, cycled_weights()).apply(docs).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest that maps each chunk of each row to its position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", clean_and_filter),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next.

    Outputs go to new per-stage directories under ``output_dir``, which defaults to a scratch directory.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(cluster_session("pagetide-corpus"), arguments.data, arguments.output)
