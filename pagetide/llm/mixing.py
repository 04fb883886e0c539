"""Weighted mixing of sources into shuffled shards.

Each source is treated as a stream of documents in seeded random order, repeated per epoch and split into blocks
with a fixed word count. A document is assigned to the block containing its midpoint, so it is never split. The
source's target determines its block quota. A splitting tree distributes the quotas across shards. Each shard
samples its blocks through a permutation of the source's blocks, then shuffles its documents locally.

Planning uses only ids and sizes. Document text is shuffled only in ``MixPlan.apply``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.numbers import or_zero
from pagetide.llm.expressions import (
    nested_literal,
    null_to_empty,
    integer_divide,
    record,
    split_words,
)
from pagetide.llm.offsets import with_cumulative_offsets
from pagetide.llm.quota_tree import split_quotas
from pagetide.llm.tables import read_corpus
from pagetide.operators.ordering import with_row_numbers
from pagetide.sources.storage import materialize

# A prime larger than any quota, so that multiplying by it modulo the quota permutes the block indices.
PERMUTATION_PRIME = 5_700_357_409_661_599_291

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""
    return lambda sources: sources.withColumn(
        "weight",
        F.coalesce(
            nested_literal(dict(weights), "map<string, double>")[F.col("source")],
            F.lit(default_weight),
        ),
    )


def cycled_weights(weights: Sequence[float] = (3, 1, 2)) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_numbers(
            sources, [], place=[F.col("source").isNull(), "source"]
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight",
            F.get(nested_literal(list(weights), "array<double>"), weight_index),
        )

    return add_weights


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count, using each document at most ``max_epochs`` times.

    The shard count is the smallest power of two, at least ``min_shards``, that keeps shards within ``shard_words``.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 4096
    shard_words: int = 2**24
    min_shards: int = 64
    seed: int = 0

    def identity(self) -> Column:
        """Return the document key. Its ``lot`` field is a seeded hash that also orders documents within a source."""
        doc_hash = F.xxhash64(F.lit(self.seed), "doc_id", "text")
        return record(lot=doc_hash, doc_id=F.col("doc_id"), source=F.col("source"))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix, keyed by document ``identity``.

    ``documents`` holds each document's ``size``, its row count (``copies``), and its source's ``source_size`` and
    ``target``. ``draws`` has one row for each time a document is sampled, with the ``epoch`` and ``shard``.
    """

    documents: DataFrame
    draws: DataFrame
    settings: MixSettings

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with ``epoch`` and ``shard`` set, shuffled within each shard."""
        keyed_docs = docs.select(
            self.settings.identity().alias("identity"), F.struct("*").alias("doc")
        )
        return (
            keyed_docs.join(self.draws, "identity")
            .repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64("identity", "epoch"))
            .select(
                F.col("doc")
                .withField("epoch", F.col("epoch"))
                .withField("shard", F.col("shard"))
                .alias("doc")
            )
            .select("doc.*")
        )


def plan_mix(
    docs: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan which documents to sample, how many times and into which shards.

    The volume is allocated to sources by weight. Each source is capped at ``max_epochs``, with any excess
    redistributed to the others. A source's sampled word count is within half a document of its target. The plan
    is deterministic for the given rows and seed, regardless of row order or partitioning.

    A null source or ``doc_id`` is treated as a regular value. Null texts and texts without words are never sampled,
    and long texts are never truncated. Rows with the same id, source and text are sampled together as one document
    of their combined size. Other columns are ignored. Empty input produces an empty plan.
    """
    size = F.size(split_words(null_to_empty("text"))).cast("long")
    doc_sizes = docs.select(settings.identity().alias("identity"), size.alias("size"))
    unique_docs = materialize(
        doc_sizes.groupBy("identity", "size").agg(F.count("*").alias("copies"))
    )
    word_count = F.col("size") * F.col("copies")
    source_sizes = unique_docs.groupBy(F.col("identity.source").alias("source")).agg(
        F.sum(word_count).alias("source_size")
    )
    # Wrap the join key in a struct to make joins on source null-safe.
    sources = _with_targets(materialize(weighting(source_sizes)), settings).withColumn(
        "source", F.struct("source")
    )
    unique_docs = unique_docs.withColumn("source", F.struct("identity.source"))

    midpoint = (
        F.col("epoch") * F.col("source_size")
        + F.col("offset")
        + integer_divide(word_count, 2)
    )
    sampled = (
        with_cumulative_offsets(
            unique_docs.filter(word_count > 0),
            "source",
            ["identity.lot", "identity.doc_id"],
            word_count,
            "offset",
        )
        .join(sources, "source")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
        )
        .filter(midpoint + word_count % 2 / 2 < F.col("target"))
        .withColumn(
            "draw",
            _permute_block(
                integer_divide(midpoint, settings.block_words), settings.seed
            ),
        )
    )
    # The tree expands from a few rows to one per block. Without the hint, Spark would underestimate and broadcast it.
    draws = sampled.join(
        _assign_draws_to_shards(sources, settings).hint("merge"), ["source", "draw"]
    )
    documents = unique_docs.join(sources, "source").select(
        "identity", "size", "copies", "source_size", "target"
    )
    return MixPlan(documents, draws.select("identity", "epoch", "shard"), settings)


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute source targets by raising the words per unit weight until uncapped sources cover the remainder."""
    size = F.col("source_size")
    weight = F.col("weight")
    limit = size.cast("double") * settings.max_epochs
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = limit <= weight * words_per_weight
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size) * settings.volume - or_zero(F.sum(F.when(is_capped, limit))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
        prev_capped_count = capped_count
    target = F.least(weight * words_per_weight, limit)
    return sources.select(
        "source",
        size,
        target.alias("target"),
        F.ceil(target / settings.block_words).alias("blocks"),
    )


def _permute_block(block: Column, seed: int) -> Column:
    shifted = block.cast("decimal(18)") * PERMUTATION_PRIME + F.hash(
        F.lit(seed), "source"
    )
    return F.pmod(shifted, F.col("blocks")).cast("long")


def _assign_draws_to_shards(sources: DataFrame, settings: MixSettings) -> DataFrame:
    source_count, total_words = sources.agg(
        F.count("*"), or_zero(F.sum("target"))
    ).first()
    levels = (
        max(settings.min_shards, math.ceil(total_words / settings.shard_words)) - 1
    ).bit_length()
    draws = F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)
    return split_quotas(sources, source_count, levels, settings.seed).select(
        "source", "shard", F.explode(draws).alias("draw")
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count, source target and assigned shards for the default mix."""
    plan = plan_mix(read_corpus(spark, data_dir), cycled_weights())
    doc_shards = plan.draws.groupBy("identity").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    rows = plan.documents.join(doc_shards, "identity", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return rows.select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * or_zero(F.array_size("shards"))).alias("taken"),
        F.concat_ws(",", F.col("shards").cast("array<string>")).alias("shards"),
    )
