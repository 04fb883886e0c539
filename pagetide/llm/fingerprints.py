"""Weighted MinHash document fingerprints using consistent weighted sampling.

Implements Ioffe's algorithm from "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Each slot
of a fingerprint samples one weighted term. Two texts match in a slot with probability equal to their generalised
Jaccard similarity: the sum of per-term minimum weights divided by the sum of per-term maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.expressions import (
    find_all,
    let,
    null_to_empty,
    array_indices,
    record,
    split_terms,
)
from pagetide.operators.evaluation import computed_once

SLOTS = 64

# Hex digits per slot. Different samples collide with probability 1 in 65,536.
SLOT_DIGITS = 4

# The minimum rank is exponentially distributed with the total weight as its rate. It exceeds this cutoff divided by
# the term count in fewer than 1 in e ** 12 slots, which is rarer than a collision. Terms guaranteed to rank above
# that threshold are pruned without computing logarithms.
RANK_CUTOFF = 12.0


def _compute_term_weights(text: Column) -> Column:
    """Return each distinct ``term`` hash, its ``weight`` of 1 + ln(occurrences), and the distinct count ``terms``."""

    def aggregate_runs(hashes: Column) -> Column:
        def build_entries(starts: Column) -> Column:
            def build_entry(start: Column, i: Column) -> Column:
                occurrences = F.coalesce(F.get(starts, i + 1), F.size(hashes)) - start
                return record(
                    term=F.get(hashes, start),
                    weight=1 + F.log(occurrences),
                    terms=F.size(starts),
                )

            return F.transform(starts, build_entry)

        run_starts = F.filter(
            array_indices(hashes),
            lambda i: ~F.get(hashes, i).eqNullSafe(F.get(hashes, i - 1)),
        )
        return let(run_starts, build_entries)

    return let(
        F.sort_array(F.transform(split_terms(text), lambda term: F.xxhash64(term))),
        aggregate_runs,
    )


def _compute_slot_ranks(terms: DataFrame, slots: int) -> DataFrame:
    """Compute each term's ``rank``, ``c / exp(r * (t - beta + 1))``, in each ``slot`` where it may be the minimum.

    ``r = -ln(u1 * u2)`` and ``c = -ln(u3 * u4)`` are Gamma(2, 1), and ``beta = -ln(u2) / r`` is uniform and
    independent of them. The step ``t = floor(ln(weight) / r + beta)`` is 0 whenever ``weight * u1 < 1``. Within a
    slot, the rank depends only on the term and step, so it also identifies the sample.
    """

    def hash_to_uniform(seed: Column, shift: int, bits: int) -> Column:
        return (
            F.shiftright(F.xxhash64(seed), shift).bitwiseAND(2**bits - 1) + 0.5
        ) * 2.0**-bits

    weight = F.col("weight")
    seed = F.col("term").bitwiseXOR(F.col("slot"))
    u1 = hash_to_uniform(seed, 32, 32)
    u2 = hash_to_uniform(F.bitwise_not(seed), 0, 32)
    u3 = hash_to_uniform(seed, 16, 16)
    u4 = hash_to_uniform(seed, 0, 16)
    r, c = -F.log(u1 * u2), -F.log(u3 * u4)
    step = F.floor(F.log(weight / u2) / r)
    is_first_step = weight * u1 < 1
    rank = c * u1 * F.when(is_first_step, 1.0).otherwise(F.pow(u1 * u2, step))
    rank_lower_bound = (
        (1 - u3 * u4) * u1 * F.when(is_first_step, 1.0).otherwise(u2 / weight)
    )
    return (
        terms.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
        .filter(
            F.col("term").isNull() | (rank_lower_bound * F.col("terms") < RANK_CUTOFF)
        )
        .withColumn("rank", F.explode(F.array(rank)))
    )


def compute_weighted_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), slots: int = SLOTS
) -> DataFrame:
    """Return the ``keys`` and a hex ``fingerprint`` of each document's full ``text``.

    Terms are lowercased words without ASCII punctuation. Sampling happens map-side, so only one row per document
    is shuffled. Spark's code generation handles up to about 90 slots; larger values are much slower.

    Identical texts have identical fingerprints, as do all texts without terms, including null. Keys may be null.
    Rows with the same keys and text are deduplicated. Other columns are ignored, regardless of their names.
    """
    text = null_to_empty("text")
    key_aliases = [f"key{i}" for i in range(len(keys))]
    texts = computed_once(
        docs.select(*keys, text).toDF(*key_aliases, "text"),
        text_hash=F.xxhash64("text"),
    )
    ranked_terms = _compute_slot_ranks(
        texts.select(
            *key_aliases,
            "text_hash",
            F.inline_outer(_compute_term_weights(F.col("text"))),
        ),
        slots,
    )
    min_ranks = F.array(
        *(F.expr(f"min(rank) FILTER (WHERE slot = {slot})") for slot in range(slots))
    )

    def hash_to_hex(rank: Column) -> Column:
        return F.lpad(
            F.hex(F.xxhash64(rank).bitwiseAND(16**SLOT_DIGITS - 1)), SLOT_DIGITS, "0"
        )

    fingerprint = F.lower(F.array_join(F.transform(min_ranks, hash_to_hex), ""))
    return (
        ranked_terms.groupBy(*key_aliases, "text_hash")
        .agg(fingerprint)
        .drop("text_hash")
        .toDF(*keys, "fingerprint")
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of slots in which two fingerprints match."""
    slots = (find_all(fingerprint, "." * SLOT_DIGITS) for fingerprint in (left, right))
    matches = F.filter(
        F.zip_with(*slots, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.array_size(matches) * SLOT_DIGITS / F.length(left)
