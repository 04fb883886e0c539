"""Tests that fingerprint collision rates match the generalised (weighted) Jaccard similarity."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagetide.llm.fingerprints import (
    SLOT_DIGITS,
    SLOTS,
    estimate_jaccard_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    make_prose,
    uses_python_udf,
    with_extra_columns,
)
from tests.support import create_dataframe

PAIR_COUNT = 60


def generalised_jaccard(left, right):
    weights = [
        Counter({w: 1 + math.log(n) for w, n in Counter(words).items()})
        for words in (left, right)
    ]
    return (weights[0] & weights[1]).total() / (weights[0] | weights[1]).total()


def make_word_list_pair(kind, pair_id):
    """Build two word lists from a vocabulary unique to the pair, so that all pairs are sampled independently."""
    rng = random.Random(pair_id)
    words = [f"{kind}{pair_id}x{i}" for i in range(600)]
    return {
        "overlapping": (words[:400], words[200:]),
        "reweighted": (words[:50], words[:50] * 20),
        "single": (words[:1] * 2, words[:1] * 40),
        "drawn": (rng.choices(words[:80], k=300), rng.choices(words[:80], k=500)),
        "apart": (words[:300], words[300:]),
    }[kind]


def test_similarity_estimate_is_unbiased_with_binomial_variance(spark):
    kinds = ("overlapping", "reweighted", "single", "drawn", "apart")
    pairs = {
        (kind, pair_id): make_word_list_pair(kind, pair_id)
        for kind in kinds
        for pair_id in range(PAIR_COUNT)
    }
    rows = [
        (*key, side, " ".join(words))
        for key, pair in pairs.items()
        for side, words in enumerate(pair)
    ]
    texts_df = create_dataframe(
        spark, rows, "kind string, n int, side int, text string"
    )
    fingerprints_df = compute_weighted_fingerprints(texts_df, ["kind", "n", "side"])
    estimate_rows = (
        fingerprints_df.groupBy("kind", "n")
        .agg(estimate_jaccard_similarity(F.min("fingerprint"), F.max("fingerprint")))
        .collect()
    )
    for kind in kinds:
        estimates, exact_values = zip(
            *(
                (value, generalised_jaccard(*pairs[k, n]))
                for k, n, value in estimate_rows
                if k == kind
            )
        )
        errors = [estimate - exact for estimate, exact in zip(estimates, exact_values)]
        expected_stddev = math.sqrt(
            statistics.mean(exact_values) * (1 - statistics.mean(exact_values)) / SLOTS
        )
        assert (
            abs(statistics.mean(errors))
            <= 3.5 * expected_stddev / math.sqrt(PAIR_COUNT) + 0.001
        ), kind
        assert statistics.pstdev(errors) == pytest.approx(
            expected_stddev, rel=0.35, abs=0.003
        ), kind


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        *edge_case_texts(),
        (1, make_prose(9)),
        (2, make_prose(9).upper().replace(".", " !")),
    ]
    fingerprints_df = compute_weighted_fingerprints(
        with_extra_columns(
            documents(spark, texts), "entry text_hash fingerprint"
        ).repartition(3)
    )
    rows = fingerprints_df.collect()
    by_id = dict(rows)
    assert len(rows) == len(set(texts)) and {len(row.fingerprint) for row in rows} == {
        SLOTS * SLOT_DIGITS
    }
    assert by_id[-1] == by_id[-2] == by_id[-3] != by_id[-4]
    assert by_id[1] == by_id[2] == by_id[2**63 - 1] != by_id[-5]
    assert not uses_python_udf(fingerprints_df)


def test_empty_input_returns_no_fingerprints(spark):
    assert compute_weighted_fingerprints(documents(spark, []), slots=4).collect() == []
