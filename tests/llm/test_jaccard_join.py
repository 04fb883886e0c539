"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest

from pagetide.llm import jaccard_join, shingles
from pagetide.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_components,
    find_near_duplicate_groups,
)
from pagetide.sources.tables import table_path
from pagetide.sql_definitions import sql_definition
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    make_prose,
    make_vocabulary,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows_equal


def brute_force_similarity_groups(texts, similarity):
    word_lists = [
        split_words((text or "").encode().lower().decode()) for _, text in texts
    ]
    width = similarity.width
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    groups = [{i} for i in range(len(texts))]
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= similarity.threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    group_doc_ids = [
        [texts[member][0] for member in group if texts[member][0] is not None]
        for group in groups
    ]
    return [
        (doc_id, len(shingle_set), min(member_ids, default=None))
        for (doc_id, _), shingle_set, member_ids in zip(
            texts, shingle_sets, group_doc_ids
        )
    ]


def apply_random_edits(words, rng, edit_count, replacement_words):
    words = list(words)
    for _ in range(edit_count):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.sample(
            replacement_words, rng.randint(0, 2)
        )
    return words


def generate_near_duplicate_texts(seed):
    """Generate very short texts and variously sized clusters near the similarity threshold, some with cumulative edits or a shared passage."""
    rng = random.Random(seed)
    replacement_words = make_vocabulary(0, 30)
    shared_passage = make_vocabulary(1, 50)
    word_lists = [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(1, 7)) for _ in range(60)
    ]
    for cluster_id, size in enumerate([2, 2, 3, 5, 9, 12, 30, 80]):
        words = make_vocabulary(100 + cluster_id, rng.randint(30, 90))
        for _ in range(size):
            word_lists.append(
                apply_random_edits(words, rng, rng.randint(0, 6), replacement_words)
            )
            words = word_lists[-1] if cluster_id % 3 == 0 else words
    word_lists += [
        shared_passage + make_vocabulary(200 + i, i // 2) for i in range(8, 60)
    ]
    return list(
        zip(rng.sample(range(10_000), len(word_lists)), map(" ".join, word_lists))
    )


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(2, Fraction(9, 10)), Similarity(1, Fraction(1, 2))],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr("pagetide.operators.meetings.TILE_MEMBERS", 7)
    monkeypatch.setattr(jaccard_join, "MOST_COPIED_TEXTS", 100)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 30_000)
    texts = generate_near_duplicate_texts(similarity.width) + edge_case_texts()
    docs_df = with_extra_columns(
        documents(spark, texts), "digest node size component copies first"
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs_df, similarity),
        brute_force_similarity_groups(texts, similarity),
    )


def test_sample_matches_sql_definition(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(
            sql_definition("near_duplicate_components")
        ).fetchall()
    assert_rows_equal(near_duplicate_components(spark, sample), expected)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    match_dfs = []
    original_candidates = jaccard_join._candidates
    monkeypatch.setattr(
        jaccard_join,
        "_candidates",
        lambda df, similarity: match_dfs.append(df)
        or original_candidates(df, similarity),
    )
    words = make_vocabulary(1, 100)
    texts = [
        (n, " ".join([*words[: n % 100], f"own{n}", *words[n % 100 + 1 :]]))
        for n in range(1500)
    ]
    assert find_near_duplicate_groups(documents(spark, texts)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(df.count() for df in match_dfs) < 100 * len(texts)


def test_prefix_extension_stops_before_frequent_shingle():
    def build_profile(frequencies):
        return Similarity().profile(np.arange(len(frequencies)), np.array(frequencies))

    assert build_profile([2] * 100)["matches"] == jaccard_join.MAX_MATCHES
    assert [
        build_profile([2] * n_rare + [10**6] * (100 - n_rare))["matches"]
        for n_rare in (26, 27, 29)
    ] == [1, 2, 4]
    assert build_profile([1] * 25 + [2] * 75)["prefix"] >= 1 and build_profile(
        [1] * 26 + [2] * 74
    ) == {"size": 100}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    words = make_vocabulary(1, 104)
    at_threshold = " ".join(words[:79])
    below_threshold = " ".join(words[26:])
    texts = [
        (5, " ".join(words)),
        (3, at_threshold),
        (4, below_threshold),
        (None, at_threshold),
        (6, ""),
        (7, None),
    ]
    texts += [
        (8, make_prose(8), "b"),
        (8, make_prose(8), "a"),
        (8, make_prose(9), "c"),
        (9, make_prose(9)),
        (None, make_prose(10)),
    ]
    docs_df = with_extra_columns(documents(spark, texts), "identity doc digest")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, None),
        (4, None),
        (6, None),
        (7, None),
        (8, "a"),
        (8, "c"),
        (None, None),
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "source"), expected)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts)),
        [(doc_id, 0, doc_id) for doc_id, _ in texts],
    )
