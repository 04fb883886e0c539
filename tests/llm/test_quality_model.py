"""Tests for the rule ensemble: held-out accuracy, label leakage, determinism and serialization."""

import math
import zlib

import pytest

from pagetide.llm.quality_model import (
    Condition,
    RuleEnsemble,
    Training,
    fit_rule_ensemble,
    quality_scores,
)
from pagetide.llm.tables import SCHEMAS
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    make_prose,
    uses_python_udf,
    with_extra_columns,
    write_corpus,
)
from tests.support import create_dataframe, read_table_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def labels(spark, qualities):
    return create_dataframe(
        spark,
        [(doc_id, quality, None) for doc_id, quality in qualities],
        SCHEMAS["labels"],
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ] + edge_case_texts()
    # Flip the held-out labels and add held-out duplicates so that flipped labels outnumber the training labels.
    unused_ids = (doc_id for doc_id in range(10**6, 10**7) if is_held_out(doc_id))
    duplicates = [
        (next(unused_ids), text, 1 - true_labels[doc_id])
        for doc_id, text in texts
        if doc_id in true_labels
    ]
    label_rows = [
        (doc_id, quality ^ is_held_out(doc_id), 0)
        for doc_id, quality in true_labels.items()
    ]
    label_rows += [(doc_id, quality, 0) for doc_id, _, quality in duplicates]
    scores = quality_scores(
        spark,
        write_corpus(
            tmp_path,
            texts + [duplicate[:2] for duplicate in duplicates],
            labels=label_rows,
        ),
    )
    rows = scores.collect()

    assert len(rows) == len(texts) + len(duplicates) and not uses_python_udf(scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(
        row.held_out == is_held_out(row.doc_id)
        for row in rows
        if row.doc_id is not None
    )
    for quality in (0, 1):
        correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == quality
        ]
        assert sum(correct) >= 0.93 * len(correct) > 0


def test_bounded_sample_yields_same_sparse_model_regardless_of_partitioning(spark):
    # The low-quality documents are synthetic test data.
    docs = documents(
        spark,
        [
            (n, make_prose(n) if n % 2 else make_prose(n).replace(" ", " | "))
            for n in range(200)
        ],
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(200)])
    settings = Training(max_examples=60, trees=6)
    model = fit_rule_ensemble(docs, labels_df, settings)
    assert 0 < len(model.weights) <= 20
    assert model == fit_rule_ensemble(
        with_extra_columns(docs.repartition(5), "label"),
        labels_df.repartition(3),
        settings,
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in model.score(docs).collect()
    )


def test_score_is_sigmoid_of_weighted_rule_sum(spark):
    is_long = Condition("log_words", True, 1.0)
    is_symbol_heavy = Condition("symbols_per_word", True, 0.5)
    model = RuleEnsemble(-1.0, {(is_long,): 3.0, (is_long, is_symbol_heavy): -6.0})
    docs = with_extra_columns(
        documents(spark, enumerate([None, "", "a b", "a# b", "a# b#"])),
        "log_words score doc",
    )
    rows = model.score(docs).orderBy("doc_id").collect()
    assert [math.log(row.score / (1 - row.score)) for row in rows] == pytest.approx(
        [-1, -1, 2, 2, -4]
    )
    assert {row.log_words for row in rows} == {"extra"}


def test_model_round_trips_through_json_and_rejects_sql_injection():
    rule = (Condition("log_words", True, 1 / 3), Condition("echo_share", False, 1e-20))
    model = RuleEnsemble(-0.1, {rule: math.pi, rule[:1]: -2.0})
    assert RuleEnsemble.from_json(model.to_json()) == model
    with pytest.raises(ValueError, match="name of a statistic"):
        RuleEnsemble.from_json(
            model.to_json().replace("echo_share", "length(doc.source)")
        )


@pytest.mark.parametrize(
    "qualities, share",
    [
        ([], 1 / 2),
        ([(1, 1), (1, 1), (2, None), (None, 0), (9, 0)], 2 / 3),
        ([(1, 1), (1, 0)], 1 / 2),
    ],
)
def test_score_falls_back_to_class_prior_without_training_signal(
    spark, qualities, share
):
    docs = documents(spark, [(1, make_prose(1)), (2, make_prose(2)), (None, "x")])
    model = fit_rule_ensemble(docs, labels(spark, qualities))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [share] * 3
    )
    assert model.score(documents(spark, [])).collect() == []
