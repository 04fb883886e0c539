"""Tests comparing token chunks with tokenizer output, and sequence packing with its lower bound and naive best fit."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pagetide.llm import tokens
from pagetide.llm.packing import (
    assemble_sequences,
    pack,
    packed_documents,
    build_packing_manifest,
)
from pagetide.llm.packing_plan import pack_best_fit, plan_sequences
from pagetide.llm.tokens import (
    WordCachingEncoder,
    default_tokenizer_path,
    tokenize_into_pieces,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    make_prose,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, read_table_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def reference_document_chunks(tokenizer, doc_id, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
        start = max(end - capacity, 0)
        yield doc_id, chunk_index, start, end - start, np.array(
            ids[start:end], "<u4"
        ).tobytes()


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_encoder_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = WordCachingEncoder(reference_tokenizer.to_str())
    rng = random.Random(1)
    whitespace = [*" " * 6, *"\n\n\t\r\x1c\x85\xa0    　"]
    fragments = [
        *whitespace,
        "the",
        "'s",
        "'",
        "é",
        "à",
        "…",
        "😀",
        "12",
        ".",
        ",",
        "\0",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


def test_cached_words_are_reused_regardless_of_trailing_punctuation(
    monkeypatch, tokenizer
):
    encoder = WordCachingEncoder(tokenizer.to_str())
    text = "one two, two two."
    monkeypatch.setattr(encoder, "_encoded", pytest.fail)
    encoder.encode(pa.array(["one, two."]))
    monkeypatch.setattr(encoder, "_encoded_words", pytest.fail)
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
    assert encoder.encode(pa.array([""]))[0].tolist() == []


def test_multibyte_added_token_preserves_word_boundaries(tokenizer):
    extended = Tokenizer.from_str(tokenizer.to_str())
    texts = ["a«é» b c", "c b«é»"]
    extended.add_tokens(["«é»"])
    ids, offsets = WordCachingEncoder(extended.to_str()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        extended.encode(text).ids for text in texts
    ]


def test_sample_packing_is_contiguous_and_near_optimal(
    spark, sample, tmp_path, tokenizer
):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ] + edge_case_texts()
    texts += [(-count, " a" * count) for count in (2047, 2048, 4095)]
    rows = (
        packed_documents(spark, write_corpus(tmp_path, texts))
        .orderBy("offset")
        .collect()
    )
    chunks = (
        chunk
        for text in texts
        for chunk in reference_document_chunks(tokenizer, *text, 2048)
    )
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    seq_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) == 2048
        and len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 2048) + 1
    )


def test_sequence_assembly_preserves_token_ids_and_is_deterministic(
    spark, setting, tokenizer
):
    texts = [(n, make_prose(n, n)) for n in range(40)]
    chunks_df = with_extra_columns(
        tokenize_into_pieces(with_extra_columns(documents(spark, texts), "piece"), 32),
        "rank lot row offset",
    )
    sequences = sorted(assemble_sequences(pack(chunks_df, 32)).collect())
    actual = [
        (doc_id, bytes(row.token_ids[4 * start : 4 * stop]))
        for row in sequences
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 32])
    ]
    assert_rows_equal(
        actual,
        [
            (chunk[0], chunk[4])
            for text in texts
            for chunk in reference_document_chunks(tokenizer, *text, 32)
        ],
    )
    setting("spark.sql.shuffle.partitions", 3)
    assert (
        sorted(assemble_sequences(pack(chunks_df.repartition(5), 32)).collect())
        == sequences
    )


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 22: 6, 24: 6}
    assert (
        count_sequences(plan_sequences(counts, 100)),
        count_sequences(pack_best_fit(counts, 100)),
    ) == (9, 10)


@pytest.mark.parametrize("seed", range(20))
def test_plan_assigns_each_chunk_exactly_once_at_any_scale(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 300])
    max_count = rng.choice([1, 3, 10**12])
    counts = {
        rng.randint(1, capacity): rng.randint(1, max_count)
        for _ in range(rng.randint(1, 120))
    }
    patterns = plan_sequences(counts, capacity)
    assigned_counts = Counter()
    for lengths, repeats in patterns:
        assert 0 < sum(lengths) <= capacity and repeats > 0
        assigned_counts.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert assigned_counts == counts and len(patterns) <= 4 * capacity


def test_grouped_best_fit_matches_naive_best_fit():
    lengths = random.Random(1).choices(range(1, 50, 3), k=500)
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [free for free in free_capacities if free >= length]:
            free_capacities.remove(min(candidates))
        free_capacities.append(min(candidates, default=60) - length)
    actual = [
        60 - sum(lengths)
        for lengths, repeats in pack_best_fit(Counter(lengths), 60)
        for _ in range(repeats)
    ]
    assert sorted(actual) == sorted(free_capacities)


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert build_packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_sequences({9: 1}, 8)
