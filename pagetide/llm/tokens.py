"""Tokenize documents and split their token ids into pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from pagetide.llm.buffers import (
    build_binary_column,
    sizes_to_offsets,
    flatten_binary_column,
)
from pagetide.llm.expressions import null_to_empty

TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"

# Limits on worker memory: text encoded per batch, word cache size, and words per tokenizer call.
BATCH_BYTES = 4 * 2**20
REMEMBERED_BYTES = 64 * 2**20
WORDS_PER_CALL = 1000

# Trailing punctuation to split off, so each word is cached once rather than once per punctuation mark.
SPLIT_PUNCTUATION = ".,"


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file in the directory set by ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordCachingEncoder:
    """A tokenizer wrapper that caches token ids per word, which is several times faster on natural text.

    A plain byte-level tokenizer never merges a visible character with the whitespace after it, or a letter with
    punctuation, so splitting at those boundaries leaves the ids unchanged. Other tokenizers encode each text whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts_at_spaces = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or token.content.split() != [token.content]
                for token in added_tokens
            )
            and not any(
                punct in token.content
                for token in added_tokens
                for punct in SPLIT_PUNCTUATION
            )
        )
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._cuts_at_spaces:
            return flatten_binary_column(self._encoded(texts.to_pylist()), ID_TYPE)
        data, text_offsets = flatten_binary_column(texts, np.uint8)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = build_binary_column(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_binary_column(
            self._remembered(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _remembered(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each distinct word's token ids in the cache, encoding and caching any misses.

        A full cache evicts its newer half, since frequent words tend to be cached early.
        """
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known = self._known[: len(self._known) // 2]
        word_indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(distinct_words), bool)
        is_miss[hit_indices] = False
        new_words = distinct_words.filter(is_miss)
        word_batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            list(map(self._encoded_words, word_batches)), pa.binary()
        ).combine_chunks()
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        if len(new_words):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _encoded_words(self, words: pa.Array) -> pa.Array:
        """Encode without offset tracking, falling back to ``_encoded`` if token lengths do not align with words."""
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        word_offsets = flatten_binary_column(words, np.uint8)[1]
        id_offsets = np.searchsorted(token_offsets, word_offsets)
        if token_offsets[-1] == word_offsets[-1] and np.array_equal(
            token_offsets[id_offsets], word_offsets
        ):
            return build_binary_column(ids, id_offsets)
        return self._encoded(texts)

    def _encoded(self, texts: list[str]) -> pa.Array:
        """Return each text's token ids, encoding the texts independently in a single tokenizer call."""
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(texts) + 1)
        )
        return build_binary_column(np.array(encoding.ids, ID_TYPE), offsets)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split UTF-8 data into words.

    Splits fall at text boundaries, at spaces and line feeds after a visible character, and at ``SPLIT_PUNCTUATION``
    after a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] > 0x7F)) + 2
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], (0x80, 0x81, 0x9A, 0xC2)
    )
    for punct in SPLIT_PUNCTUATION.encode():
        before_punct = np.flatnonzero(data[1:] == punct)
        is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
            data[before_punct] <= ord("z")
        )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices with about ``BATCH_BYTES`` of text each."""
    byte_offsets = flatten_binary_column(batch["text"], np.uint8)[1][:-1]
    start_rows = np.unique(byte_offsets // BATCH_BYTES, return_index=True)[1]
    return (batch[start:stop] for start, stop in pairwise([*start_rows, len(batch)]))


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": start,
        "length": end - start,
    }
    return pa.record_batch(
        columns | {"token_ids": build_binary_column(ids, sizes_to_offsets(end - start))}
    )


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, tokenizer_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Each row has the ``doc_id``, the zero-based ``piece`` index, its
    ``start`` token offset in the document, its ``length`` and the ``token_ids`` as little-endian 32-bit integers.
    The tokenizer file is read on the driver.

    Null or empty text yields only ``end_id``. All rows are encoded, including duplicates and rows with a null id.
    Invalid UTF-8 bytes are replaced with U+FFFD. Other columns are ignored.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    # Python workers cache broadcast values, so an encoder stored there is reused by the worker's later tasks.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = WordCachingEncoder(
                tokenizer_bc.value["definition"]
            )
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in _split_batch(batch)
        ):
            ids, offsets = tokenizer_bc.value["encoder"].encode(sub_batch["text"])
            yield _build_piece_batch(
                sub_batch["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
                capacity,
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return texts.mapInArrow(encode_batches, PIECE_SCHEMA)
