"""Build each text's word shingle set, with document frequencies for ordering from rarest to most common.

Texts are hash-partitioned into small blocks. Each block pre-aggregates its shingle counts, shuffles them to buckets
that compute the global totals, and receives those totals back. Both directions use packed arrays of four bytes per
shingle, since one row per shingle would take several times the size of the corpus. Even a shingle that appears in
nearly every text costs only one entry per block.

Shingles are compared by a 64-bit hash but counted under a shorter key, so collisions can overcount but never
undercount: a shingle with a count of 1 is guaranteed not to appear in any other text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.llm.buffers import (
    build_binary_column,
    sizes_to_offsets,
    flatten_binary_column,
)

# Target bytes of text per block. A task needs about thirty times as much memory.
BLOCK_BYTES = 4 * 2**20

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps one text's distinct shingles and their document frequencies to the fields of its output row.
ShingleProfiler = Callable[[np.ndarray, np.ndarray], dict]


def build_shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.large_string()).combine_chunks())
    )
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    hashes = pd.util.hash_array(
        words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )[codes[is_word]]
    offsets = sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]

    # Zero-pad each text so that a short one still forms one full shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * HASH_MULTIPLIER + padded[
            shift : shift + len(shingles)
        ]
    starts = offsets[:-1] + np.arange(len(texts)) * (width - 1)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return [
        _sorted_unique(shingles[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _build_count_keys(shingle_sets: list[np.ndarray], buckets: int) -> np.ndarray:
    """Build each shingle's count key, with the bucket in the high bits and the in-bucket key in the low 32 bits."""
    return np.concatenate(shingle_sets) % (buckets << 32)


def _sum_bucket_counts(counts: pa.Table) -> pa.Table:
    """Sum one bucket's counts across all blocks and return the totals for each block's keys."""
    keys, offsets = flatten_binary_column(counts["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = (
        np.bincount(key_indices, flatten_binary_column(counts["counts"], np.uint32)[0])
        .clip(max=2**32 - 1)
        .astype(np.uint32)
    )
    return counts.select(["block", "bucket"]).append_column(
        "totals", build_binary_column(totals[key_indices], offsets)
    )


def profile_shingles(
    texts: DataFrame,
    text_bytes: int,
    width: int,
    profiler: ShingleProfiler,
    fields_ddl: str,
) -> DataFrame:
    """Return one row per distinct ``digest``, with a ``node`` id and the fields produced by ``profiler``.

    ``text_bytes`` is the approximate total size of ``text``, and ``fields_ddl`` is the profiler's output schema.
    """
    n_blocks = max(
        text_bytes // BLOCK_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    schema = StructType.fromDDL(f"digest binary, node bigint, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _build_count_keys(build_shingle_sets(block["text"], width), n_blocks),
            return_counts=True,
        )
        buckets, sizes = np.unique(keys >> 32, return_counts=True)
        packed = (
            build_binary_column(values.astype(np.uint32), sizes_to_offsets(sizes))
            for values in (keys, counts)
        )
        block_ids = pa.repeat(block["block"][0], len(buckets))
        return pa.table(
            [block_ids, buckets, *packed], ["block", "bucket", "keys", "counts"]
        )

    def profile_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block["text"], width)
        key_indices = np.unique(
            _build_count_keys(shingle_sets, n_blocks), return_inverse=True
        )[1]
        frequencies = flatten_binary_column(
            block_totals.sort_by("bucket")["totals"], np.uint32
        )[0][key_indices]
        spans = pairwise(sizes_to_offsets(list(map(len, shingle_sets))))
        first_node = block["block"][0].as_py() << 32
        rows = [
            {
                "digest": digest,
                "node": first_node + i,
                **profiler(shingles, frequencies[start:stop]),
            }
            for i, (digest, shingles, (start, stop)) in enumerate(
                zip(block["digest"].to_pylist(), shingle_sets, spans)
            )
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    # Both passes reuse the same shuffle output; hashing the texts twice is cheaper than storing the shingles.
    by_block = (
        texts.select(
            F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).alias("block"),
            "digest",
            "text",
        )
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    counts = by_block.applyInArrow(
        count_block_shingles, "block bigint, bucket bigint, keys binary, counts binary"
    )
    totals = counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, "block bigint, bucket bigint, totals binary"
    )
    return by_block.cogroup(totals.groupBy("block")).applyInArrow(profile_block, schema)
