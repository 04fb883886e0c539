"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Packing is planned across the whole corpus. The histogram of piece lengths, which has at most ``capacity`` rows, is
converted into packing patterns, and each piece is then assigned to a pattern slot of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.expressions import integer_divide
from pagetide.llm.offsets import with_cumulative_offsets
from pagetide.llm.packing_plan import PackingPattern, plan_sequences
from pagetide.llm.tables import read_corpus
from pagetide.llm.tokens import tokenize_into_pieces
from pagetide.sources.storage import materialize

SEQUENCE_TOKENS = 2048
PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _build_placements(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build one row per pattern and piece length, with the rank range of its pieces and the first piece's position."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in Counter(lengths).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(PLACEMENT_COLUMNS)
        }
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and ``offset``, packing contiguously from 0.

    Only ``doc_id``, ``piece`` and ``length`` are required. Other columns are preserved, except that those with the
    output names are overwritten. Pieces of equal length are ordered by a hash of id and piece, so the result is
    deterministic. Duplicate rows and rows with a null id each get their own slot. Empty input produces no sequences.
    """
    pieces = materialize(pieces)
    patterns = plan_sequences(
        dict(pieces.groupBy("length").count().collect()), capacity
    )
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_placements(patterns))
    )

    hashed = pieces.select(
        "length", F.xxhash64("doc_id", "piece").alias("lot"), F.struct("*").alias("row")
    )
    ranked = with_cumulative_offsets(
        hashed, "length", ["lot", "row.doc_id", "row.piece"], F.lit(1), "rank"
    )
    slot_index = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.col("first_sequence") + integer_divide(slot_index, per_sequence),
        )
        .withField(
            "offset",
            F.col("first_offset") + slot_index % per_sequence * F.col("length"),
        )
    )
    in_rank_range = (slot_index >= 0) & (F.col("rank") < F.col("stop_rank"))
    return (
        ranked.join(placements, "length")
        .filter(in_rank_range)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``token_ids``, document ids and offsets in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def build_packing_manifest(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the packed pieces, replacing token ids with an ``ids_crc32`` checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(docs, capacity, tokenizer_path)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in sequences of 2,048 tokens."""
    return build_packing_manifest(read_corpus(spark, data_dir))
