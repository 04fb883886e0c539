"""Bloom filter for pruning rows that cannot match a set of keys, before the rest are shuffled for an exact match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.evaluation import computed_once
from pagetide.sources.storage import materialize

KEYS_PER_WORD = 6
BITS_PER_KEY = 3

# Caps the broadcast size. Exceeding the capacity raises the false positive rate but never causes false negatives.
MAX_WORDS = 2**21

_HASH = "_key_hash"
_WORD = "_word"
_BITS = "_bits"


class BloomFilter:
    """A blocked Bloom filter over all columns of ``keys``, in which each key sets a few bits of one 64-bit word."""

    def __init__(self, keys: DataFrame) -> None:
        self._hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in keys.schema)
        )
        hashes = materialize(keys.select(self._hash.alias(_HASH)))
        word_count = min(hashes.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        self._word = F.shiftrightunsigned(_HASH, 6 * BITS_PER_KEY) % word_count
        self._words = materialize(
            hashes.groupBy(self._word.alias(_WORD)).agg(
                F.bit_or(_key_bitmask()).alias(_BITS)
            )
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key (null-safe), plus some false positives. Equal keys get the same result."""
        return self._sifted(rows, True)

    def held_back(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``passed``: rows that definitely match no key."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        hashed = computed_once(rows, **{_HASH: self._hash})
        joined = hashed.join(
            F.broadcast(self._words), self._word == F.col(_WORD), "left"
        )
        might_contain = (
            F.col(_BITS).bitwiseAND(_key_bitmask()).eqNullSafe(_key_bitmask())
        )
        return joined.filter(might_contain if keep_matches else ~might_contain).drop(
            _HASH, _WORD, _BITS
        )


def _key_bitmask() -> Column:
    bit_positions = (
        F.shiftright(_HASH, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
