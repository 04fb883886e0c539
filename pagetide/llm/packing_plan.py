"""Plan sequence packing from a histogram of piece lengths.

Each pattern is repeated as often as the counts allow. The running time and the number of patterns therefore depend
on the capacity, not on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_TERMS = 3


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` used for ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class PieceInventory:
    """Counts of unassigned pieces, with an index of the sums of one, two and three available lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        # _ways[terms, total] counts the ordered tuples of ``terms`` available lengths that sum to ``total``.
        self._ways = np.zeros((MAX_TERMS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for terms in range(MAX_TERMS):
            self._ways[terms + 1] = np.convolve(self._ways[terms], self.counts > 0)[
                : capacity + 1
            ]

    def longest(self, limit: int, reserved: tuple[int, ...] = ()) -> int | None:
        """Return the longest available length up to ``limit``, excluding ``reserved`` pieces, or None."""
        lengths = np.flatnonzero(self.counts[: limit + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > reserved.count(length)
            ),
            None,
        )

    def repeats(self, lengths: tuple[int, ...]) -> int:
        """Return how many sequences with these lengths can be built from the remaining pieces."""
        return min(
            int(self.counts[length]) // count
            for length, count in Counter(lengths).items()
        )

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield available lengths summing to ``gap``, preferring fewer pieces and even splits to save short pieces."""
        return (
            lengths
            for terms in range(MAX_TERMS + 1)
            for lengths in self._sums(gap, terms)
        )

    def _sums(self, total: int, terms: int) -> Iterator[tuple[int, ...]]:
        if not self._ways[terms, total]:
            return
        if not terms:
            yield ()
            return
        candidates = np.flatnonzero(
            self._ways[1, : total + 1] * self._ways[terms - 1, total::-1]
        )
        for first in candidates[
            np.argsort(abs(candidates * terms - total), kind="stable")
        ].tolist():
            yield from ((first, *rest) for rest in self._sums(total - first, terms - 1))

    def remove(self, pattern: PackingPattern) -> None:
        """Remove a pattern's pieces, dropping any sums that use an exhausted length from the index."""
        for length, count in Counter(pattern.lengths).items():
            self.counts[length] -= count * pattern.repeats
            if not self.counts[length]:
                # Each row is a power of the same polynomial; remove this length's term using the binomial theorem.
                width = len(self.counts)
                shift1, shift2, shift3 = (
                    np.pad(self._ways, ((0, 0), (n * length, 0)))[:, :width]
                    for n in (1, 2, 3)
                )
                self._ways[1] -= shift1[0]
                self._ways[2] -= 2 * shift1[1] - shift2[0]
                self._ways[3] -= 3 * shift1[2] - 3 * shift2[1] + shift3[0]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover every piece once, using exact fills where possible and best fit for the rest."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    inventory = PieceInventory(counts, capacity)
    full_patterns = []
    residuals = {}
    while longest := inventory.longest(capacity):
        lengths = _find_exact_fill(inventory, capacity)
        pattern = PackingPattern(
            lengths or (longest,), inventory.repeats(lengths or (longest,))
        )
        inventory.remove(pattern)
        if lengths:
            full_patterns.append(pattern)
        else:
            residuals[longest] = pattern.repeats
    return full_patterns + pack_best_fit(residuals, capacity)


def _find_exact_fill(
    inventory: PieceInventory, capacity: int
) -> tuple[int, ...] | None:
    """Greedily select the longest pieces that fit until an indexed combination fills the remaining gap exactly."""
    selected: tuple[int, ...] = ()
    while longest := inventory.longest(capacity - sum(selected), selected):
        selected += (longest,)
        for complement in inventory.complements(capacity - sum(selected)):
            if inventory.repeats(selected + complement):
                return selected + complement
    return None


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, filling identical sequences as a batch."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(
        list, {capacity: [PackingPattern((), sum(counts.values()))]}
    )
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            gap = next(gap for gap in range(length, capacity + 1) if by_gap.get(gap))
            lengths, repeats = by_gap[gap].pop()
            per_sequence = min(gap // length, count)
            batch_size = min(repeats, count // per_sequence)
            by_gap[gap - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, batch_size)
            )
            if batch_size < repeats:
                by_gap[gap].append(PackingPattern(lengths, repeats - batch_size))
            count -= per_sequence * batch_size
    return [
        pattern
        for patterns in by_gap.values()
        for pattern in patterns
        if pattern.lengths
    ]
