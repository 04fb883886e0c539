"""Longest common subsequence (LCS) of two integer sequences, computed in linear space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    common = set(left).intersection(right)
    indices = [i for i, item in enumerate(left) if item in common]
    filtered = [left[i] for i in indices], [item for item in right if item in common]
    return {indices[i] for i in _align_hirschberg(*filtered, 0)}


def _align_hirschberg(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    """Yield the LCS indices in ``left``, shifted by ``offset``, using Hirschberg's algorithm.

    The common prefix and suffix are stripped first, since they usually cover most of the input.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    yield from range(offset + len(left) - suffix_len, offset + len(left))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        split = int(
            np.argmax(
                _compute_lcs_lengths(left[:mid], right)
                + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        yield from _align_hirschberg(left[:mid], right[:split], offset)
        yield from _align_hirschberg(left[mid:], right[split:], offset + mid)


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Compute the LCS length of ``left`` with each prefix of ``right``."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_array == item))
        )
    return lengths
