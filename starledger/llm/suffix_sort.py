"""Sort selected suffixes of a byte string using polynomial hash comparisons.

Prefix hashes allow constant-time substring equality checks, so a binary search finds the longest common
prefix (LCP) of two suffixes. A bottom-up merge sort vectorises that comparison across all merges of a level.
The result is verified against the raw bytes, so a hash collision causes a retry rather than an incorrect order.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starledger.llm.arrays import mix64, bounds_to_parent_indices


def compute_powers(base: int, size: int) -> np.ndarray:
    """Return ``base ** 0`` through ``base ** (size - 1)``, modulo 2 ** 64."""
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


def prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return prefix hashes, where entry ``i`` sums ``data[j] * powers[j]`` over ``j < i``, modulo 2 ** 64."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, powers[: len(data)], out=hashes[1:])
    return np.cumsum(hashes, out=hashes)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bounds: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the strings ``data[start : start + length]`` and each one's LCP with its predecessor.

    ``bounds`` delimits groups of suffixes that are sorted independently, such as the buckets of an initial radix
    pass. The hash ``bases`` are tried in turn until one produces an order that passes byte-level verification.
    """
    data = np.concatenate([data, np.zeros(lengths.max() + 1, np.uint8)])
    for base in bases or (
        int(mix64(np.array([seed], np.uint64))[0]) | 1 for seed in count(1)
    ):
        suffixes = _HashedSuffixes(data, starts, lengths, base)
        order = suffixes.mergesort(bounds)
        lcp = suffixes.extension(order[:-1], order[1:])
        if suffixes.confirm(order, lcp, bounds):
            return order, np.concatenate([[0], lcp])
    raise ArithmeticError("Every hash base gave a collision")


class _HashedSuffixes:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        powers = compute_powers(base, len(data))
        self.sums = prefix_hashes(data, powers)
        self.origins = self.sums[starts]
        self.scales = powers[starts]

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, using a bitwise binary search."""
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        left_start = self.starts[left]
        right_start = self.starts[right]
        # Hashes depend on position, so scale each by the other substring's starting power before comparing.
        left_scale = self.scales[right]
        right_scale = self.scales[left]
        offset = self.origins[left] * left_scale - self.origins[right] * right_scale
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            probe = np.minimum(lcp + (1 << bit), max_lcp)
            equal = (
                self.sums[left_start + probe] * left_scale
                - self.sums[right_start + probe] * right_scale
                == offset
            )
            np.copyto(lcp, probe, where=equal)
        return lcp

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether ``left <= right`` for each suffix pair, based on what follows the common prefix."""
        is_smaller = (
            self.data[self.starts[left] + lcp] < self.data[self.starts[right] + lcp]
        )
        return (lcp == self.lengths[left]) | ((lcp < self.lengths[right]) & is_smaller)

    def mergesort(self, bounds: np.ndarray) -> np.ndarray:
        """Merge sort each group bottom-up, locating each right-run suffix in the left run by binary search."""
        order = np.arange(len(self.starts))
        index_in_group = order - bounds[bounds_to_parent_indices(bounds)]
        for level in range(int(index_in_group.max()).bit_length()):
            width = 1 << level
            in_right_run = (index_in_group & width) > 0
            right_indices = np.flatnonzero(in_right_run)
            left_run_starts = right_indices - (
                index_in_group[right_indices] & (2 * width - 1)
            )
            right = order[right_indices]
            rank_in_left = np.zeros(len(right_indices), np.int64)
            for bit in reversed(range(level + 1)):
                probe = np.minimum(rank_in_left + (1 << bit), width)
                left = order[left_run_starts + probe - 1]
                np.copyto(
                    rank_in_left,
                    probe,
                    where=self.in_order(left, right, self.extension(left, right)),
                )
            merged = np.full(len(order), -1)
            merged[right_indices - width + rank_in_left] = right
            merged[merged < 0] = order[~in_right_run]
            order = merged
        return order

    def confirm(self, order: np.ndarray, lcp: np.ndarray, bounds: np.ndarray) -> bool:
        """Check against the raw bytes that adjacent suffixes share ``lcp`` bytes and are sorted within each group."""
        width = int(self.lengths.max()) + 1
        prefixes = sliding_window_view(self.data, width)[self.starts[order]]
        mismatches = prefixes[:-1] != prefixes[1:]
        mismatches[:, -1] = True
        is_ordered = self.in_order(order[:-1], order[1:], lcp)
        is_ordered[bounds[1:-1] - 1] = True
        return bool((mismatches.argmax(axis=1) >= lcp).all() and is_ordered.all())
