"""Suffix arrays over word ids, built and searched within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes of a sequence, searchable by any suffix of the same sequence.

    ``ranks[k]`` ranks every suffix by its first ``2**k`` symbols. Each binary search step therefore
    compares two integers, and a longest common prefix (LCP) of any length takes logarithmic time.
    """

    starts: np.ndarray
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, symbols: np.ndarray, depth: int) -> SuffixArray:
        """Sort suffixes by more than ``depth`` symbols using prefix doubling (Manber and Myers).

        Every symbol must be less than ``len(symbols)``, and the last must be a unique sentinel.
        """
        size = len(symbols)
        starts = np.arange(size)
        ranks = [symbols.astype(np.int32)]
        tied, prefix_length = np.arange(size), 1
        while len(tied) and (prefix_length <= depth or prefix_length == 1):
            rank, suffixes = ranks[-1].copy(), starts[tied]
            keys = rank[suffixes].astype(np.int64) * size + rank.take(
                suffixes + prefix_length, mode="clip"
            )
            order = np.argsort(keys)
            starts[tied] = suffixes = suffixes[order]
            is_first = np.diff(keys[order], prepend=-1) != 0
            rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
            ranks.append(rank)
            tied = tied[~(is_first & np.append(is_first[1:], True))]
            prefix_length = prefix_length * 2
        return cls(starts, ranks)

    def where(self, mask: np.ndarray) -> SuffixArray:
        """Filter the suffix array to the start positions where ``mask`` is true."""
        return SuffixArray(self.starts[mask[self.starts]], self.ranks)

    def longest_matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of the longest prefix match for each query suffix."""
        rank = self.ranks[-1]
        insert_at = np.searchsorted(rank[self.starts], rank[queries])
        left, right = (
            self.starts.take(index, mode="clip") for index in (insert_at - 1, insert_at)
        )
        lengths = self._common_length(queries, left), self._common_length(
            queries, right
        )
        return np.maximum(*lengths), np.where(lengths[0] >= lengths[1], left, right)

    def occurrences(
        self, queries: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``starts`` that matches the first ``lengths`` symbols of each query."""
        return self._bound(queries, lengths, upper=False), self._bound(
            queries, lengths, upper=True
        )

    def _bound(
        self, queries: np.ndarray, lengths: np.ndarray, upper: bool
    ) -> np.ndarray:
        rank = self.ranks[-1]
        low = np.zeros(len(queries), np.int64)
        high = np.full(len(queries), len(self.starts))
        while (is_active := low < high).any():
            middle = (low + high) // 2
            probes = self.starts.take(middle, mode="clip")
            matches = self._common_length(queries, probes) >= lengths
            is_below = is_active & np.where(
                matches, upper, rank[probes] < rank[queries]
            )
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        return length
