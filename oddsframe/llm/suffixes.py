"""Suffix arrays with numpy, for one sequence or many joined ones."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The suffixes of a sequence of integers in order.

    ``order`` lists where they start, ``place`` is its inverse, and
    ``common[k]`` is the length that suffixes k - 1 and k of the order share.
    Prefix doubling ranks the stretches of 1, 2, 4, ... values; the ranks stay
    in memory, four bytes for each value and doubling, to compare any two
    suffixes later.  With ``depth``, suffixes are told apart by about that many
    values only, and what they share beyond is not counted in full.
    """

    def __init__(self, values: np.ndarray, depth: int | None = None):
        n = len(values)
        ranks = np.unique(values, return_inverse=True)[1].astype(np.int64)
        self._ranks = [self._closed(ranks)]
        order, size = np.argsort(ranks, kind="stable"), 1
        while n and ranks[order[-1]] < n - 1 and size < (depth or n):
            after = np.zeros(n, np.int64)
            after[:-size] = ranks[size:] + 1
            pairs = ranks * (n + 1) + after
            order = np.argsort(pairs)
            ranked = pairs[order]
            ranks = np.empty(n, np.int64)
            ranks[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
            self._ranks.append(self._closed(ranks))
            size *= 2
        self.order, self.place = order, np.empty(n, np.int64)
        self.place[order] = np.arange(n)
        self.common = np.zeros(n, np.int64)
        self.common[1:] = self.shared(order[:-1], order[1:])

    @staticmethod
    def _closed(ranks: np.ndarray) -> np.ndarray:
        return np.append(ranks, -1).astype(np.int32)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values the suffixes from ``a`` and from ``b`` (different places) have in common."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for level in range(len(self._ranks) - 1, -1, -1):
            step = np.where(self._ranks[level][a] == self._ranks[level][b], 1 << level, 0)
            a += step
            b += step
        return a - start


def nearest_smaller(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each value the place of the last earlier one that is smaller (or equal); -1 if there is none.

    Every entry points at its neighbour and takes over that one's pointer until
    it is small enough, all entries side by side.
    """
    beyond = (lambda at, i: values[at] > values[i]) if or_equal else (lambda at, i: values[at] >= values[i])
    found = np.arange(-1, len(values) - 1)
    moving = np.arange(1, len(values))
    while len(moving):
        moving = moving[beyond(found[moving], moving)]
        found[moving] = found[found[moving]]
        moving = moving[found[moving] >= 0]
    return found
