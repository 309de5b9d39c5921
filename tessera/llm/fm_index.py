"""A full-text index over a sequence of word numbers, for many phrase searches at once.

The index is the Burrows-Wheeler transform of the sequence in a wavelet tree, stored level
by level, with every eighth text position kept. All searches advance together, so a step
costs a few array operations however many phrases there are.
"""

from __future__ import annotations

import numpy as np

_STEP = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    order = np.argsort(rank, kind="stable")
    while True:
        later = np.zeros(n, np.int64)
        later[:max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.empty(n, np.int64)
        fresh[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if n == 0 or fresh[order[-1]] == n - 1:
            return order
        rank, length = fresh, length * 2


class FMIndex:
    """Counts and locates phrases in ``text``, an array of numbers from 1 up."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.concatenate([np.asarray(text, np.int64), [0]])
        self.size = len(text)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = max(1, int(text.max()).bit_length())
        self.zeros: list[np.ndarray] = []
        row = self.last
        for level in reversed(range(self.levels)):
            clear = (row >> level) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(clear)]).astype(np.int32))
            row = np.concatenate([row[clear], row[~clear]])
        self.kept = order % _STEP == 0
        self.kept_before = np.concatenate([[0], np.cumsum(self.kept)])
        self.positions = order[self.kept]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the row ``end``."""
        start = np.zeros_like(end)
        for zeros, level in zip(self.zeros, reversed(range(self.levels))):
            ones = (symbol >> level) & 1 == 1
            low, high = zeros[start], zeros[end]
            start = np.where(ones, zeros[-1] + start - low, low)
            end = np.where(ones, zeros[-1] + end - high, high)
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [first, last) of the suffixes that begin with each phrase (one per row, padded)."""
        first = np.zeros(len(phrases), np.int64)
        last = np.full(len(phrases), self.size, np.int64)
        for back in range(1, phrases.shape[1] + 1 if len(phrases) else 1):
            alive = np.flatnonzero((lengths >= back) & (first < last))
            symbol = phrases[alive, lengths[alive] - back]
            known = symbol < len(self.before) - 1
            last[alive[~known]] = first[alive[~known]]
            alive, symbol = alive[known], symbol[known]
            first[alive] = self.before[symbol] + self.rank(symbol, first[alive])
            last[alive] = self.before[symbol] + self.rank(symbol, last[alive])
        return first, last

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to a kept position and add the steps."""
        rows, found = rows.copy(), np.zeros(len(rows), np.int64)
        steps = np.zeros(len(rows), np.int64)
        walking = np.arange(len(rows))
        while len(walking):
            done = self.kept[rows[walking]]
            ended = walking[done]
            found[ended] = self.positions[self.kept_before[rows[ended]]] + steps[ended]
            walking = walking[~done]
            symbol = self.last[rows[walking]]
            rows[walking] = self.before[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
        return found
