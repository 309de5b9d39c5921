"""Range asymmetric numeral systems: near-optimal coding of numbers with known frequencies.

A block is coded by many interleaved states, so each step handles one number per state with
array operations. A block carries its final states and can be decoded on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 2048
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64(0xFFFFFFFF)


@dataclass
class Frequencies:
    """Shares of the distinct numbers ``symbols`` out of ``2**bits``; every share is at least 1."""

    symbols: np.ndarray
    shares: np.ndarray
    bits: int

    @classmethod
    def of(cls, values: np.ndarray) -> Frequencies:
        symbols, counts = np.unique(values, return_counts=True)
        bits = max(16, len(symbols).bit_length() + 4)
        free = (1 << bits) - len(symbols)
        shares = counts.astype(np.int64) * free // max(1, counts.sum()) + 1
        if len(shares):
            shares[counts.argmax()] += (1 << bits) - shares.sum()
        return cls(symbols.astype(np.uint32), shares.astype(np.uint32), bits)

    def __post_init__(self) -> None:
        self._share = self.shares.astype(np.uint64)
        self._start = np.cumsum(self._share) - self._share
        self._slots: np.ndarray | None = None

    def encode(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final states and 32-bit words of a block whose numbers all occur in the table."""
        index = np.searchsorted(self.symbols, values)
        states = np.full(min(LANES, len(values)), _LOW)
        limit, bits = np.uint64(63 - self.bits), np.uint64(self.bits)
        words = []
        for first in reversed(range(0, len(values), LANES)):
            symbol = index[first:first + LANES]
            share, start = self._share[symbol], self._start[symbol]
            state = states[:len(symbol)]
            full = state >= share << limit
            words.append((state[full] & _MASK).astype(np.uint32))
            state = np.where(full, state >> _WORD, state)
            whole = state // share
            states[:len(symbol)] = (whole << bits) + (state - whole * share) + start
        return states, np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)

    def decode(self, count: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The ``count`` numbers of a block."""
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.shares)
        states, out = states.copy(), np.empty(count, np.uint32)
        bits, low = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        used = 0
        for first in range(0, count, LANES):
            state = states[:min(LANES, count - first)]
            slot = state & low
            symbol = self._slots[slot]
            out[first:first + len(state)] = symbol
            state = self._share[symbol] * (state >> bits) + slot - self._start[symbol]
            short = np.flatnonzero(state < _LOW)
            state[short] = (state[short] << _WORD) | words[used:used + len(short)]
            used += len(short)
            states[:len(state)] = state
        if used != len(words) or (states != _LOW).any():
            raise ValueError("damaged block")
        return self.symbols[out]
