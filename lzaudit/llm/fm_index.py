"""An FM-index over integer symbols: wavelet-tree ranks and sampled suffix positions.

The text is a sequence of runs, each closed by symbol 0. Patterns never hold
0, so a match never crosses two runs.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling. Every 0 counts as a symbol of its own, so no comparison passes one."""
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    width = 1
    while True:
        follower = np.zeros_like(rank)
        follower[:-width or None] = rank[width:]
        key = rank * (int(rank.max()) + 1) + follower
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        dense = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        rank = np.empty_like(rank)
        rank[order] = dense
        if dense[-1] == len(text) - 1:
            return order
        width *= 2


class WaveletTree:
    """Counts of a symbol before a position, one bit of the symbol a level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        first = np.zeros_like(position)
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            first = np.where(one, zeros[-1] + first - zeros[first], zeros[first])
            position = np.where(one, zeros[-1] + position - zeros[position], zeros[position])
        return position - first


class FMIndex:
    """Finds every place of many patterns at once in ``text``, which ends with 0."""

    def __init__(self, text: np.ndarray, n_symbols: int, sample_every: int = 8):
        order = suffix_array(text)
        self.size = len(text)
        self.last = text[order - 1]  # the symbol before each suffix
        self.tree = WaveletTree(self.last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        # A run's first position is sampled too, so a walk back never meets a 0.
        self.sampled = (order % sample_every == 0) | (self.last == 0)
        self.slot = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]
        self.largest = int(self.last.max())

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.tree.rank(symbol, row)

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the suffix rows that start with each pattern (a row of ``patterns``)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        for column in patterns.T[::-1]:
            known = column <= self.largest
            symbol = np.where(known, column, 0)
            low = np.where(known, self._back(symbol, low), 0)
            high = np.where(known, self._back(symbol, high), 0)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to the nearest sampled one."""
        out = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            done = self.sampled[rows]
            out[open_[done]] = self.positions[self.slot[rows[done]]] + steps
            open_, rows = open_[~done], rows[~done]
            rows = self._back(self.last[rows], rows)
            steps += 1
        return out
