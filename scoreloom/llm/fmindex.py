"""A word-level FM-index of one shard of texts, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class WaveletMatrix:
    """Rank and access over a sequence of small integers, one bit vector a level."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels, self.bits, self.before, self.zeros = levels, [], [], []
        for level in reversed(range(levels)):
            ones = (values >> level & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            self.bits.append(words)
            self.before.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))))
            self.zeros.append(int(len(ones) - ones.sum()))
            values = np.concatenate((values[~ones], values[ones]))

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[level][word] + np.bitwise_count(self.bits[level][word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        first = np.zeros_like(at)
        for level in range(self.levels):
            one = (symbols >> (self.levels - 1 - level) & 1).astype(bool)
            a, b = self._ones(level, first), self._ones(level, at)
            first = np.where(one, self.zeros[level] + a, first - a)
            at = np.where(one, self.zeros[level] + b, at - b)
        return at - first

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the positions."""
        symbols = np.zeros_like(at)
        for level in range(self.levels):
            one = (self.bits[level][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones(level, at)
            at = np.where(one, self.zeros[level] + ones, at - ones)
            symbols = symbols << 1 | one
        return symbols


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling.

    Zeros separate runs.  Each counts as a symbol of its own, smaller than
    every word, so that a comparison ends with its run and takes as many
    rounds as the longest run has binary digits.
    """
    n, stops = len(symbols), symbols == 0
    rank = np.where(stops, np.cumsum(stops) - 1, symbols.astype(np.int64) + int(stops.sum()))
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search and sampled positions over runs of symbols 1 to ``size``; zeros end the runs."""

    def __init__(self, symbols: np.ndarray, size: int):
        order = suffix_order(symbols)
        self.n = len(symbols)
        self.tree = WaveletMatrix(symbols[order - 1].astype(np.int64), max(1, size.bit_length()))
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size + 1))))
        run_start = np.concatenate(([True], symbols[:-1] == 0))  # a walk back never has to cross a separator
        sampled = (order % SAMPLE_EVERY == 0) | run_start[order]
        self.sampled_rows, self.sampled_at = np.flatnonzero(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) suffix row of each phrase, a row of equally many symbols."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[live, column].astype(np.int64)
            low[live] = self.smaller[symbols] + self.tree.rank(symbols, low[live])
            high[live] = self.smaller[symbols] + self.tree.rank(symbols, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffix rows: walk back to a sampled one, then add the steps taken."""
        at, rows, walking, steps = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(walking):
            found = np.minimum(np.searchsorted(self.sampled_rows, rows), len(self.sampled_rows) - 1)
            done = self.sampled_rows[found] == rows
            at[walking[done]] = self.sampled_at[found[done]] + steps
            walking, rows = walking[~done], rows[~done]
            symbols = self.tree.access(rows)
            rows = self.smaller[symbols] + self.tree.rank(symbols, rows)
            steps += 1
        return at
