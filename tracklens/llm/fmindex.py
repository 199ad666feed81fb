"""Full-text index over a sequence of symbols: counts and locates many phrases at once.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix; a
phrase is searched backwards, one symbol at a time, and its places are found by
walking back to the nearest sampled suffix position.  All steps run on arrays
of phrases.
"""

from __future__ import annotations

import numpy as np

from tracklens.llm.textscan import ranges

SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by doubling the compared length until no two tie."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    width = 1
    while True:
        key = rank.astype(np.int64) * (n + 1)
        key[:n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        sorted_keys = key[order]
        new = np.concatenate(([0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2
        if width >= n:
            return order


class WaveletMatrix:
    """Ranks of symbols in prefixes of an array, one bit of the symbol per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits = bits
        self.ones, self.zeros = [], []
        for bit in range(bits - 1, -1, -1):
            set_ = (values >> bit & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(set_, dtype=np.int32))).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate((values[~set_], values[set_]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        low, high = np.zeros_like(ends), ends
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = (symbols >> (self.bits - 1 - level) & 1).astype(bool)
            low = np.where(bit, zeros + ones[low], low - ones[low])
            high = np.where(bit, zeros + ones[high], high - ones[high])
        return high - low


class FMIndex:
    def __init__(self, symbols: np.ndarray, size: int):
        """Index ``symbols``, all from 1 to ``size - 1``; 0 ends the sequence."""
        text = np.concatenate((symbols, [0])).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        self.tree = WaveletMatrix(self.last, max(1, int(size - 1).bit_length()))
        sampled = order % SAMPLE_EVERY == 0
        self.nth_sample = np.cumsum(sampled) - 1
        self.sampled, self.samples = sampled, order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases, given as rows of symbols padded on the right."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((lengths > column) & (high > low))
            if len(live):
                symbol = phrases[live, column]
                low[live] = self.before[symbol] + self.tree.rank(symbol, low[live])
                high[live] = self.before[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the phrases that occur and the position of every occurrence."""
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(low)), counts)
        at = ranges(low, counts)
        steps = np.zeros(len(at), dtype=np.int64)
        walking = np.flatnonzero(~self.sampled[at])
        while len(walking):
            symbol = self.last[at[walking]]
            at[walking] = self.before[symbol] + self.tree.rank(symbol, at[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[at[walking]]]
        return phrase, self.samples[self.nth_sample[at]] + steps
