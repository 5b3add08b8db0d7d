"""A compressed full-text index over sequences of integers, searched in bulk.

The Burrows-Wheeler transform of the text is kept as a wavelet matrix: one bit
row per binary digit of the symbols, packed in 64-bit words with a running
count for each word. A pattern is looked up from its last symbol to its first;
every step narrows the range of suffixes that start with what has been read.
All patterns take each step together.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class BitRow:
    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = (np.cumsum(ones) - ones).astype(np.int32)
        self.zeros = len(bits) - int(ones.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (_ONE << (at & 63).astype(np.uint64)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of ``text`` for patterns of up to ``depth`` symbols; symbols are 0 to ``n_symbols`` - 1.

    Suffixes are sorted by their first ``depth`` symbols only, which is all that
    patterns of that length can tell apart.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, depth: int):
        self.order = self._sorted_suffixes(text, depth)
        transform = text[self.order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self._digits = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        self._rows = []
        for digit in self._digits:
            bits = (transform >> digit & 1).astype(bool)
            self._rows.append(BitRow(bits))
            transform = np.concatenate([transform[~bits], transform[bits]])
        symbols = np.arange(n_symbols)
        self._origin = self._descend(symbols, np.zeros(n_symbols, np.int64))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        rank, known = text.astype(np.int64), 1
        while known < depth:
            step = min(known, depth - known)
            # The text is read as a ring; patterns never run over its end.
            pair = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
            _, rank = np.unique(pair, return_inverse=True)
            known += step
        return np.argsort(rank, kind="stable")

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, row in zip(self._digits, self._rows, strict=True):
            ones = row.ones_before(at)
            at = np.where(symbol >> digit & 1, row.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with ``symbol`` and go on as those in low:high."""
        base = self.first[symbol] - self._origin[symbol]
        return base + self._descend(symbol, low), base + self._descend(symbol, high)

    def find(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each start, the range of suffixes that begin with text[start:start + length]."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        for k in range(length - 1, -1, -1):
            low, high = self.extend(text[starts + k], low, high)
        return low, high
