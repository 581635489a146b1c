"""A full-text index in little space (FM-index) over sequences of words.

The index holds the last column of the sorted rotations of its text in a
wavelet matrix: one row of bits per bit of the word numbers, with counts at
every 64th bit.  Searching runs backwards.  From the rows that start with some
words it finds the rows that start with one more word in front, with two counts
per row of bits.

All functions work on many searches at once, as numpy arrays.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a number occurs before a position, in one step per bit."""

    def __init__(self, numbers: np.ndarray, bits: int) -> None:
        self.bits = bits
        self.words: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.zeros: list[int] = []
        rest = numbers
        for bit in reversed(range(bits)):
            ones = (rest >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.append(packed, np.zeros(-len(packed) % 8 + 8, np.uint8)).view(np.uint64)
            self.words.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(rest) - int(ones.sum()))
            rest = np.concatenate([rest[~ones], rest[ones]])

    def rank(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the occurrences of each number before ``at`` end, in the order of the last row of bits."""
        for level in range(self.bits):
            block, offset = at >> 6, (at & 63).astype(np.uint64)
            inside = self.words[level][block] & ((np.uint64(1) << offset) - np.uint64(1))
            ones = self.counts[level][block] + np.bitwise_count(inside)
            bit = numbers >> (self.bits - 1 - level) & 1
            at = np.where(bit == 1, self.zeros[level] + ones, at - ones)
        return at


class FmIndex:
    """Index of a text given as numbers from 1; 0 ends each sequence.

    Rows are sorted by their first ``depth`` numbers, which is all that
    searches of up to ``depth`` words need.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth = depth
        n = len(text)
        self.order, self.same = _sorted_starts(text, depth)
        last = text[self.order - 1]  # the number before each start; the first start wraps round
        self.matrix = WaveletMatrix(last, max(1, int(text.max(initial=0)).bit_length()))
        numbers = np.arange(int(text.max(initial=0)) + 2)
        self.base = self.matrix.rank(numbers, np.zeros(len(numbers), np.int64))
        self.first = np.searchsorted(text[self.order], numbers)  # first row of each number
        # Bounds of the rows that agree with a row in their first depth - 1 numbers.
        new = np.flatnonzero(~self.same)
        group = np.cumsum(~self.same) - 1
        self.low, self.high = new[group], np.append(new[1:], n)[group]

    def extend(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that start with ``number`` followed by what the rows ``low`` to ``high`` start with."""
        shift = self.first[number] - self.base[number]
        return self.matrix.rank(number, low) + shift, self.matrix.rank(number, high) + shift

    def shorten(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that share all but the last of the ``depth`` numbers that the row ``low`` starts with."""
        return self.low[low], self.high[low]


def _sorted_starts(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts sorted by their first ``depth`` numbers, and which agree with the one before in depth - 1.

    Ranks of longer stretches come from pairs of ranks of shorter ones.
    """
    n = len(text)

    def ranked(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.append(0, keys[order][1:] != keys[order][:-1]))
        return ranks

    def longer(ranks: np.ndarray, by: int) -> np.ndarray:
        return ranked(ranks * (n + 1) + np.roll(ranks, -by))

    length, ranks = 1, ranked(text.astype(np.int64))
    while length * 2 <= depth - 1:
        ranks, length = longer(ranks, length), length * 2
    if length < depth - 1:
        ranks = longer(ranks, depth - 1 - length)
    full = ranks * (n + 1) + np.roll(text.astype(np.int64), -(depth - 1))
    order = np.argsort(full, kind="stable")
    same = np.append(False, ranks[order][1:] == ranks[order][:-1])
    return order, same


def row_minimum(values: np.ndarray) -> list[np.ndarray]:
    """Tables for :func:`minimum_between`: minima of stretches of 1, 2, 4, ... values."""
    tables, step = [values], 1
    while 2 * step <= len(values):
        tables.append(np.minimum(tables[-1][:-step], tables[-1][step:]))
        step *= 2
    return tables


def minimum_between(tables: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least value in each range ``low`` to ``high`` (exclusive, not empty)."""
    level = np.frexp((high - low).astype(np.float64))[1] - 1
    out = np.empty(len(low), tables[0].dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(tables[k][low[at]], tables[k][high[at] - (1 << int(k))])
    return out
