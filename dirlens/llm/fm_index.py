"""An FM-index over a sequence of symbols: suffix array, wavelet matrix, backward search and locating."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes in sorted order. The last symbol must be the only 0.

    With ``depth``, suffixes with that many equal symbols may come in any order. Ranges of
    patterns of up to ``depth`` symbols are right all the same; locating needs the full order.

    Suffixes are sorted by as many symbols as fit in one integer, then groups that are still
    equal by the ranks of what follows, which doubles the length each time.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    width = 63 // bits
    key = np.zeros(n, np.int64)
    for k in range(width):
        key <<= bits
        key[: max(0, n - k)] |= symbols[k:]
    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    rows, key = np.arange(n), key[order]
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[rows]] = np.maximum.accumulate(np.where(new, rows, 0))
        alone = new & np.append(new[1:], True)
        rows = rows[~alone]
        if not len(rows) or depth is not None and width >= depth:
            return order
        starts = order[rows]
        key = rank[starts] * n + rank[np.minimum(starts + width, n - 1)]
        by = np.argsort(key)
        order[rows], key = starts[by], key[by]
        width *= 2


class Bits:
    """A bit vector with the number of ones before any place: one counter for each 64 bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)]).astype(np.int32)

    def ones(self, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` bits are set."""
        word = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def get(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletMatrix:
    """Ranks of symbols in a sequence, from one bit vector for each binary digit."""

    def __init__(self, sequence: np.ndarray, alphabet: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for digit in reversed(range(max(1, (alphabet - 1).bit_length()))):
            ones = (sequence >> digit) & 1 != 0
            self.levels.append((digit, Bits(ones), int(len(ones) - ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        self.first = self.walk(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones(places)
            places = np.where((symbols >> digit) & 1 != 0, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self.walk(symbols, places) - self.first[symbols]

    def access(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at the places, and their ranks there."""
        symbols = np.zeros(len(places), np.int64)
        for digit, bits, zeros in self.levels:
            one, ones = bits.get(places), bits.ones(places)
            symbols |= one.astype(np.int64) << digit
            places = np.where(one, zeros + ones, places - ones)
        return symbols, places - self.first[symbols]


class FMIndex:
    """Counts and locates patterns in ``symbols``, whose values are from 1 to ``alphabet`` - 1."""

    #: Suffix positions kept: one in so many.
    SAMPLING = 8

    def __init__(self, symbols: np.ndarray, alphabet: int, order: np.ndarray | None = None):
        text = np.append(symbols, 0)
        order = suffix_array(text) if order is None else order
        self.size = len(text)
        self.wavelets = WaveletMatrix(text[order - 1], alphabet)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        sampled = order % self.SAMPLING == 0
        self.sampled, self.samples = Bits(sampled), order[sampled]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the ranges of suffixes once a symbol is put before each pattern."""
        start = self.starts[symbols]
        return start + self.wavelets.rank(symbols, low), start + self.wavelets.rank(symbols, high)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with each row of ``patterns``; 0 ends a row early."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for column in reversed(range(patterns.shape[1])):
            live = np.flatnonzero((patterns[:, column] > 0) & (low < high))
            low[live], high[live] = self.extend(patterns[live, column], low[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start: steps to the left until a sampled one is met."""
        found = np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled.get(rows)
            found[open_[known]] = self.samples[self.sampled.ones(rows[known])] + steps
            open_, rows = open_[~known], rows[~known]
            symbols, ranks = self.wavelets.access(rows)
            rows, steps = self.starts[symbols] + ranks, steps + 1
        return found
