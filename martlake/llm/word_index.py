"""A compressed full-text index over words that tells what stood in the text before.

The words are sorted by what follows them (the Burrows-Wheeler order) and kept in a
wavelet tree of packed bits. A search runs backwards, from the last word of a phrase to
its first, and narrows the interval of places where the phrase occurs by one word at a
time. Words that the text holds only once can't be part of a repeated phrase; they
share one symbol, which keeps the tree low.
"""

from __future__ import annotations

import numpy as np

BREAK, LONE = 0, 1  # symbols between texts, and of all words that occur once


def _order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The places of a text sorted by the ``depth`` symbols (a power of two) that follow from each."""
    rank, step = symbols.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while step < depth:  # the order by twice as many symbols follows from the ranks so far
        pair = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        order = np.argsort(pair)
        pair = pair[order]
        rank[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        step *= 2
    return order


class WordIndex:
    """An index over ``symbols`` for phrases of up to ``longest`` words (a power of two)."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.symbols, size = symbols, len(symbols)
        places = _order(symbols, longest)
        counts = np.bincount(symbols)
        self.first = np.cumsum(counts) - counts  # where the places of each symbol begin
        self.bits, self.ones, self.zeros = [], [], []
        rest = symbols[places - 1]
        self.height = max(int(len(counts) - 1).bit_length(), 1)
        for level in range(self.height - 1, -1, -1):
            bit = (rest >> level & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(64 - size % 64, dtype=bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]))
            self.zeros.append(size - int(bit.sum()))
            rest = np.concatenate([rest[~bit], rest[bit]])
        self.begin = self._follow(np.arange(len(counts)), np.zeros(len(counts), dtype=np.int64))
        levels = [places.astype(np.int32)]  # the earliest place of every run whose length is a power of two
        while 2 << (len(levels) - 1) <= size:
            half, last = 1 << (len(levels) - 1), levels[-1]
            levels.append(np.append(np.minimum(last[:-half], last[half:]), last[-half:]))
        self.earliest = np.stack(levels)

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the bounds ``at`` lie at the foot of the tree, going down by each symbol's bits."""
        for depth, (bits, ones, zeros) in enumerate(zip(self.bits, self.ones, self.zeros)):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            set_before = ones[word] + np.bitwise_count(bits[word] & below)
            at = np.where(symbols >> (self.height - 1 - depth) & 1, zeros + set_before, at - set_before)
        return at

    def reach(self, ends: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """For each phrase that ends at a place of the text: how far to the left it can begin, ``floors``
        at most, such that the same phrase also begins earlier in the text. The place behind the
        end if even the last word has not occurred before."""
        found = ends + 1
        active, at = np.arange(len(ends)), ends
        low, high = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(self.symbols))
        while len(active):
            symbol = self.symbols[at]
            bounds = self._follow(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low, high = (bounds.reshape(2, -1) - self.begin[symbol]) + self.first[symbol]
            found_any = (high > low) & (symbol > LONE)
            active, at, low, high = active[found_any], at[found_any], low[found_any], high[found_any]
            level = np.frexp(high - low)[1] - 1
            met = np.minimum(self.earliest[level, low], self.earliest[level, high - (1 << level)]) < at
            found[active[met]] = at[met]
            more = met & (at > floors[active])
            active, at, low, high = active[more], at[more] - 1, low[more], high[more]
        return found

    def repeated(self, first: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
        """Which places begin a phrase of ``width`` words that also begins earlier in the text.

        Asked for the places from ``first`` to ``last`` of every row. A phrase that is new
        rules out all others that hold the same new words, so most are never looked up.
        """
        marks = np.zeros(len(self.symbols) + 1, dtype=np.int64)
        first, last = first.copy(), last.copy()
        while True:
            open_ = first <= last
            first, last = first[open_], last[open_]
            if not len(first):
                return np.cumsum(marks)[:-1] > 0
            begins = self.reach(first + width - 1, first)
            old = begins == first
            marks[first[old]] += 1
            marks[first[old] + 1] -= 1
            first = np.where(old, first + 1, begins)
            rest = np.flatnonzero(old & (first <= last))
            begins = self.reach(last[rest] + width - 1, first[rest])
            some = begins <= last[rest]
            np.add.at(marks, begins[some], 1)
            np.add.at(marks, last[rest][some] + 1, -1)
            last[rest] = np.minimum(begins, last[rest]) - 1
