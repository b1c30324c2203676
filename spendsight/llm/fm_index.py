"""A compressed full-text index (FM-index) over sequences of numbers.

The index keeps the Burrows-Wheeler transform of all texts in a wavelet matrix of
packed bits, a bit per symbol bit, with running counts. Backward search extends a
match to the left with two rank queries. ``owners`` streams texts through the index
from their ends and keeps their matching statistics up to a fixed length: when a
match is as long as the window, the interval of the index tells who else has it,
and the match is shortened by its last symbol before it is extended again.

All steps are vectorized over the streamed texts.
"""

from __future__ import annotations

import numpy as np


class PackedBits:
    """Bits with a constant-time count of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class WaveletMatrix:
    """Counts of a symbol before a place, in one step per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((shift, PackedBits(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(n_symbols)
        self.start = self._follow(every, np.zeros(n_symbols, np.int64))

    def _follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(place)
            place = np.where((symbol >> shift) & 1 == 1, bits.zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._follow(symbol, place) - self.start[symbol]


def _order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``text``, and ranks of all suffixes by their first ``depth`` symbols.

    ``depth`` is a power of two. Compares twice as many symbols in each round.
    """
    rank, width, at_depth = np.unique(text, return_inverse=True)[1].astype(np.int64), 1, None
    while True:
        if width == depth:
            at_depth = rank
        if rank.max() == len(text) - 1:
            return np.argsort(rank), rank if at_depth is None else at_depth
        nxt = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)])
        pair = rank * (len(text) + 1) + nxt[:len(rank)]
        order = np.argsort(pair)
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        width *= 2


class FmIndex:
    """Index of texts with an owner each, for matches of ``window`` symbols (two or more)."""

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, window: int):
        self.window, n = window, len(texts)
        self.symbols, flat = np.unique(np.concatenate(texts), return_inverse=True)
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes + 1) - 1
        # every text ends with a mark of its own below all symbols, so no match runs across
        text = np.empty(ends[-1] + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[ends], text[inside] = np.arange(n), flat + n
        half = 1 << ((window - 1).bit_length() - 1)
        suffixes, ranks = _order(text, half)
        symbol = np.where(inside, text - n + 1, 0)
        self.bwt = WaveletMatrix(symbol[suffixes - 1], len(self.symbols) + 1)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbol, minlength=len(self.symbols) + 1))[:-1]])
        self.size = len(text)

        def classes(length: int) -> np.ndarray:
            """For each suffix in order, the first one with the same ``length`` symbols."""
            second = np.append(ranks, np.full(length, -1))[suffixes + length - half]
            new = (np.diff(ranks[suffixes]) != 0) | (np.diff(second) != 0)
            return np.concatenate([[0], np.flatnonzero(new) + 1])

        shorter, full = classes(window - 1), classes(window)
        self.low = np.repeat(shorter, np.diff(np.append(shorter, self.size)))
        self.high = np.repeat(np.append(shorter[1:], self.size), np.diff(np.append(shorter, self.size)))
        least = np.minimum.reduceat(np.repeat(owners, sizes + 1)[suffixes], full)
        self.least = np.repeat(least, np.diff(np.append(full, self.size)))

    def owners(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """For each window of each text, the smallest owner of a text in the index that has it.

        The texts must be texts of the index, or parts of them.
        """
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        starts = np.cumsum(sizes) - sizes
        flat = np.searchsorted(self.symbols, np.concatenate([texts[i] for i in order])) + 1
        found = np.zeros(len(flat), np.int64)
        low, high = np.zeros(len(texts), np.int64), np.full(len(texts), self.size)
        for done in range(int(sizes[0])):
            live = int(np.searchsorted(-sizes, -done, side="left"))  # texts longer than done
            at = starts[:live] + sizes[:live] - 1 - done
            symbol = flat[at]
            low, high = (self.below[symbol] + self.bwt.count(symbol, x[:live]) for x in (low, high))
            if done >= self.window - 1:
                found[at] = self.least[low]
                low, high = self.low[low], self.high[low]
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(texts)
        for i, start, size in zip(order, starts, sizes):
            out[i] = found[start:start + max(0, size - self.window + 1)]
        return out
