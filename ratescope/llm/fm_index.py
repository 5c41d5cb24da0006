"""Compressed full-text index over integers: a Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np

from ratescope.llm.wordscan import U64


class _Bits:
    """Packed bits that answer how many ones lie before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
        self.words = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed)))).astype(np.uint32)

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (U64(1) << (at & 63).astype(U64)) - U64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask).astype(np.int64)


class FmIndex:
    """Index of a sequence of symbols 0, 1, 2, ... for patterns of up to ``longest`` symbols.

    Suffixes are ordered by as many symbols as a pattern can have, which is
    all that backward search needs.  ``places`` maps the index's order back to
    positions in the sequence.
    """

    def __init__(self, sequence: np.ndarray, longest: int):
        n = len(sequence)
        self.size = n
        rank, width = sequence.astype(np.int64), 1
        while width <= longest:
            following = np.zeros(n, np.int64)
            following[:-width] = rank[width:] + 1
            key = rank * (n + 2) + following
            order = np.argsort(key, kind="stable")
            ranked = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
            width *= 2
        self.places = np.argsort(rank, kind="stable").astype(np.int32)
        transform = sequence[self.places - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(sequence))))
        # One level of the tree per bit, highest first; zeros go left and ones right.
        self.levels: list[tuple[int, _Bits, int]] = []
        for bit in reversed(range(max(1, int(sequence.max()).bit_length()))):
            ones = (transform >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones), n - int(ones.sum())))
            transform = np.concatenate((transform[~ones], transform[ones]))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns with one more symbol in front."""
        start = np.zeros(len(symbols), np.int64)
        first = self.smaller[symbols]
        for bit, bits, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            start, low, high = (np.where(one, zeros + r, at - r) for at in (start, low, high) for r in (bits.rank(at),))
        return first + low - start, first + high - start

    def repeats(self, sequence: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search for the ``length`` symbols from each position of ``sequence``.

        Returns the positions whose pattern occurs at least twice in the index,
        and their ranges.  A search ends as soon as one occurrence is left.
        """
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.size, np.int64)
        for step in reversed(range(length)):
            low, high = self.extend(sequence[at + step], low, high)
            live = high - low > 1
            at, low, high = at[live], low[live], high[live]
        return at, low, high

    def first_places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest position in each range; ranges must be equal or apart."""
        if not len(low):
            return low
        lows, which = np.unique(low, return_inverse=True)
        highs = np.empty_like(lows)
        highs[which] = high
        bounds = np.column_stack((lows, highs)).ravel()
        padded = np.append(self.places, np.int32(0))
        return np.minimum.reduceat(padded, bounds)[::2][which]
