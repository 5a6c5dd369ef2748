"""A minimal perfect hash of 64-bit keys: n keys get the numbers 0 to n - 1, in about 6 bits a key."""

from __future__ import annotations

import numpy as np

from cardwatch.llm.words import constants, mix

# Bits of a level for every key that enters it.
BITS_PER_KEY = 2


class PerfectHash:
    """Keys alone at their bit of a level set it; the others go on to the next, smaller level.

    A key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray):
        """``keys`` must be distinct."""
        rest, levels = keys.astype(np.uint64), []
        self.sizes: list[int] = []
        while len(rest):
            size = -(-BITS_PER_KEY * len(rest) // 64) * 64
            at = self._place(rest, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.sizes.append(size)
            rest = rest[~alone[at]]
        self.bits = np.concatenate([*levels, np.zeros(1, "<u8")])
        counts = np.bitwise_count(self.bits).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ constants(1, seed=level + 1)[0]) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key. One that was not hashed gets any number or -1, so compare it with the key there."""
        keys, out = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
        todo, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = start + self._place(keys[todo], level, size)
            word, shift = bit >> 6, (bit & 63).astype(np.uint64)
            found = (self.bits[word] >> shift & np.uint64(1)) == 1
            word, shift = word[found], shift[found]
            below = self.bits[word] & ((np.uint64(1) << shift) - np.uint64(1))
            out[todo[found]] = self.before[word] + np.bitwise_count(below)
            todo, start = todo[~found], start + size
        return out
