"""A minimal perfect hash over 64-bit keys: n keys map to 0..n-1 without gaps, in about 3.5 bits a key.

Each level is a bit array. A key whose bit no other key of the level shares is placed there; the
rest go on to the next level. A key's number is the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np

_MAX_LEVELS = 64


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class MinimalHash:
    """``sizes``: 64-bit words of each level. ``words``: the bit arrays, one after the other."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = np.asarray(sizes, np.int64), words
        counts = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> MinimalHash:
        """``keys``: distinct unsigned 64-bit integers, in any order."""
        sizes, levels, left = [], [], keys
        while len(left):
            if len(sizes) == _MAX_LEVELS:
                raise ValueError("a minimal perfect hash needs distinct keys")
            size = (len(left) * 5 // 4 + 63) // 64 * 64
            slots = _slot(left, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size // 64)
            left = left[~alone[slots]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Keys that were not there get any number or -1: compare a stored fingerprint."""
        found = np.full(len(keys), -1, np.int64)
        left, first = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = _slot(keys[left], level, size * 64)
            words, bits = self.words[first + (slots >> 6)], (slots & 63).astype(np.uint64)
            hit = (words >> bits) & np.uint64(1) == 1
            below = np.bitwise_count(words[hit] & ((np.uint64(1) << bits[hit]) - np.uint64(1)))
            found[left[hit]] = self.before[first + (slots[hit] >> 6)] + below
            left, first = left[~hit], first + size
        return found
