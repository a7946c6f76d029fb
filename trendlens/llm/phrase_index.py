"""An FM-index over word numbers: where in a text do given phrases occur?

The Burrows-Wheeler transform of the text is kept in a wavelet matrix (one bit array a level), which
counts a symbol before any row. A phrase is searched backward, all phrases at once. Its rows are located by stepping
back to a row whose text position was kept. Symbol 0 ends a run of words; no phrase contains it.
"""

from __future__ import annotations

import numpy as np

#: Every so many text positions are kept, and those where a run of words starts.
KEPT_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the text that follows them. Each 0 counts as smaller than all later ones."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends), symbols.astype(np.int64) + int(ends.sum()))
    bits = int(rank.max(initial=1)).bit_length()
    depth = max(1, min(62 // bits, n))
    key = np.zeros(n, np.int64)
    for k in range(depth):  # the first few symbols in one number
        key <<= bits
        key[: n - k] |= rank[k:] if k else rank
    order = np.argsort(key)
    slots, held = np.arange(n), key[order]
    while True:
        new = np.concatenate([[True], held[1:] != held[:-1]])
        rank[order[slots] if len(slots) < n else order] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        tied = ~new | np.concatenate([~new[1:], [False]])
        slots = slots[tied]
        if not len(slots):
            return order
        at = order[slots]
        held = (rank[at] << 32) | np.where(at + depth < n, rank[np.minimum(at + depth, n - 1)] + 1, 0)
        best = np.argsort(held)
        order[slots], held = at[best], held[best]
        depth *= 2


class Bits:
    """A bit array that counts its set bits before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def count(self, at: np.ndarray) -> np.ndarray:
        word, low = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class PhraseIndex:
    """The index of one text: ``symbols`` from 0 to ``top``, the last one 0, fewer than 2**31 of them."""

    def __init__(self, symbols: np.ndarray, top: int):
        order = suffix_order(symbols)
        before = np.where(order > 0, symbols[order - 1], 0)
        keep = (order % KEPT_EVERY == 0) | (before == 0)
        self.kept, self.positions = Bits(keep), order[keep]
        self.levels, self.zeros = [], []
        row = before
        for level in reversed(range(max(1, top.bit_length()))):
            bits = (row >> level) & 1 == 1
            self.levels.append(Bits(bits))
            self.zeros.append(len(row) - int(bits.sum()))
            row = np.concatenate([row[~bits], row[bits]])
        counts = np.bincount(symbols, minlength=top + 1)
        #: What turns a symbol's row in the last level into the row of the suffix that starts with it.
        self.shift = np.cumsum(counts) - counts - self._descend(np.arange(top + 1), np.zeros(top + 1, np.int64))
        self.size = len(symbols)

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for level, (bits, zeros) in enumerate(zip(self.levels, self.zeros)):
            ones = bits.count(rows)
            rows = np.where((symbols >> (len(self.levels) - 1 - level)) & 1 == 1, zeros + ones, rows - ones)
        return rows

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of each phrase; ``phrases``: a row each, filled up with anything behind its length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            if not len(live):
                break
            symbols = phrases[live, lengths[live] - step]
            low[live] = self.shift[symbols] + self._descend(symbols, low[live])
            high[live] = self.shift[symbols] + self._descend(symbols, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row."""
        found, left, back = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            kept = self.kept.get(rows)
            found[left[kept]] = self.positions[self.kept.count(rows[kept])] + back
            left, rows, back = left[~kept], rows[~kept], back + 1
            at, symbols = rows, np.zeros(len(rows), np.int64)
            for bits, zeros in zip(self.levels, self.zeros):
                one, ones = bits.get(at), bits.count(at)
                symbols, at = symbols * 2 + one, np.where(one, zeros + ones, at - ones)
            rows = self.shift[symbols] + at
        return found
