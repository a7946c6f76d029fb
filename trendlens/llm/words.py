"""Byte tables and small batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: A-Z to a-z; every other byte stays, so UTF-8 text is lower-cased in ASCII only.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: A-Z to a-z, and every ASCII byte that is neither letter nor digit to a space.
WORDS_ONLY = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``max_bytes`` at most (or one row)."""
    for batch in batches:
        size = batch.num_rows and batch.column(column).nbytes
        step = max(1, int(batch.num_rows * max_bytes / max(size, max_bytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def sorted_groups(
    batches: Iterator[pa.RecordBatch], key: str, finish: Callable[[pa.Table], pa.RecordBatch | None]
) -> Iterator[pa.RecordBatch]:
    """Call ``finish`` with runs of whole groups of rows that arrive sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            done = [*held, batch.slice(0, cut)] if cut else held
            held = []
            if (out := finish(pa.Table.from_batches(done))) is not None:
                yield out
        held.append(batch.slice(cut))
    if held and (out := finish(pa.Table.from_batches(held))) is not None:
        yield out


#: Bytes hashed at once; a longer span is hashed on its own.
_BLOCK = 1 << 20
_BYTE_VALUES = np.random.default_rng(2024).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _powers(step: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, step, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span of ``data`` (unsigned bytes); spans ascend and don't overlap.

    A polynomial over random byte values: equal bytes hash equally wherever they stand.
    """
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        part = data[base : ends[last - 1]]
        if len(part) > _BLOCK:
            out[first] = xxhash.xxh3_64_intdigest(part.tobytes())
        else:
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[part] * _UP[: len(part)], out=sums[1:])
            start, end = starts[first:last] - base, ends[first:last] - base
            hashes = (sums[end] - sums[start]) * _DOWN[start]
            out[first:last] = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (end - start).astype(np.uint64)
        first = last
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
