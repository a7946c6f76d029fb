"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidate pairs.

Each text gets a 64-bit fingerprint from the hashes of its word shingles. Two fingerprints link if
they differ in at most ``max_distance`` (d) bits. The 64 bits form a ring of d + 1 segments. If two
fingerprints link, some segment starts a chain in which the first l segments differ in at most
l * d / (d + 1) bits, rounded down, for every l. The first segment is then equal, and one of three
parts of the next two segments is equal as well: those bits are the key of a bucket. Inside a bucket, a pair
is followed along its chain and dropped at the first length that exceeds its budget; the last length is the
whole ring, which is the full Hamming check.

A group of equal texts is one fingerprint from the start. A bucket gives the links that connect its
members, not all its pairs, so a large group of near copies costs about as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import ASCII_LOWER, slices, sorted_groups
from trendlens.operators.graph import connected_components
from trendlens.sources.store import shared_dir

BITS = 64
#: Buckets up to this size are compared pair by pair in one vector operation per offset.
SMALL_BUCKET = 16
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """A 64-bit number whose bits are set in over half of ``hashes`` (unsigned 64-bit)."""
    counts = np.zeros((8, 8), np.int64)  # [shift][byte]
    whole = len(hashes) // 255 * 255
    for block in (hashes[:whole].reshape(-1, 255), hashes[whole:].reshape(1, -1)):
        for shift in range(8):
            lanes = ((block >> np.uint64(shift)) & _LANES).sum(axis=1, dtype=np.uint64)  # at most 255 a byte
            counts[shift] += lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (counts * 2 > len(hashes)).T.reshape(-1)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: 0 if it has no words."""
    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    return majority_bits(np.array(hashes, np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _segments(distance: int) -> list[int]:
    """Bit position where each segment of the ring starts, and the end."""
    return [round(i * BITS / (distance + 1)) for i in range(distance + 2)]


def _rotated(value: Column, by: int) -> Column:
    return value if by == 0 else F.shiftrightunsigned(value, by).bitwiseOR(F.shiftleft(value, BITS - by))


def bucket_keys(value: Column, distance: int) -> Column:
    """The keys of the buckets that a fingerprint falls into: start segment, part, and the bits they hold."""
    ring, keys = _segments(distance), []
    for start in range(distance + 1):
        width = ring[start + 1] - ring[start]
        reach = min(2, distance)  # segments after the first; they differ in at most as many bits
        spans = [(ring + [BITS + x for x in ring[1:]])[start + k] - ring[start] for k in (1, 1 + reach)]
        cuts = [spans[0] + round(i * (spans[1] - spans[0]) / (reach + 1)) for i in range(reach + 2)]
        turned = _rotated(value, ring[start])
        first = turned.bitwiseAND((1 << width) - 1)
        for part in range(reach + 1):
            bits = cuts[part + 1] - cuts[part]
            held = F.shiftrightunsigned(turned, cuts[part]).bitwiseAND((1 << bits) - 1) if bits else F.lit(0)
            tag = F.lit((start * 4 + part) << 56)
            keys.append(tag.bitwiseOR(F.shiftleft(first.cast("long"), bits)).bitwiseOR(held.cast("long")))
    return F.array(*keys)


def _chain_masks(distance: int) -> np.ndarray:
    """[start, l - 1]: the bits of the l segments from ``start``, round the ring."""
    ring = _segments(distance)
    parts = [((1 << ring[i + 1]) - (1 << ring[i])) for i in range(distance + 1)]
    masks = [[sum(parts[(s + k) % len(parts)] for k in range(n + 1)) for n in range(len(parts))] for s in range(len(parts))]
    return np.array(masks, np.uint64)


def follow_chain(differing: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Positions of the pairs that keep to the budget of every chain length.

    ``differing``: the bits in which each pair differs. ``masks``: the chains from one start, or one row a pair.
    """
    left = np.arange(len(differing))
    for n in range(masks.shape[-1]):
        mask = masks[n] if masks.ndim == 1 else masks[left, n]
        left = left[np.bitwise_count(differing[left] & mask) <= n]
        if not len(left):
            break
    return left


def connect(values: np.ndarray, masks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all linked members of one bucket: each new member is met once."""
    rest = values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = follow_chain(rest ^ one, masks)
            if len(near):
                found = rest[near]
                yield np.full(len(found), one), found
                queue.extend(found)
                rest = np.delete(rest, near)


def link_buckets(distance: int):
    """A function for ``mapInArrow`` over (key, value) rows sorted by key: links (a, b) between values."""
    chains = _chain_masks(distance)

    def finish(rows: pa.Table) -> pa.RecordBatch | None:
        keys = rows.column("key").to_numpy()
        values = rows.column("value").to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        sizes = np.diff(edges)
        left, right = [], []
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        for gap in range(1, min(SMALL_BUCKET, int(sizes.max(initial=1)))):
            one = np.flatnonzero(small[:-gap] & (keys[gap:] == keys[:-gap]))
            near = one[follow_chain(values[one] ^ values[one + gap], chains[(keys[one] >> 58)])] if len(one) else one
            left.append(values[near])
            right.append(values[near + gap])
        for g in np.flatnonzero(sizes > SMALL_BUCKET):
            for a, b in connect(values[edges[g] : edges[g + 1]], chains[keys[edges[g]] >> 58]):
                left.append(a)
                right.append(b)
        if not sum(map(len, left)):
            return None
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sorted_groups(batches, "key", finish)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text, any other columns).

    component_id is the smallest doc_id that can be reached over links, the row's own included.
    Texts that are null, empty or without words share fingerprint 0. Rows with a null doc_id take
    part; a component of such rows alone has a null component_id. Repeated rows are returned each.
    """
    if not 1 <= max_distance <= 12:
        raise ValueError("max_distance must be from 1 to 12")
    shared_dir(docs.sparkSession)  # makes sure checkpoints have a folder
    marked = fingerprints(docs, shingle_words).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    buckets = groups.select(F.explode(bucket_keys(F.col("fingerprint"), max_distance)).alias("key"), F.col("fingerprint").alias("value"))
    links = buckets.repartition("key").sortWithinPartitions("key").mapInArrow(link_buckets(max_distance), "a long, b long")
    linked = connected_components(links).checkpoint()
    lowest = (
        linked.join(groups, linked["node"] == groups["fingerprint"])
        .groupBy("component").agg(F.min("first").alias("lowest"))
    )
    ids = linked.join(lowest, "component").select(F.col("node").alias("fingerprint"), "lowest")
    named = groups.join(ids, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "first").alias("component_id")).checkpoint()
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller doc_id; all columns stay.

    Rows with a null doc_id cannot be told apart, so they all stay if any of them would.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    gone = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("doc_id").isNotNull())
    return docs.join(gone.select(F.col("doc_id").alias("__gone")).distinct(), F.col("doc_id") == F.col("__gone"), "left_anti")
