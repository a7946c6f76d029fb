"""Pack examples into training sequences by vector bin packing.

A sequence is limited in three ways at once: its tokens, its segments (pieces of examples, each of which costs an entry in the attention
mask) and its tokens that bear loss (those of answers, not of prompts). A sequence is filled by the dot-product heuristic: of all examples that still fit, the next is the
one whose needs, each as a share of its limit, have the greatest dot product with the room that is left. So what is plentiful gets used first.

When nothing fits whole, one example is cut to fill the rest and goes on in the next sequence. A sequence that can't be filled,
as when examples run out, is cut into ones whose lengths are powers of two; these have batch shapes of their own and need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.bpe import Vocabulary
from trendlens.llm.words import slices

#: Tokens that a task packs at a time.
HELD = 1 << 22

#: An example's number, the first of its tokens in the piece, and their number.
Piece = tuple[int, int, int]


class Packer:
    """``quiet``: how many tokens at the start of each example bear no loss."""

    def __init__(self, lengths: list[int], quiet: list[int], tokens: int, segments: int, loss: int, cut: bool = True):
        self.lengths, self.quiet, self.cut = lengths, quiet, cut
        self.limits = np.array([tokens, segments, loss])

    def longest(self, example: int, start: int, end: int, room: np.ndarray) -> int:
        """How many tokens from ``start`` on the room allows."""
        return max(0, min(end - start, int(room[0]), max(self.quiet[example] - start, 0) + int(room[2])))

    def needs(self, piece: Piece) -> tuple[int, int, int]:
        example, start, length = piece
        return length, 1, max(0, start + length - max(start, self.quiet[example]))

    def pieces(self) -> Iterator[Piece]:
        """The examples; those that no sequence could hold are cut."""
        for example, length in enumerate(self.lengths):
            start = 0
            while start < length:
                size = self.longest(example, start, length, self.limits)
                yield example, start, size
                start += size

    def pack(self) -> Iterator[list[Piece]]:
        """Sequences that hold every token once."""
        pieces = list(self.pieces())
        if not pieces:
            return
        # Examples with the same needs are one kind.
        kinds, which = np.unique(np.array([self.needs(p) for p in pieces]), axis=0, return_inverse=True)
        waiting: list[list[Piece]] = [[] for _ in kinds]
        for piece, kind in zip(pieces, which.tolist()):
            waiting[kind].append(piece)
        shares, number = kinds / self.limits, np.bincount(which)
        rest: Piece | None = None
        while rest or number.any():
            held = [rest] if rest else []
            room = self.limits - (self.needs(rest) if rest else 0)
            rest = None
            while True:
                value = np.where(number > 0, shares @ (room / self.limits), -1.0)
                fitting = np.where((kinds <= room).all(axis=1), value, -1.0)
                best = int(fitting.argmax())
                if fitting[best] < 0:
                    break
                held.append(waiting[best].pop())
                number[best] -= 1
                room = room - kinds[best]
            best = int(value.argmax())
            if self.cut and value[best] >= 0 and room[1] > 0:
                example, start, length = waiting[best][-1]
                if size := self.longest(example, start, start + length, room):
                    waiting[best].pop()
                    number[best] -= 1
                    held.append((example, start, size))
                    rest = (example, start + size, length - size)
            yield from powers_of_two(held) if self.cut and sum(p[2] for p in held) < self.limits[0] else [held]


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The same tokens in sequences whose lengths are different powers of two."""
    left = sum(length for _, _, length in pieces)
    pieces = pieces[::-1]
    while left:
        size, held = 1 << (left.bit_length() - 1), []
        left -= size
        while size:
            example, start, length = pieces.pop()
            if length > size:
                pieces.append((example, start + size, length - size))
                length = size
            held.append((example, start, length))
            size -= length
        yield held


_OUT = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def pack(
    examples: DataFrame,
    vocabulary_file: str,
    end_id: int,
    tokens: int = 2048,
    segments: int = 64,
    loss: int | None = None,
    cut: bool = True,
    prompt: str | None = None,
) -> DataFrame:
    """Encode every row of ``examples`` (doc_id, text, any other columns), end it with ``end_id`` and pack all of them.

    Returns a row for each piece: doc_id, start (its example's tokens before it), length, doc_tokens (of its example), sequence_id, offset
    (of the piece in the sequence) and ids (unsigned 32-bit integers, little-endian).

    ``prompt`` names a column of text that comes before ``text`` and bears no loss; without it, all tokens bear loss. ``loss`` limits the tokens with loss in a
    sequence (by default, like ``tokens``). Without ``cut``, only examples beyond a limit are cut and sequences may need padding. Null texts are empty: such an
    example is its end id. Rows with the same doc_id stay apart, as examples of their own.

    Each task packs what it reads, so nothing is shuffled.
    """
    vocabulary = Vocabulary(examples.sparkSession, vocabulary_file)
    limits = (tokens, segments, loss or tokens, cut)

    def flush(held: list[tuple[int | None, np.ndarray, int]], number: int) -> Iterator[pa.RecordBatch]:
        packed = Packer([len(ids) for _, ids, _ in held], [quiet for _, _, quiet in held], *limits).pack()
        rows: list[tuple] = []
        for sequence, pieces in enumerate(packed, number):
            for (example, start, length), before in zip(pieces, accumulate((p[2] for p in pieces), initial=0)):
                doc, ids, _ = held[example]
                rows.append((doc, start, length, len(ids), sequence, before, ids[start : start + length].tobytes()))
        for first in range(0, len(rows), 1 << 14):
            columns = zip(*rows[first : first + (1 << 14)])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _OUT)], schema=_OUT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        number, held, size = TaskContext.get().partitionId() << 33, [], 0
        for batch in slices(batches, "text", 2 << 20):
            prompts = codec.encode(batch.column("prompt").to_pylist())
            for doc, before, own in zip(batch.column("doc_id").to_pylist(), prompts, codec.encode(batch.column("text").to_pylist())):
                held.append((doc, np.concatenate([before, own, [end_id]]).astype("<u4"), len(before)))
                size += len(held[-1][1])
            if size >= HELD:
                for out in flush(held, number):
                    number = out.column("sequence_id")[-1].as_py() + 1
                    yield out
                held, size = [], 0
        if held:
            yield from flush(held, number)

    before = F.col(prompt) if prompt else F.lit("")
    rows = examples.select(F.col("doc_id").cast("long"), before.alias("prompt"), "text")
    return rows.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
