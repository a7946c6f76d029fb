"""Which tokens of two vocabularies stand for the same text, over a whole corpus.

Both encode a space and the text: A is a byte-level BPE vocabulary, B a sentencepiece model. Two tokens are linked where their bytes overlap. Byte offsets
at which tokens of both end cut a text into groups, the smallest stretches that both encode alone.

How often two ids are linked is counted by inverted bitmaps. Documents are numbered in blocks. For each pair of ids, a block
holds the bitmap of the documents that link it, and further bitmaps, the planes, whose bits spell how often each does so beyond the first time. Blocks
hold different documents, so the union of a pair's bitmaps has as many bits as they have together: the first plane gives its documents, all planes
with their weights its links. Scores go back the same way: a block gets the count of each of its pairs and adds it to the documents in the pair's planes. No row is
made for a pair in a document, only for a pair in a block.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.bpe import Codec, Vocabulary
from trendlens.llm.words import slices
from trendlens.sources.store import run_dir

#: Documents and (pair, document) entries in a block, unless one document has more.
BLOCK_DOCS, BLOCK_ENTRIES = 1 << 16, 1 << 20
#: Bytes of text aligned at once.
AT_ONCE = 1 << 20
#: Bytes of words whose ids a task keeps before it starts anew.
REMEMBERED = 1 << 22

_WORD = re.compile(rb" +[^ ]*")
#: Both vocabularies split here: white space never follows anything else inside a token.
_PART = re.compile(rb"[0-9A-Za-z.,](?= )")

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_INDEX = "n_docs int, pairs array<struct<pair:long,docs:long,links:long>>, keys binary, sizes binary, few binary, many binary"


_ROWS = pa.schema(
    [("block", pa.int64()), ("slot", pa.int32()), *((c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string())]
    + [("n_docs", pa.int32()), ("pairs", pa.list_(pa.struct([("pair", pa.int64()), ("docs", pa.int64()), ("links", pa.int64())])))]
    + [(c, pa.binary()) for c in ("keys", "sizes", "few", "many")]
)


class Pieces:
    """Encoder of a sentencepiece model that remembers words. No piece has a space after another character, so words are encoded alone."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [self.model.id_to_piece(i)]]
        if any(b" " in p.lstrip(b" ") for p in self.bytes):
            raise ValueError("pieces must have spaces at their start only")
        self.sizes = np.array([*map(len, self.bytes)])
        self.known: dict[bytes, bytes] = {}
        self.misspelt: set[bytes] = set()  # words whose pieces don't spell them
        self.held = 0

    def encode(self, text: bytes) -> np.ndarray | None:
        """Ids of a text that starts with a space; None if they don't spell the same bytes."""
        words = _WORD.findall(text)
        if new := set(words).difference(self.known):
            if self.held > REMEMBERED:
                self.known.clear()
                self.misspelt.clear()
                self.held, new = 0, set(words)
            self.learn(list(new))
        if self.misspelt and not self.misspelt.isdisjoint(words):
            return None
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def learn(self, words: list[bytes]) -> None:
        """Encode words, all at once, and remember their ids."""
        found = self.model.encode([w[1:].decode() for w in words], num_threads=1)
        if not all(found):
            found = [ids or [self.model.piece_to_id("▁")] for ids in found]  # the space that the model adds to all but empty texts
        ends = list(accumulate(map(len, found)))
        ids = np.fromiter(chain.from_iterable(found), np.int32, ends[-1])
        sizes = np.diff(np.concatenate([[0], np.cumsum(self.sizes[ids])])[[0, *ends]])
        if b"".join(map(self.bytes.__getitem__, ids.tolist())) != b"".join(words) or not np.array_equal(sizes, [*map(len, words)]):
            self.misspelt.update(w for w, own in zip(words, found) if b"".join(map(self.bytes.__getitem__, own)) != w)
        data = ids.tobytes()
        self.known.update(zip(words, (data[4 * a : 4 * b] for a, b in pairwise([0, *ends]))))
        self.held += sum(map(len, words))


def parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``AT_ONCE`` bytes that both vocabularies encode alone."""
    start = 0
    while found := _PART.search(text, start + AT_ONCE):
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


@dataclass
class Links:
    """What two vocabularies make of some texts that stand one after the other."""

    groups: list[str]
    stats: np.ndarray  # for each text: tokens of A and of B, groups, links
    text: np.ndarray  # for each link, the number of its text
    pair: np.ndarray  # and its ids: that of A times 2**32, plus that of B


class Aligner:
    def __init__(self, codec: Codec, model: bytes):
        self.a, self.b = codec, Pieces(model)
        self.a_sizes = np.array([*map(len, codec.pieces)])
        n_a, n_b = len(self.a_sizes), len(self.b.sizes)
        # An id as text, with what follows it inside a group and at its end.
        self.names = [f"{i}{mark}" for i in range(n_a) for mark in ",|"] + [f"{i}{mark}" for i in range(n_b) for mark in ",;"]

    def links(self, texts: list[bytes], b_ids: list[np.ndarray]) -> Links:
        a_ids = self.a.encode([t.decode() for t in texts])
        ends = np.cumsum([*map(len, texts)])
        a, b = np.concatenate(a_ids).astype(np.int64), np.concatenate(b_ids).astype(np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b.sizes[b])
        # Between two neighbouring ends, of either side, lies the overlap of exactly one pair of tokens.
        in_a, in_b = np.zeros((2, ends[-1] + 1), bool)
        in_a[a_ends], in_b[b_ends] = True, True
        cuts = np.flatnonzero(in_a | in_b)
        of_a, of_b = (np.cumsum(at) - at for at in (in_a[cuts], in_b[cuts]))
        a_last, b_last = in_b[a_ends], in_a[b_ends]
        n_cuts, n_groups = (np.diff(np.searchsorted(at, ends, "right"), prepend=0) for at in (cuts, a_ends[a_last]))
        text = np.repeat(np.arange(len(texts)), n_cuts)
        n_a, n_b = np.array([*map(len, a_ids)]), np.array([*map(len, b_ids)])
        # Group by group, the tokens of A come first: so many of the other side stand before each token.
        b_before = np.concatenate([[0], np.flatnonzero(b_last) + 1])[np.cumsum(a_last) - a_last]
        a_before = (np.flatnonzero(a_last) + 1)[np.cumsum(b_last) - b_last]
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + b_before] = 2 * a + a_last
        names[np.arange(len(b)) + a_before] = 2 * (len(self.a_sizes) + b) + b_last
        turns = np.cumsum([0, *(n_a + n_b)]).tolist()
        groups = ["".join(map(self.names.__getitem__, names[s:e].tolist()))[:-1] for s, e in zip(turns, turns[1:])]
        stats = np.stack([n_a, n_b, n_groups, n_cuts], 1)
        return Links(groups, stats, text, (a[of_a] << 32) | b[of_b])

    def align(self, texts: list[str | None]) -> Iterator[tuple[list[int], Links]]:
        """Links of all texts, some at a time, with the number of the text that each part belongs to."""
        numbers, held, b_ids, size = [], [], [], 0
        for number, text in enumerate(texts):
            if not text:
                continue
            own = list(parts(b" " + text.encode()))
            found = [self.b.encode(part) for part in own]
            if any(ids is None for ids in found):
                continue
            for part, ids in zip(own, found):
                numbers.append(number)
                held.append(part)
                b_ids.append(ids)
                size += len(part)
                if size >= AT_ONCE:
                    yield numbers, self.links(held, b_ids)
                    numbers, held, b_ids, size = [], [], [], 0
        if held:
            yield numbers, self.links(held, b_ids)


def pack_bitmaps(keys: np.ndarray, docs: np.ndarray, n_docs: int) -> dict[str, np.ndarray]:
    """Compressed bitmaps of ``docs``, one for each different key; ``keys`` ascend.

    A bitmap of few documents is the list of their numbers, one of many is its bits. ``sizes`` has the number of bits set in each.
    """
    own, sizes = np.unique(keys, return_counts=True)
    many = sizes * 16 > n_docs
    of_many = np.repeat(many, sizes)
    bits = np.zeros((int(many.sum()), n_docs), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[many]), docs[of_many]] = True
    return {"keys": own.astype("<i8"), "sizes": sizes.astype("<u4"), "few": docs[~of_many].astype("<u2"), "many": np.packbits(bits, axis=1)}


def unpack_bitmaps(packed: dict[str, np.ndarray], n_docs: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Key and document of every bit that is set."""
    keys, sizes = packed["keys"], packed["sizes"].astype(np.int64)
    many = sizes * 16 > n_docs
    yield np.repeat(keys[~many], sizes[~many]), packed["few"].astype(np.int64)
    at, docs = np.nonzero(np.unpackbits(packed["many"].reshape(int(many.sum()), -1), axis=1, count=n_docs)) if many.any() else (np.zeros(0, np.int64),) * 2
    yield keys[many][at], docs


@dataclass
class Block:
    """Documents as they are numbered, and how often each links each pair."""

    docs: list[tuple] = field(default_factory=list)
    entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    size: int = 0

    def add(self, pair: np.ndarray, doc: np.ndarray) -> None:
        pairs, which = np.unique(pair, return_inverse=True)
        cells, times = np.unique(which * BLOCK_DOCS + doc, return_counts=True)
        self.entries.append((pairs[cells // BLOCK_DOCS], cells % BLOCK_DOCS, times))
        self.size += len(cells)

    def index(self) -> dict:
        """The block's bitmaps. A key is the number of a pair, plus the number of pairs for each plane before."""
        if not self.entries:
            return {"n_docs": len(self.docs), "pairs": []} | dict.fromkeys(("keys", "sizes", "few", "many"), b"")
        pair, doc, times = map(np.concatenate, zip(*self.entries))
        pairs, which = np.unique(pair, return_inverse=True)
        # A long document comes in several parts.
        cells, at = np.unique(which * BLOCK_DOCS + doc, return_inverse=True)
        more = np.zeros(len(cells), np.int64)
        np.add.at(more, at, times)
        which, doc, more = cells // BLOCK_DOCS, cells % BLOCK_DOCS, more - 1
        keys, docs = [which], [doc]
        for plane in range(int(more.max()).bit_length()):
            has = (more >> plane) & 1 == 1
            keys.append(which[has] + (plane + 1) * len(pairs))
            docs.append(doc[has])
        packed = pack_bitmaps(np.concatenate(keys), np.concatenate(docs), len(self.docs))
        plane, own = np.divmod(packed["keys"], len(pairs))
        n_docs, n_links = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        n_docs[own[plane == 0]] = packed["sizes"][plane == 0]
        np.add.at(n_links, own, packed["sizes"] * weights(plane))
        rows = [{"pair": p, "docs": d, "links": n} for p, d, n in zip(pairs.tolist(), n_docs.tolist(), n_links.tolist())]
        return {"n_docs": len(self.docs), "pairs": rows} | {name: column.tobytes() for name, column in packed.items()}


def weights(plane: np.ndarray) -> np.ndarray:
    """What a bit of each plane counts: 1 for the first link, then 1, 2, 4, ... of those beyond it."""
    return np.int64(1) << np.maximum(plane - 1, 0)


@lru_cache(maxsize=1)
def _aligner(vocabulary: Vocabulary, digest: str, load) -> Aligner:
    return Aligner(vocabulary.codec(plain=True), load.value)


class Corpus:
    """The aligned documents of ``docs`` (doc_id, text, any other columns), stored under ``path``.

    Null and empty texts have no tokens, nor have texts that one of the vocabularies can't spell byte by byte. Special tokens written out in a text are
    plain text. Rows with the same doc_id stay apart. ``keep_groups`` stores the groups themselves, not just their digest.
    """

    def __init__(self, docs: DataFrame, vocabulary_file: str, piece_file: str, path: str | None = None, keep_groups: bool = False):
        spark = docs.sparkSession
        path = path or run_dir(spark, "alignment")
        rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _blocks(spark, vocabulary_file, piece_file), f"block long, slot int, {_DOCUMENT}, {_INDEX}"
        )
        digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
        groups = [F.col("groups")] if keep_groups else []
        rows.select("block", "slot", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, *groups, "n_docs", "pairs", "keys", "sizes", "few", "many").write.parquet(path)
        stored = spark.read.parquet(path)
        self.documents = stored.where("slot is not null").drop("n_docs", "pairs", "keys", "sizes", "few", "many")
        self.index = stored.where("slot is null").select("block", "n_docs", "pairs", "keys", "sizes", "few", "many")

    def pair_counts(self) -> DataFrame:
        """(a_id, b_id, docs, links, best) of every linked pair of ids: documents with it, its links, and whether no other id of A is linked to b_id more often."""
        totals = self._totals()
        return totals.select(F.shiftright("pair", 32).cast("int").alias("a_id"), "b_id", "docs", "links", "best")

    def _totals(self) -> DataFrame:
        totals = self.index.select(F.inline("pairs")).groupBy("pair").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))
        b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
        most = F.max("links").over(Window.partitionBy("b_id"))  # at most a row for each id of A
        return totals.withColumn("b_id", b_id).withColumn("best", F.col("links") == most)

    def scores(self) -> DataFrame:
        """The documents with n_best (links whose pair is best for its id of B) and count_sum (the corpus-wide counts of the pairs of all links)."""
        own = self.index.select("block", F.explode("pairs.pair").alias("pair"))
        given = own.join(self._totals().select("pair", "links", "best"), "pair")
        # As long and in the same order as the block's own pairs.
        given = given.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "links", "best"))).alias("given"))
        scored = self.index.drop("pairs").join(given, "block").mapInArrow(_return_scores, "block long, slot int, n_best long, count_sum long")
        zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
        names = [c for c in self.documents.columns if c not in ("block", "slot")]
        return self.documents.join(scored, ["block", "slot"], "left").select(*names, zero("n_best"), zero("count_sum"))


def _blocks(spark: SparkSession, vocabulary_file: str, piece_file: str):
    vocabulary = Vocabulary(spark, vocabulary_file)
    with open(piece_file, "rb") as file:
        model = file.read()
    digest, model = hashlib.sha256(model).hexdigest(), spark.sparkContext.broadcast(model)
    documents = ["block", "slot", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, digest, model)
        numbers = count(TaskContext.get().partitionId() << 33)
        number, block = next(numbers), Block()

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict.fromkeys(_ROWS.names) | {"block": number} | block.index()], _ROWS)

        for batch in slices(batches, "text", 2 * AT_ONCE):
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                if block.size >= BLOCK_ENTRIES or len(block.docs) + part.num_rows > BLOCK_DOCS:
                    yield close()
                    number, block = next(numbers), Block()
                first = len(block.docs)
                stats, groups = np.zeros((part.num_rows, 4), np.int64), [[] for _ in range(part.num_rows)]
                for texts, links in aligner.align(part.column("text").to_pylist()):
                    np.add.at(stats, texts, links.stats)
                    for text, own in zip(texts, links.groups):
                        groups[text].append(own)
                    block.add(links.pair, np.array(texts)[links.text] + first)
                ids = part.column("doc_id").to_pylist()
                block.docs += ids
                columns = [[number] * len(ids), range(first, first + len(ids)), ids, *stats.T, [";".join(g) for g in groups]]
                known = {name: pa.array(column, _ROWS.field(name).type) for name, column in zip(documents, columns)}
                yield pa.RecordBatch.from_arrays([known.get(f.name, pa.nulls(len(ids), f.type)) for f in _ROWS], schema=_ROWS)
        if block.docs:
            yield close()

    return run


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the count of each pair to the documents in its planes."""
    for batch in batches:
        for row in (batch.slice(k, 1) for k in range(batch.num_rows)):
            packed = {c: np.frombuffer(row.column(c)[0].as_py(), t) for c, t in (("keys", "<i8"), ("sizes", "<u4"), ("few", "<u2"), ("many", np.uint8))}
            n_docs, given = row.column("n_docs")[0].as_py(), row.column("given")[0].values
            links, best = given.field("links").to_numpy(), given.field("best").to_numpy(zero_copy_only=False)
            n_best, count_sum = np.zeros(n_docs, np.int64), np.zeros(n_docs, np.int64)
            for key, doc in unpack_bitmaps(packed, n_docs):
                plane, pair = np.divmod(key, len(links))
                weight = weights(plane)
                np.add.at(n_best, doc, weight * best[pair])
                np.add.at(count_sum, doc, weight * links[pair])
            block = np.full(n_docs, row.column("block")[0].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (block, np.arange(n_docs, dtype=np.int32), n_best, count_sum)], ["block", "slot", "n_best", "count_sum"])
