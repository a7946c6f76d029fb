"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can never be merged
across, so the text can be cut there and the fragments encoded on their own. Most such
cuts fall around words, so a batch of texts has few different fragments: each is encoded once and its
ids are copied to wherever it stands.

The library first splits a text by a pattern. A cut must not change how that pattern splits either side, so
none is made after white space (a space belongs to the word that follows) or before an apostrophe
(which could then start a contraction). Everywhere else the pattern sees both sides as it saw the whole.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.words import ragged, slices, span_hashes

#: Bytes of fragments whose ids a task keeps before it starts anew.
REMEMBERED = 1 << 20


def _byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, inverted."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def cut_table(tokens: list[bytes]) -> np.ndarray:
    """[first byte * 256 + second byte]: True where a text may be cut between the two."""
    text = np.frombuffer(b"".join(tokens), np.uint8).astype(np.int64)
    ends = np.cumsum([len(t) for t in tokens])
    pairs = text[:-1] * 256 + text[1:]
    inside = np.ones(len(pairs), bool)
    inside[ends[:-1] - 1] = False  # the last byte of a token and the first of the next
    cuts = np.ones((256, 256), bool)
    cuts.reshape(-1)[pairs[inside]] = False
    cuts[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = False
    cuts[128:] = False  # may end a wider white space character
    cuts[128:, 32] = ~np.isin(np.arange(128, 256) * 256 + 32, pairs[inside])  # white space after anything is safe
    cuts[:, 128:192] = False  # inside a character
    cuts[:, ord("'")] = False
    return cuts.reshape(-1)


class Codec:
    """Encoder and decoder of one vocabulary file's text. With ``plain``, special tokens written out in a text are plain text."""

    def __init__(self, vocabulary: str, plain: bool = False):
        self.vocabulary, self.plain = vocabulary, plain
        spec = json.loads(vocabulary)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("a byte-level vocabulary without normalizer and prefix space is needed")
        # Merging by rank is the same as merging by rule when ids ascend with the rules.
        made = [spec["model"]["vocab"]["".join(m)] for m in spec["model"]["merges"]]
        if made != sorted(set(made)):
            raise ValueError("the ids of merged tokens must ascend in the order of the merges")
        of = _byte_of_char()
        pieces = {i: bytes(of[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        self.special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        pieces |= self.special
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    # What only encoding needs is made when it is first used.

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    @cached_property
    def words(self):
        import tiktoken

        ranks = {p: i for i, p in enumerate(self.pieces) if p and i not in self.special}
        return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})._core_bpe

    @cached_property
    def cuts(self) -> np.ndarray:
        return cut_table([p for p in self.pieces if p])

    def cut(self, text: bytes) -> np.ndarray:
        """For each position of a text and its end: whether a fragment starts or ends there."""
        data = np.frombuffer(text, np.uint8)
        pairs = (data[:-1].astype(np.uint16) << np.uint16(8)) | data[1:]
        return np.concatenate([[True], self.cuts[pairs], [True]])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as the library gives them for the whole text, as unsigned 32-bit integers."""
        whole = [(text or "").encode() for text in texts]
        offsets = np.cumsum([0, *map(len, whole)])
        data = b"".join(whole)
        if not data:
            return [np.zeros(0, np.uint32) for _ in texts]
        at = self.cut(data)
        at[offsets] = True
        edges = np.flatnonzero(at)
        starts, sizes, raw = edges[:-1], np.diff(edges), np.frombuffer(data, np.uint8)
        _, first, which = np.unique(span_hashes(raw, starts, edges[1:]), return_index=True, return_inverse=True)
        # Every fragment is held against the one that stands for it, as crafted texts can share a hash.
        if not (np.array_equal(sizes[first][which], sizes) and np.array_equal(raw[ragged(starts[first][which], sizes)], raw)):
            first = which = np.arange(len(starts))
        found = self.look_up([data[a:b] for a, b in zip(starts[first].tolist(), edges[first + 1].tolist())])
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(lengths) - lengths
        ids = np.frombuffer(b"".join(found), np.uint32)[ragged(begins[which], lengths[which])]
        before = np.concatenate([[0], np.cumsum(lengths[which])])[np.searchsorted(edges, offsets)]
        return [ids[a:b] for a, b in pairwise(before.tolist())]

    def look_up(self, fragments: list[bytes]) -> list[bytes]:
        """The ids of each fragment; those not met before are encoded once."""
        if new := set(fragments).difference(self.known):
            if self.held > REMEMBERED:
                self.known.clear()
                self.held, new = 0, set(fragments)
            new = list(new)
            made = self.encode_fragments([f.decode() for f in new])
            self.known.update((f, array("I", ids).tobytes()) for f, ids in zip(new, made))
            self.held += sum(map(len, new))
        return list(map(self.known.__getitem__, fragments))

    def encode_fragments(self, parts: list[str]) -> list[list[int]]:
        """Ids of each fragment. A single word needs no splitting by the library's pattern, only merging."""
        merge = self.words.encode_single_piece
        found = [merge(p.encode()) if p.removeprefix(" ").isalpha() else None for p in parts]
        mixed = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(mixed, self.tokenizer.encode_batch_fast([parts[i] for i in mixed], add_special_tokens=False)):
            found[i] = e.ids
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(digest: str, plain: bool, load) -> Codec:
    return Codec(load.vocabulary, plain)


class Vocabulary:
    """The text of a vocabulary file, sent to tasks once; a worker builds its codec once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.digest = hashlib.sha256(text.encode()).hexdigest()
        self.sent = spark.sparkContext.broadcast(text)

    @property
    def vocabulary(self) -> str:
        return self.sent.value

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def codec(self, plain: bool = False) -> Codec:
        return _codec(self.digest, plain, self)


def encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, ids, n_tokens) of every row of ``docs`` (doc_id, text, any other columns).

    ids: the token ids as little-endian unsigned 32-bit integers in one binary value. Special tokens written
    out in a text become their id, as the library does by default. A null or empty text has no ids.
    """
    vocabulary = Vocabulary(docs.sparkSession, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in slices(batches, "text", 1 << 20):
            ids = [i.astype("<u4").tobytes() for i in codec.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")
    return out.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids, n_tokens) with the text of their ids in column text."""
    vocabulary = Vocabulary(encoded.sparkSession, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in slices(batches, "ids", 4 << 20):
            texts = [codec.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.select("doc_id", "ids", "n_tokens").mapInArrow(run, "doc_id long, ids binary, n_tokens long, text string")
