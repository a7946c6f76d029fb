r"""Find passages of a benchmark in documents, and drop or cut them.

Words are runs of ``[0-9A-Za-z]`` and non-ASCII characters, A-Z lower-cased. A phrase is ``window`` consecutive
words of an item, or the whole item if it has fewer. Each task gathers whole documents into shards of about a
million words, indexes each shard (``phrase_index``) and searches it for the phrases. Words
that no phrase contains only end a run there, which keeps the index small.

The benchmark is sent to the tasks in blocks of bounded size; each block goes over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.phrase_index import PhraseIndex
from trendlens.llm.words import WORDS_ONLY, slices
from trendlens.sources.store import run_dir

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD_WORDS = 1 << 20
_PAIRS = "array<array<int>>"
_SCHEMA = f"doc_id long, text string, n_words long, n_hit long, words {_PAIRS}, spans {_PAIRS}, items array<string>"
_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_hit", pa.int64())]
    + [("words", pa.list_(pa.list_(pa.int32()))), ("spans", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string()))]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS_ONLY).split()


class Phrases:
    """The phrases of one block of benchmark items, as rows of word numbers from 1."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[start : start + window]), set()).add(item)
        self.items = [sorted(i for i in own if i is not None) for own in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.array([p + (0,) * (window - len(p)) for p in owners], np.int64).reshape(-1, window)

    def find(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Word positions (counted through all documents) where phrases occur, and which ones."""
        sizes = np.array([len(d) + 1 for d in docs])
        text = np.zeros(int(sizes.sum()), np.int64)
        inside = np.ones(len(text), bool)
        inside[np.cumsum(sizes) - 1] = False
        text[inside] = np.concatenate(docs)
        keep = (text > 0) | (np.concatenate([[0], text[:-1]]) > 0)
        places = (np.cumsum(inside) - inside)[keep]
        if not len(places) or not len(self.rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        index = PhraseIndex(text[keep], len(self.numbers))
        low, high = index.search(self.rows, self.lengths)
        which = np.repeat(np.arange(len(low)), high - low)
        rows = np.concatenate([np.arange(a, b) for a, b in zip(low[high > low], high[high > low])] or [np.zeros(0, np.int64)])
        return places[index.locate(rows)], which


def _runs(hit: np.ndarray) -> list[list[int]]:
    """[start, end] of each run of True."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).reshape(-1, 2).tolist()


def _search(phrases: Phrases, rows: list[dict], docs: list[np.ndarray]) -> pa.RecordBatch:
    """Search one shard. The rows come back with what this block and earlier ones found."""
    places, which = phrases.find(docs)
    sizes = np.array([len(d) for d in docs])
    ends = np.cumsum(sizes)
    change = np.zeros(int(ends[-1]) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + phrases.lengths[which], -1)
    for row, first in zip(rows, (ends - sizes).tolist()):
        for start, end in row["words"]:
            change[first + start] += 1
            change[first + end] -= 1
    hit = np.cumsum(change[:-1]) > 0
    owner = np.searchsorted(ends, places, side="right")
    for d, phrase in np.unique(np.stack([owner, which], axis=1), axis=0).tolist():
        rows[d]["items"] = set(rows[d]["items"]).union(phrases.items[phrase])
        rows[d]["words"] = None
    for row, size, end in zip(rows, sizes.tolist(), ends.tolist()):
        row["n_words"] = size
        if row["words"] is None:
            row["words"] = _runs(hit[end - size : end])
            at = [m.span() for m in _WORD.finditer(row["text"])]
            row["spans"] = [[at[a][0], at[b - 1][1]] for a, b in row["words"]]
        row["n_hit"] = sum(b - a for a, b in row["words"])
        row["items"] = sorted(row["items"])
    return pa.RecordBatch.from_pylist(rows, _FOUND)


def _search_block(rows: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(sent.value, window)
        number = phrases.numbers.get
        shard, held, words = [], [], 0
        for batch in slices(batches, "text"):
            for row in batch.to_pylist():
                own = words_of(row["text"])
                held.append(np.fromiter(map(number, own, repeat(0)), np.int64, len(own)))
                shard.append(row)
                # Rows without words take memory too.
                words += max(len(own), len(row["text"] or "") // 8) + 8
                if words >= SHARD_WORDS:
                    yield _search(phrases, shard, held)
                    shard, held, words = [], [], 0
        if shard:
            yield _search(phrases, shard, held)

    return rows.mapInArrow(run, _SCHEMA)


def _blocks(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's (item_id, text) in lists that end once they hold ``max_chars``, one at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= max_chars:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 8 << 20) -> DataFrame:
    """What each row of ``docs`` (doc_id, text, any other columns) holds of ``benchmark`` (item_id, text).

    Returns doc_id; n_words; n_hit, the words inside any occurrence of a phrase; spans, [start, end] of each run of such words in code
    points; items, the different item_ids with phrases there, sorted as strings. Null texts have no words.
    Items without words are never found; those with a null item_id are found but not named.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast(_PAIRS).alias("words"), F.array().cast(_PAIRS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for number, block in enumerate(_blocks(benchmark, block_chars)):
        if number:  # the next block starts from what the last one found
            path = run_dir(spark, "passages")
            rows.write.parquet(path)
            rows = spark.read.parquet(path)
        rows = _search_block(rows, block, window)
    return rows.select("doc_id", "n_words", "n_hit", "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no phrase of the benchmark; all columns stay, and so do rows with a null doc_id."""
    found = find_passages(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("__found")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("__found"), "left_anti")


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without the spans of ``find_passages``."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s[1]))
    ends = F.concat(F.transform(spans, lambda s: s[0]), F.array(F.char_length(text)))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")
