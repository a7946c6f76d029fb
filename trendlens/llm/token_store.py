"""Token ids in binary shards with keyed access.

A store is a folder with two Parquet tables. Each row of ``shards`` is one shard of consecutive documents:

- ``payload``: the ids of its documents, one after the other, in 2 or 4 bytes each (``width``), little-endian
- ``doc_ids``: the documents' ids in the same order
- ``sizes``, ``words``: a minimal perfect hash from document keys to slots
- ``prints``, ``offsets``, ``lengths``: for each slot the key's fingerprint, the first id and the number of ids
- ``first_id``, ``last_id``: the range of doc_ids, by which a reader skips other shards
- ``part``, ``before``: the shard's part of the store and the ids before it in that part

``parts`` has the number of ids before each part. One document is thus found by a range check, one hash and one slice.
Documents ascend by doc_id through the whole store, null doc_ids first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.bpe import Vocabulary
from trendlens.llm.minimal_hash import MinimalHash
from trendlens.llm.words import slices

#: Ids in a shard, unless one document has more.
SHARD_IDS = 1 << 20
_NULL = -(2**63)
_SHARD = pa.schema(
    [(c, pa.int64()) for c in ("part", "before", "first_id", "last_id", "n_ids")]
    + [("width", pa.int32())]
    + [(c, pa.binary()) for c in ("doc_ids", "sizes", "words", "prints", "offsets", "lengths", "payload")]
)
_DDL = "part long, before long, first_id long, last_id long, n_ids long, width int, " + ", ".join(f"{f.name} binary" for f in _SHARD if f.type == pa.binary())


def _keys(doc_ids: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash key and fingerprint of each document; ``repeats`` tells rows with the same doc_id apart."""
    keys = doc_ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + repeats.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    prints = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys, (prints >> np.uint64(32)).astype("<u4")


def _shard(doc_ids: list[int], ids: list[np.ndarray], width: int, before: int) -> dict:
    docs = np.array(doc_ids, np.int64)
    new = np.concatenate([[True], docs[1:] != docs[:-1]])
    at = np.arange(len(docs))
    keys, prints = _keys(docs, at - np.maximum.accumulate(np.where(new, at, 0)))
    index = MinimalHash.build(keys)
    lengths = np.array([len(i) for i in ids], np.int64)
    order = np.empty(len(docs), np.int64)
    order[index.find(keys)] = at
    columns = {
        "doc_ids": docs, "sizes": index.sizes, "words": index.words, "prints": prints[order],
        "offsets": (np.cumsum(lengths) - lengths)[order], "lengths": lengths[order], "payload": np.concatenate(ids).astype(f"<u{width}"),
    }
    whole = {"part": TaskContext.get().partitionId(), "before": before, "first_id": doc_ids[0], "last_id": doc_ids[-1], "n_ids": int(lengths.sum()), "width": width}
    return whole | {name: column.tobytes() for name, column in columns.items()}


def write_store(docs: DataFrame, vocabulary_file: str, path: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode every row of ``docs`` (doc_id, text, any other columns), add ``end_id`` to each, and write the store to ``path``.

    A null or empty text has the end id alone. Rows with the same doc_id stay apart.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        width = 2 if max(len(codec.pieces) - 1, end_id) < 1 << 16 else 4
        doc_ids, ids, held, before = [], [], 0, 0
        for batch in slices(batches, "text", 2 << 20):
            for doc, own in zip(batch.column("doc_id").to_pylist(), codec.encode(batch.column("text").to_pylist())):
                doc_ids.append(_NULL if doc is None else doc)
                ids.append(np.append(own, np.uint32(end_id)))
                held += len(own) + 1
                if held >= shard_ids:
                    yield pa.RecordBatch.from_pylist([_shard(doc_ids, ids, width, before)], _SHARD)
                    doc_ids, ids, held, before = [], [], 0, before + held
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_shard(doc_ids, ids, width, before)], _SHARD)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    # The writer looks at its memory after each row, as one row is a whole shard.
    rows.mapInArrow(run, _DDL).write.option("compression", "zstd").option("parquet.page.size.row.check.min", "1").parquet(f"{path}/shards")
    # One row for each part of the shuffle, however many documents there are.
    sums = spark.read.parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts = accumulate((r["n"] for r in sums), initial=0)
    spark.createDataFrame([(r["part"], s) for r, s in zip(sums, starts)], "part long, start long").write.parquet(f"{path}/parts")


def _look_up(shard: dict, docs: np.ndarray, repeats: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(number in ``docs``, offset, ids) of the documents that the shard holds."""
    arrays = {c: np.frombuffer(shard[c], t) for c, t in (("sizes", "<i8"), ("words", "<u8"), ("prints", "<u4"), ("offsets", "<i8"), ("lengths", "<i8"))}
    keys, prints = _keys(docs, repeats)
    slots = MinimalHash(arrays["sizes"], arrays["words"]).find(keys)
    payload = np.frombuffer(shard["payload"], f"<u{shard['width']}")
    for k in np.flatnonzero((slots >= 0) & (arrays["prints"][slots] == prints)).tolist():
        start = int(arrays["offsets"][slots[k]])
        yield k, start, payload[start : start + int(arrays["lengths"][slots[k]])].astype("<u4")


def read_store(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the given documents, or of all.

    start: the ids of all documents before it; ids: unsigned 32-bit integers, little-endian. A doc_id that is not in the store has no row; one
    that occurs several times has several.
    """
    wanted = None if doc_ids is None else sorted(set(doc_ids))
    shards = spark.read.parquet(f"{path}/shards")
    if wanted is not None:
        near = (F.lit(d).between(F.col("first_id"), F.col("last_id")) for d in wanted)
        shards = shards.where(reduce(lambda a, b: a | b, near, F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (row for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
                docs = np.frombuffer(shard["doc_ids"], "<i8")
                new = np.concatenate([[True], docs[1:] != docs[:-1]])
                at = np.arange(len(docs))
                repeats = at - np.maximum.accumulate(np.where(new, at, 0))
                if wanted is not None:
                    docs = np.repeat(np.array(wanted, np.int64), int(repeats.max()) + 1)
                    repeats = np.tile(np.arange(int(repeats.max()) + 1), len(wanted))
                found = list(_look_up(shard, docs, repeats))
                before = shard["start"] + shard["before"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None if docs[k] == _NULL else int(docs[k]) for k, _, _ in found], pa.int64()), pa.array([before + s for _, s, _ in found], pa.int64()),
                        pa.array([len(i) for _, _, i in found], pa.int64()), pa.array([i.tobytes() for _, _, i in found], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return shards.join(parts, "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
