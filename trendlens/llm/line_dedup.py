r"""Remove lines that several documents share, keeping each in its first document.

A line's key is the line without white space (``[\x20\x09-\x0D]``) at its ends and with A-Z lower-cased. Keys
of at least ``min_chars`` code points found in two or more documents lose their lines everywhere
but in the document with the smallest doc_id.

The keys' hashes are dealt over shards. Each shard holds its repeated keys in arrays (fingerprint, number of
documents, first document) behind a minimal perfect hash; a key that occurs once has no entry and
is told by the fingerprint. Documents ask the arrays for their lines' hashes. A shard that is asked
more often than the average, as for a line that every third document holds, is copied so that each
copy answers its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from trendlens.llm.minimal_hash import MinimalHash
from trendlens.llm.words import ASCII_LOWER, slices
from trendlens.sources.store import run_dir

#: Lines whose hashes a shard holds at most, about.
SHARD_LINES = 1 << 22
#: Stands for a null doc_id: after all others.
_LAST = 2**63 - 1
_INDEX = "sizes binary, words binary, marks binary, n_docs binary, firsts binary"


def line_keys(text: str | None, min_chars: int) -> set[bytes]:
    lines = (text or "").encode().translate(ASCII_LOWER).split(b"\n")
    keys = {k for line in lines if len(k := line.strip()) >= min_chars}
    return {k for k in keys if len(k) >= 4 * min_chars or len(k.decode()) >= min_chars}


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, key, mark): two hashes of every different line key of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys = [line_keys(t.as_py(), min_chars) for t in batch.column("text")]
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(k) for k in keys])
            flat = [k for doc in keys for k in doc]
            # Seed 42 and XXH64 make the key what Spark's own xxhash64() gives.
            hashes = np.array([xxhash.xxh64_intdigest(k, 42) for k in flat], np.uint64).view(np.int64)
            marks = np.array([xxhash.xxh32_intdigest(k) for k in flat], np.uint32).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes), pa.array(marks)], ["doc_id", "key", "mark"])

    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, key long, mark long")


def _build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The arrays of one shard from its rows (shard, key, mark, first, n_docs)."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    shards, keys = rows.column("shard").to_numpy(), rows.column("key").to_numpy().view(np.uint64)
    for shard in np.unique(shards):
        # Of two lines with the same 64-bit key, one in billions of lines, only one is looked up.
        own = np.flatnonzero(shards == shard)
        own = own[np.unique(keys[own], return_index=True)[1]]
        index = MinimalHash.build(keys[own])
        order = np.empty(len(own), np.int64)
        order[index.find(keys[own])] = own
        arrays = [index.sizes, index.words, *(rows.column(c).to_numpy()[order].astype(t) for c, t in (("mark", "<u4"), ("n_docs", "<i8"), ("first", "<i8")))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
            ["shard", "sizes", "words", "marks", "n_docs", "firsts"],
        )


def _ask_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows sorted so that a shard's arrays come before the hashes that ask for them."""
    index = marks = firsts = None
    slot = -1
    for batch in batches:
        slots = batch.column("slot").to_numpy()
        starts = np.flatnonzero(np.diff(slots, prepend=-1)) if len(slots) else []
        for start, end in zip(starts, [*starts[1:], len(slots)]):
            part = batch.slice(start, end - start)
            if slots[start] != slot:
                slot, index = slots[start], None
            if part.column("words")[0].is_valid:
                sizes, words, marks, firsts = (
                    np.frombuffer(part.column(c)[0].as_py(), t) for c, t in (("sizes", "<i8"), ("words", "<u8"), ("marks", "<u4"), ("firsts", "<i8"))
                )
                index, part = MinimalHash(sizes, words), part.slice(1)
            if index is None or not part.num_rows:  # no line of this shard is repeated
                continue
            keys, docs = part.column("key").to_numpy(zero_copy_only=False), part.column("doc_id").to_numpy(zero_copy_only=False)
            at = index.find(keys.astype(np.int64).view(np.uint64))
            drop = (at >= 0) & (marks[at] == part.column("mark").to_numpy(zero_copy_only=False)) & (firsts[at] != docs)
            if drop.any():
                yield pa.RecordBatch.from_arrays([pa.array(docs[drop], pa.int64()), pa.array(keys[drop], pa.int64())], ["doc_id", "key"])


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, keys): for each document that loses lines, the hashes of their keys. A null doc_id is the largest long."""
    spark = docs.sparkSession
    path = run_dir(spark, "line_hashes")
    line_hashes(docs, min_chars).write.parquet(path)
    lines = spark.read.parquet(path)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), lines.count() // SHARD_LINES)
    lines = lines.withColumn("shard", F.pmod(F.shiftright("key", 20), F.lit(shards)).cast("int"))
    repeated = (
        lines.groupBy("shard", "key", "mark")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n_docs"))
        .where(F.col("first") < F.col("last"))
    )
    index = (
        repeated.drop("last").repartitionById(shards, F.col("shard"))
        .mapInArrow(_build_index, f"shard int, {_INDEX}")
    )
    asked = {r["shard"]: r["count"] for r in lines.groupBy("shard").count().collect()}  # a row for each shard
    fair = max(1, sum(asked.values()) // shards)
    copies = [-(-asked.get(s, 0) // fair) or 1 for s in range(shards)]
    firsts = np.cumsum([0, *copies]).tolist()
    # An Arrow table needs no Python workers, which rows in a list would start and keep.
    counted = pa.table([pa.array(x, pa.int32()) for x in (range(shards), firsts[:-1], copies)], ["shard", "slot", "copies"])
    routes = F.broadcast(spark.createDataFrame(counted))
    answers = index.join(routes, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    answers = answers.select((F.col("slot") + F.col("copy")).alias("slot"), F.lit(0).alias("turn"), "sizes", "words", "marks", "firsts")
    questions = lines.join(routes, "shard").select(
        (F.col("slot") + F.pmod(F.xxhash64("doc_id"), "copies")).cast("int").alias("slot"), F.lit(1).alias("turn"), "doc_id", "key", "mark"
    )
    drops = (
        answers.unionByName(questions, allowMissingColumns=True)
        .repartitionById(firsts[-1], F.col("slot"))
        .sortWithinPartitions("slot", "turn")
        .mapInArrow(_ask_index, "doc_id long, key long")
    )
    return drops.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


@F.arrow_udf(StructType().add("text", StringType()).add("n_dropped", LongType()))
def _without_lines(text: pa.Array, keys: pa.Array) -> pa.Array:
    """Each text without the lines whose key has one of the hashes."""
    texts, dropped = [], []
    for whole, hashes in zip(text, keys):
        if not hashes.is_valid:
            texts.append(None)
            dropped.append(0)
            continue
        gone, raw = set(hashes.values.to_pylist()), whole.as_py().encode()
        own = (xxhash.xxh64_intdigest(line.strip(), 42) for line in raw.translate(ASCII_LOWER).split(b"\n"))
        lines = raw.split(b"\n")
        kept = [line for line, key in zip(lines, own) if (key - 2**64 if key >> 63 else key) not in gone]
        texts.append(b"\n".join(kept))
        dropped.append(len(lines) - len(kept))
    return pa.StructArray.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())], ["text", "n_dropped"])


# Spark repeats a deterministic function below a filter on its result, which would send every text to a second Python worker.
_without_lines = _without_lines.asNondeterministic()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) with the remaining lines in text, plus n_lines and n_dropped.

    n_lines counts the lines before, n_dropped those removed; columns of these names are replaced. A
    null text is one empty line and becomes an empty text. Rows with the same doc_id are one document, as
    are all rows with a null doc_id, which comes last. A document that loses every line keeps an empty text.
    """
    gone = repeated_lines(docs, min_chars).select(F.col("doc_id").alias("__doc"), F.col("keys").alias("__keys"))
    joined = docs.join(gone, F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)) == F.col("__doc"), "left")
    text = F.coalesce("text", F.lit(""))
    lines = lambda column: F.char_length(column) - F.char_length(F.replace(column, F.lit("\n"), F.lit(""))) + 1
    # Only texts that lose lines are sent to Python.
    left = _without_lines(F.when(F.col("__keys").isNotNull(), text), "__keys")
    return (
        joined.withColumn("__left", left)
        .withColumn("n_lines", lines(text).cast("long"))
        .withColumn("n_dropped", F.col("__left.n_dropped"))
        .withColumn("text", F.coalesce("__left.text", text))
        .drop("__doc", "__keys", "__left")
    )
