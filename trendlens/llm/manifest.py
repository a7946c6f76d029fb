"""A Merkle manifest of documents: one hash stands for all rows, and any row can be proved to belong to it.

A row's leaf is the SHA-256 of its fields. The leaves of a source, by ascending doc_id, are hashed ``FAN`` at a time until one
hash is left. The hashes of all sources, ordered by source with null first, likewise give the root. Digests are hashed as lowercase hex text.

Only every ``APART``-th level of a tree is stored. A proof needs the siblings on every level: for each aligned subtree, the levels between are
made again from the stored nodes below, give their siblings and are dropped. Subtrees are small and equal, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.sources.store import list_children, run_dir

FAN = 16
APART = 2
SPAN = FAN**APART

#: Siblings of a node on each level up to the root: what is hashed before it and after it.
_PROOF = "array<struct<left:string,right:string>>"


def leaf(*values: Column) -> Column:
    """The hash of a row's values, each as its length in bytes, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; another leaf than the proved one gives another root."""
    return F.aggregate(proof, node, lambda own, level: F.sha2(F.concat(level["left"], own, level["right"]), 256))


def _numbered(nodes: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``nodes`` (tree, node, ...) with each one's place in its tree, from 0, and the tree's size."""
    sort = ["tree", *order, "node"]
    nodes.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = nodes.sparkSession.read.parquet(path).withColumn("__part", F.shiftright("__row", 33))
    tree = Window.partitionBy("tree")  # a row for each part of the shuffle that holds some of it
    runs = rows.groupBy("tree", "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    before = F.sum("__n").over(tree.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("__before", F.coalesce(before, F.lit(0))).withColumn("size", F.sum("__n").over(tree))
    placed = rows.join(runs, ["tree", "__part"]).withColumn("place", F.col("__row") - F.col("__first") + F.col("__before"))
    return placed.drop("__row", "__part", "__first", "__n", "__before")


def _subtrees(level: DataFrame) -> DataFrame:
    """Up to ``SPAN`` neighbouring nodes of one tree in each row, with the levels above them: ``level0``, ``level1``, ..."""
    columns = [c for c in level.columns if c not in ("tree", "size", "place")]
    top = F.floor(F.col("place") / SPAN).alias("top")
    rows = level.groupBy("tree", "size", top).agg(F.sort_array(F.collect_list(F.struct("place", *columns))).alias("nodes"))
    rows = rows.withColumn("level0", F.col("nodes.node"))
    for k in range(APART):
        below = F.col(f"level{k}")
        starts = F.sequence(F.lit(1), F.size(below), F.lit(FAN))
        parents = F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(below, i, FAN), ""), 256))
        rows = rows.withColumn(f"level{k + 1}", F.when(F.col("size") > FAN**k, parents).otherwise(below))
    return rows


def _grow(leaves: DataFrame, path: str) -> DataFrame:
    """Store the trees' levels under ``path``; returns (tree, node) of their tops."""
    spark, level = leaves.sparkSession, 0
    leaves.write.parquet(f"{path}/level=0")
    while True:
        nodes = spark.read.parquet(f"{path}/level={level}")
        if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
            return nodes.select("tree", "node")
        tops = _subtrees(nodes).select("tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("top").alias("place"), F.col(f"level{APART}")[0].alias("node"))
        level += 1
        tops.write.parquet(f"{path}/level={level}")


def _prove(spark: SparkSession, path: str, tops: DataFrame) -> DataFrame:
    """The leaves stored under ``path`` with their proofs, from those of the trees' tops (tree, proof, any other columns)."""
    last = len(list_children(spark, path)) - 1
    above = spark.read.parquet(f"{path}/level={last}").join(tops, "tree")
    given = [c for c in tops.columns if c not in ("tree", "proof")]
    for number in reversed(range(last)):
        level = spark.read.parquet(f"{path}/level={number}")
        rows = _subtrees(level).join(above.select("tree", F.col("place").alias("top"), "proof", *given), ["tree", "top"])
        rows = rows.select("*", F.posexplode("nodes").alias("at", "own"))
        levels = []
        for k in range(APART):
            nodes, at = F.col(f"level{k}"), F.floor(F.col("at") / FAN**k).cast("int")
            turn = at % FAN
            left, right = F.slice(nodes, at - turn + 1, turn), F.slice(nodes, at + 2, FAN - 1 - turn)
            siblings = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
            levels.append(F.when(F.col("size") > FAN**k, siblings))
        own = F.filter(F.array(*levels), lambda level: level.isNotNull())
        columns = [F.col(f"own.{c}").alias(c) for c in level.columns if c not in ("tree", "size")]
        above = rows.select("tree", *columns, F.concat(own, "proof").cast(_PROOF).alias("proof"), *given)
    return above


def write_manifest(docs: DataFrame, path: str, kept: Sequence[str] = ()) -> None:
    """Hash every row of ``docs`` (doc_id, source, lang, n_chars, text, any other columns) and write the manifest to ``path``.

    Columns named in ``kept`` are stored beside the leaves. Null values count as such; rows with the same doc_id stay apart, ordered
    by their hash, and null doc_ids come first. An empty table has a manifest without leaves.
    """
    spark = docs.sparkSession
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    # Sorts like the source, with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), leaf(*fields).alias("node"), "doc_id", *kept)
    tops = _grow(_numbered(leaves, ["doc_id"], run_dir(spark, "manifest")), f"{path}/documents")
    sources = tops.select(F.lit("").alias("tree"), "node", F.col("tree").alias("source"))
    _grow(_numbered(sources, ["source"], run_dir(spark, "manifest")), f"{path}/sources")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, kept columns, leaf, subroot, root, proof) of every row: subroot is the hash of its source, root that of all.

    ``fold`` of the leaf and the proof gives the root.
    """
    whole = spark.read.parquet(f"{path}/sources/level={len(list_children(spark, f'{path}/sources')) - 1}")
    top = whole.select("tree", F.col("node").alias("root"), F.array().cast(_PROOF).alias("proof"))
    sources = _prove(spark, f"{path}/sources", top)
    tops = sources.select(F.col("source").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    proofs = _prove(spark, f"{path}/documents", tops).withColumnRenamed("node", "leaf")
    kept = [c for c in proofs.columns if c not in ("tree", "size", "place", "doc_id", "leaf", "subroot", "root", "proof")]
    return proofs.select("doc_id", *kept, "leaf", "subroot", "root", "proof")
