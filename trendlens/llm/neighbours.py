"""Approximate nearest neighbours by a hierarchical k-means tree with best-bin-first search.

The tree is fitted on a bounded sample and then indexes every vector. A query visits leaves in the order in which a
priority queue gives them: the open branch whose centre has the largest inner product comes first. How many
leaves to visit is calibrated: for some of the queries the true neighbours are found over all vectors, and
visits widen until they would have reached the wanted share of them.

The vectors of a leaf are kept in blocks of bounded size, so a leaf may hold any share of all vectors. Queries are
sent to the blocks of their leaves and scored there in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trendlens.sources.store import shared_dir

BRANCHES = 8
#: Vectors in a block and queries compared with it at once.
BLOCK, AT_ONCE = 4096, 256


def _means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        own = np.argmax(rows @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        counts = np.bincount(own, minlength=k)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres, np.argmax(rows @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


@dataclass
class Tree:
    """Node i has the centres ``centres[i]`` with the nodes ``below[i]``, or is leaf number ``leaf[i]``."""

    centres: list = field(default_factory=list)
    below: list = field(default_factory=list)
    leaf: list = field(default_factory=list)
    n_leaves: int = 0

    @classmethod
    def fit(cls, rows: np.ndarray, leaf_rows: int) -> Tree:
        tree, rng = cls(), np.random.default_rng(11)

        def grow(part: np.ndarray) -> int:
            node = len(tree.leaf)
            tree.centres.append(None), tree.below.append(None), tree.leaf.append(-1)
            if len(part) > leaf_rows:
                centres, own = _means(part, BRANCHES, rng)
                groups = [k for k in range(BRANCHES) if (own == k).any()]
                if len(groups) > 1:
                    tree.centres[node] = centres[groups]
                    tree.below[node] = [grow(part[own == k]) for k in groups]
                    return node
            tree.leaf[node], tree.n_leaves = tree.n_leaves, tree.n_leaves + 1
            return node

        grow(rows)
        return tree

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        out, todo = np.empty(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if self.leaf[node] >= 0:
                out[at] = self.leaf[node]
                continue
            centres = self.centres[node]
            own = np.argmax(rows[at] @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
            todo += [(child, at[own == k]) for k, child in enumerate(self.below[node]) if (own == k).any()]
        return out

    def visits(self, query: np.ndarray, most: int, counts: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``most`` leaves for a query, best bin first, and more until they hold ``least`` vectors; ``counts``: those of each leaf."""
        found, queue, held = [], [(0.0, 0)], 0
        while queue and (len(found) < most or held < least):
            node = heapq.heappop(queue)[1]
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                held += (counts or {}).get(self.leaf[node], 0)
            else:
                for near, child in zip((self.centres[node] @ query).tolist(), self.below[node]):
                    heapq.heappush(queue, (-near, child))
        return found


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f4").reshape(-1, size)


def best_in_block(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row number, score) of each query's k best rows; ``own``: the id a query must not find."""
    q, v = queries.astype(np.float64), rows.astype(np.float64)
    rough = q @ v.T
    rough[own[:, None] == ids] = -np.inf
    # Equal vectors may differ in the last bits of a matrix product, so near ties are scored again one by one.
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
    slack = 1e-9 * np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max(initial=0)
    at, row = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    score = np.concatenate([(q[at[s : s + 65536]] * v[row[s : s + 65536]]).sum(axis=1) for s in range(0, len(at), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[row], -score, at))
    at, row, score = at[order], row[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    return at[rank < k], row[rank < k], score[rank < k]


def _usable(vector: Column) -> Column:
    """Not null, and all components there and finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(size: int):
    """Vectors as 32-bit floats in one binary value, which is what the tasks work on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy().astype("<f4").reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "vector"])

    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, sample: int = 20000, leaf_rows: int = 64, calibration: int = 128
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest found for each query, by inner product, ties to the smaller vec_id.

    ``vectors``: vec_id, embedding (array of 32-bit floats), any other columns. ``is_query`` marks the rows to search for among all
    others. Vectors that are null, zero or hold null or non-finite components take no part, nor do those of another length than
    most. ``sample`` bounds the vectors that the tree is fitted on (``leaf_rows`` of them in a leaf) and ``calibration`` the queries
    that set the number of visits; every vector is indexed and every query answered.
    """
    spark = vectors.sparkSession
    shared_dir(spark)  # makes sure checkpoints have a folder
    schema = "query_id long, rank int, vec_id long, score double"
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("asks")).where(_usable(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], schema)
    size, total = lengths[0]["n"], lengths[0]["count"]
    usable = usable.where(F.size("vector") == size)
    rows = usable.select("vec_id", "vector").mapInArrow(_packed(size), "vec_id long, vector binary")
    asks = usable.where("asks").select("vec_id", "vector").mapInArrow(_packed(size), "vec_id long, vector binary").dropDuplicates(["vec_id"])

    pick = F.xxhash64("vec_id")
    tree = Tree.fit(_matrix(rows.orderBy(pick, "vec_id").limit(sample).toArrow().column("vector"), size), leaf_rows)
    trial = asks.orderBy(pick, "vec_id").limit(calibration).toArrow()
    trial_ids, trial_rows = trial.column("vec_id").to_numpy(), _matrix(trial.column("vector"), size)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf_of(_matrix(batch.column("vector"), size)))], ["vec_id", "vector", "leaf"])

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(s, BLOCK) for s in range(0, whole.num_rows, BLOCK)):
                ids, leaves = batch.column("vec_id").to_numpy(), batch.column("leaf").to_numpy()
                q, v, score = best_in_block(trial_rows, trial_ids, _matrix(batch.column("vector"), size), ids, k)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (trial_ids[q], ids[v], leaves[v], score))], ["query_id", "vec_id", "leaf", "score"])

    indexed = rows.mapInArrow(index, "vec_id long, vector binary, leaf long").checkpoint()
    truth: dict[int, list[int]] = {}
    for r in _top(indexed.mapInArrow(search_all, "query_id long, vec_id long, leaf long, score double"), k).collect():
        truth.setdefault(r["query_id"], []).append(r["leaf"])
    needed = []
    for one, row in zip(trial_ids.tolist(), trial_rows):
        place = {leaf: n for n, leaf in enumerate(tree.visits(row, tree.n_leaves), 1)}
        needed += [place[leaf] for leaf in truth.get(one, [])]
    visits = int(np.quantile(needed, recall, method="higher")) if needed else 1

    counts = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}  # a row for each leaf of the tree
    pieces = np.array([-(-counts.get(leaf, 0) // BLOCK) for leaf in range(tree.n_leaves)], np.int64)
    firsts = np.concatenate([[0], np.cumsum(pieces)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, ids = batch.column("leaf").to_numpy(), batch.column("vec_id").to_numpy()
            spread = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % pieces[leaves]
            yield pa.RecordBatch.from_arrays([pa.array(firsts[leaves] + spread), pa.array(np.zeros(len(ids), np.int32)), *batch.columns[:2]], ["block", "turn", "vec_id", "vector"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, row in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                leaves = tree.visits(np.frombuffer(row, "<f4"), visits, counts, k + 1)
                blocks = np.concatenate([np.arange(firsts[leaf], firsts[leaf + 1]) for leaf in leaves])
                yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(np.ones(len(blocks), np.int32)), pa.array([one] * len(blocks), pa.int64()), pa.array([row] * len(blocks), pa.binary())], ["block", "turn", "vec_id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by block, its vectors before the queries sent to it."""
        block, ids, held = -1, [], []
        for batch in batches:
            blocks, turns = batch.column("block").to_numpy(), batch.column("turn").to_numpy()
            cuts = np.flatnonzero(np.diff(blocks * 2 + turns, prepend=-1))
            for start, end in zip(cuts, [*cuts[1:], len(blocks)]):
                part = batch.slice(start, end - start)
                if blocks[start] != block:
                    block, ids, held = blocks[start], [], []
                own, matrix = part.column("vec_id").to_numpy(), _matrix(part.column("vector"), size)
                if not turns[start]:
                    ids.append(own)
                    held.append(matrix)
                    continue
                if not ids:
                    continue
                if len(ids) > 1:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                for s in range(0, len(own), AT_ONCE):
                    q, v, score = best_in_block(matrix[s : s + AT_ONCE], own[s : s + AT_ONCE], held[0], ids[0], k)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (own[s : s + AT_ONCE][q], ids[0][v], score))], ["query_id", "vec_id", "score"])

    ddl = "block long, turn int, vec_id long, vector binary"
    sent = indexed.mapInArrow(place, ddl).union(asks.mapInArrow(route, ddl))
    found = sent.repartition("block").sortWithinPartitions("block", "turn").mapInArrow(compare, "query_id long, vec_id long, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
