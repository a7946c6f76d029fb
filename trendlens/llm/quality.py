"""Score and filter documents by co-training two quality classifiers.

One classifier sees the text's content (how often each pair of neighbouring bytes occurs), the other
the page's metadata (source, language, length, and layout: lines, capitals, digits, marks,
words repeated at once). Each starts
from labelled documents. In every round, each labels the unlabelled documents it is surest of
and hands them to the other, and both are fitted again. Held-out labelled documents then calibrate
the two scores, and their calibrated log-odds are combined by a last small fit.

Fitting uses a bounded sample: ``sample`` labelled and as many unlabelled documents, taken by the hash of
their doc_id. Scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import slices, span_hashes

CONTENT = 512
_HASHED = 16  # buckets each for source and language
_LAYOUT = 9
META = 2 * _HASHED + _LAYOUT

#: The content feature of each pair of neighbouring bytes.
PAIR_FEATURE = np.random.default_rng(77).integers(0, CONTENT, 1 << 16).astype(np.int64)
_KINDS = np.zeros((6, 256), np.float32)
for _row, _bytes in enumerate((b"\n", range(65, 91), range(48, 58), b" \t", [b for b in range(33, 127) if not chr(b).isalnum()], range(128, 256))):
    _KINDS[_row, list(_bytes)] = 1


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each with a line end behind it, and where each begins, and the end."""
    whole = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"\n".join([*whole, b""]), np.uint8)
    return data, np.cumsum([0, *(len(t) + 1 for t in whole)])


def _pairs(data: np.ndarray) -> np.ndarray:
    """The pair that each byte forms with the one before it."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= data[:-1].astype(np.uint16) << np.uint16(8)
    return pairs


def content_features(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    pairs = PAIR_FEATURE[_pairs(data)]
    rows = [np.bincount(pairs[a:b], minlength=CONTENT) / (b - a) for a, b in zip(edges[:-1], edges[1:])]
    return np.array(rows, np.float32).reshape(-1, CONTENT)


def _repeats(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The share of each text's words that repeat the word before them."""
    inside = np.concatenate([[False], data > 32])  # every text ends in a line end
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    hashes = span_hashes(data, turns[::2], turns[1::2])
    before = np.searchsorted(turns[::2], edges)
    same = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)])])
    return np.diff(same[before]) / np.maximum(1, np.diff(before))


def metadata_features(data: np.ndarray, edges: np.ndarray, source: list, lang: list) -> np.ndarray:
    sizes = np.diff(edges)
    out = np.zeros((len(sizes), META), np.float32)
    for column, values in enumerate((source, lang)):
        for row, value in enumerate(values):
            out[row, column * _HASHED + xxhash.xxh32_intdigest(str(value)) % _HASHED] = 1
    for k, kind in enumerate(_KINDS):
        out[:, 2 * _HASHED + k] = np.add.reduceat(kind[data], edges[:-1], dtype=np.float32) / sizes
    out[:, -3] = _repeats(data, edges)
    out[:, -2] = np.log(sizes)
    out[:, -1] = np.sqrt(out[:, 2 * _HASHED + 4])  # few marks or many
    return out


@dataclass
class Linear:
    """Logistic regression over standardised features; ``weights`` and ``bias`` apply to the raw ones."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> Linear:
        """Balanced classes, accelerated gradient descent."""
        mean, spread = features.mean(axis=0), features.std(axis=0)
        scale = np.where(spread > 1e-7, 1 / np.maximum(spread, 1e-7), 0)
        x = np.concatenate([(features - mean) * scale, np.ones((len(features), 1))], axis=1).astype(np.float32)
        share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())).astype(np.float32)
        w = past = np.zeros(x.shape[1], np.float32)
        top = np.ones(x.shape[1], np.float32)
        for _ in range(20):  # the largest curvature sets the step
            top = x.T @ (share * (x @ top))
            norm = float(np.linalg.norm(top)) or 1.0
            top = top / norm
        for step in range(steps):
            ahead = w + (step / (step + 3)) * (w - past)
            error = share * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - good)
            past, w = w, ahead - (x.T @ error + penalty * ahead) / (norm / 4 + penalty)
        return cls((w[:-1] * scale).astype(np.float64), float(w[-1] - (w[:-1] * scale) @ mean))


@dataclass
class QualityModel:
    content: Linear
    metadata: Linear
    combine: Linear  # over the two calibrated scores
    calibrate: tuple[Linear, Linear]

    def log_odds(self, scores: np.ndarray) -> np.ndarray:
        """Combined log-odds from the raw scores of both views (a column each)."""
        return self.combine(np.stack([c(scores[:, [k]]) for k, c in enumerate(self.calibrate)], axis=1))


def co_train(
    views: tuple[np.ndarray, np.ndarray], good: np.ndarray, more: tuple[np.ndarray, np.ndarray], rounds: int = 3, share: float = 0.1
) -> QualityModel:
    """Fit from labelled rows (``good``: True or False) and unlabelled ones; ``views``: content and metadata.

    ``share``: part of the unlabelled rows that each view labels for the other in a round, the surest ones.
    """
    held = np.arange(len(good)) % 5 == 0
    if len({*good[held]}) < 2 or len({*good[~held]}) < 2:
        held[:] = False
    train = ~held
    models = [Linear.fit(v[train], good[train]) for v in views]
    given: list[dict[int, bool]] = [{}, {}]
    for _ in range(rounds if len(more[0]) else 0):
        for teacher in (0, 1):
            scores = models[teacher](more[teacher])
            order = np.argsort(scores)
            n_good = round(len(scores) * share * good.mean())
            n_bad = round(len(scores) * share * (1 - good.mean()))
            sure = [*((int(i), False) for i in order[:n_bad] if scores[i] < 0), *((int(i), True) for i in order[len(order) - n_good :] if scores[i] > 0)]
            given[1 - teacher] = dict(sure)
        for k in (0, 1):
            rows = np.array(list(given[k]), np.int64)
            models[k] = Linear.fit(np.concatenate([views[k][train], more[k][rows]]), np.concatenate([good[train], np.array([*given[k].values()], bool)]))
    test = held if held.any() else train
    scores = [m(v[test])[:, None] for m, v in zip(models, views)]
    calibrate = tuple(Linear.fit(s, good[test], 1e-2) for s in scores)
    return QualityModel(*models, Linear.fit(np.concatenate([c(s)[:, None] for c, s in zip(calibrate, scores)], axis=1), good[test], 1e-2), calibrate)


def _features(docs: DataFrame) -> DataFrame:
    """(good, content, metadata) of each row, as packed 32-bit floats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            data, edges = _flat(batch.column("text"))
            views = content_features(data, edges), metadata_features(data, edges, batch.column("source").to_pylist(), batch.column("lang").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("good"), *(pa.array([r.tobytes() for r in v], pa.binary()) for v in views)], ["good", "content", "metadata"])

    return docs.select("good", "text", "source", "lang").mapInArrow(run, "good boolean, content binary, metadata binary")


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000, rounds: int = 3) -> QualityModel | None:
    """Fit on at most ``sample`` labelled (doc_id, quality 0 or 1) and about as many unlabelled documents.

    None if the labels don't hold both kinds. Null labels are ignored.
    """
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("__id")).agg((F.max("quality") == 1).alias("good"))
    chosen = known.orderBy(F.xxhash64("__id"), "__id").limit(sample)
    n_docs = max(1, docs.count())
    part = F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / n_docs))
    labelled = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
    others = docs.where(part).join(known.select("__id"), F.col("doc_id") == F.col("__id"), "left_anti").withColumn("good", F.lit(None).cast("boolean"))
    rows = _features(labelled.unionByName(others, allowMissingColumns=True).select("good", "text", "source", "lang")).toArrow()
    good = rows.column("good").to_pandas().to_numpy()
    views = [np.frombuffer(b"".join(rows.column(c).to_pylist()), np.float32).reshape(len(rows), size) for c, size in (("content", CONTENT), ("metadata", META))]
    has = np.array([g is not None and g == g for g in good], bool)
    if len({bool(g) for g in good[has]}) < 2:
        return None
    return co_train(tuple(v[has] for v in views), good[has].astype(bool), tuple(v[~has] for v in views), rounds)


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = 6000, rounds: int = 3) -> DataFrame:
    """(doc_id, content_score, metadata_score, quality, keep) of every row of ``docs`` (doc_id, text, source, lang, any others).

    quality: calibrated probability that the document is good; keep: at least ``threshold``. Null texts
    count as empty, null sources and languages as values of their own. Without labels of both kinds all
    scores are null and every document is kept.
    """
    model = train(docs, labels, sample, rounds)
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"), F.col("lang").cast("string"))
    if model is None:
        none = F.lit(None).cast("double")
        return rows.select("doc_id", none.alias("content_score"), none.alias("metadata_score"), none.alias("quality"), F.lit(True).alias("keep"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(batches, model):
            quality = scores[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (*scores, quality >= threshold))], ["doc_id", "content_score", "metadata_score", "quality", "keep"])

    return rows.mapInArrow(run, "doc_id long, content_score double, metadata_score double, quality double, keep boolean")


def _scored(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    """The rows some at a time, with their content score, metadata score and quality."""
    weights = model.content.weights.astype(np.float32)[PAIR_FEATURE]
    for batch in slices(batches, "text", 1 << 20):
        data, edges = _flat(batch.column("text"))
        content = np.add.reduceat(weights[_pairs(data)], edges[:-1], dtype=np.float64) / np.diff(edges) + model.content.bias
        metadata = model.metadata(metadata_features(data, edges, batch.column("source").to_pylist(), batch.column("lang").to_pylist()))
        yield batch, (content, metadata, 1 / (1 + np.exp(-np.clip(model.log_odds(np.stack([content, metadata], axis=1)), -500, 500))))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = 6000) -> DataFrame:
    """The documents that the classifiers accept; all columns stay, and so do rows with a null doc_id.

    Each row is judged where it is read, so that texts are neither shuffled nor sorted.
    """
    model = train(docs, labels, sample)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (_, _, quality) in _scored(batches, model):
            yield batch.filter(pc.or_(pa.array(quality >= threshold), batch.column("doc_id").is_null()))

    return docs.mapInArrow(run, docs.schema)
