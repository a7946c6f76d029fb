import numpy as np
from pyspark.sql import functions as F

from trendlens.llm.neighbours import nearest


def plain(rows, k):
    out = {}
    for one, vector in rows.items():
        if one % 20 == 0:
            scores = sorted((-float((np.float64(vector) * np.float64(other)).sum()), i) for i, other in rows.items() if i != one)
            out[one] = [(i, -s) for s, i in scores[:k]]
    return out


def test_recall_scores_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    made = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16)) * 0.3).astype(np.float32)
    made[500:1500] = made[500]  # a third of all vectors are equal
    rows = dict(enumerate(made))
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9020, [float("nan")] * 16), (9040, [float("inf")] * 16), (9060, [1.0, 2.0]), (9080, [])]
    data = [(i, v.tolist(), 1) for i, v in rows.items()] + [(*o, 1) for o in odd]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, sample=1000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = plain(rows, 20)
    assert got.keys() == want.keys()
    assert all(len(g) == 20 and g == sorted(g, key=lambda x: (-x[1], x[0])) for g in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits > 0.93 * 20 * len(want)
    assert [i for i, _ in got[500]] == [i for i, _ in want[500]]


def test_small_leaves_still_give_k_neighbours(spark):
    rows = np.random.default_rng(6).normal(size=(300, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 20 == 0, recall=0.01, leaf_rows=8).groupBy("query_id").count().collect()
    assert len(got) == 15 and all(r["count"] == 20 for r in got)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [2.0, 1.0]), (2, [2.0, 5.0])], "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 2.0), (0, 2, 3, 2.0)]
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
