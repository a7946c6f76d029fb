"""Sketch bounds against exact counts, graph results against plain-Python versions, models on held-out rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.operators import approx, graph
from trendlens.plans import jobs


def test_approx_converting_users_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in jobs.converting_users(spark, sf001).collect()}
    got = {r[0]: r[1] for r in jobs.approx_converting_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= math.ceil(0.05 * v)
        if v == 0:
            assert got[k] == 0


def test_heavy_hitters_bounds(spark):
    # Skewed keys: one key holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"k{i % 500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "ngram string").repartition(7)
    n = len(rows)
    exact = Counter(r[0] for r in rows)
    got = {r[0]: r[1] for r in approx.heavy_hitters(df, "ngram", k=50, tracked=200).collect()}
    for key, est in got.items():
        assert abs(exact[key] - est) <= 3.5 * n / 200
    assert "hot" in got


def test_approx_top_ngrams_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in jobs.ngram_totals(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in jobs.approx_top_ngrams(spark, sf001).collect()}
    assert len(got) <= 50
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n
    fiftieth = sorted(exact.values(), reverse=True)[min(49, len(exact) - 1)]
    for k, v in exact.items():
        if v > fiftieth + 0.002 * n:
            assert k in got


def test_approx_delay_quantiles_rank_error(spark, sf001):
    exact = {r[0]: r for r in jobs.attribution_delays(spark, sf001).collect()}
    got = {r[0]: r for r in jobs.approx_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    credited = jobs._credited(spark, sf001, None, jobs.TrendConfig()).where("clicked")
    delays = credited.select(
        "is_image_area", (F.unix_seconds("first_click_at") - F.unix_seconds("created_at")).alias("d")
    ).collect()
    for flag, row in got.items():
        assert row["rows"] == exact[flag]["rows"]
        values = sorted(r["d"] for r in delays if r["is_image_area"] == flag)
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = row[col]
            assert est in values
            # Some rank holding the estimate lies within 1% of n of the target rank.
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_daily_searchers_within_three_percent(spark, sf001):
    exact = {r["day"]: r["searchers"] for r in jobs.daily_search_funnel(spark, sf001).where("searchers > 0").collect()}
    got = {r[0]: r[1] for r in jobs.approx_daily_searchers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, v in exact.items():
        assert abs(got[d] - v) <= 0.03 * v


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(("L", a))] = find(("R", b))
    groups = defaultdict(list)
    for a, _ in edges:
        groups[find(("L", a))].append(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_bipartite_components_match_union_find(spark):
    # A long chain (slow for plain label passing) plus small islands and a self-contained pair.
    edges = [(f"a{i:03d}", f"x{i}") for i in range(60)] + [(f"a{i + 1:03d}", f"x{i}") for i in range(59)]
    edges += [("b1", "y1"), ("b2", "y1"), ("c1", "z1")]
    got = {r[0]: r[1] for r in graph.bipartite_components(spark.createDataFrame(edges, "left string, right string")).collect()}
    assert got == _components(edges)


def test_ngram_components_match_union_find(spark, sf001):
    occ = jobs.search_ngrams(spark, sf001).select("ngram", "id").collect()
    expected = _components([(r[0], r[1]) for r in occ])
    got = {r[0]: (r[1], r[2]) for r in jobs.ngram_cooccurrence_components(spark, sf001).collect()}
    sizes = Counter(expected.values())
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(v[1] == sizes[v[0]] for v in got.values())


def test_pagerank_without_convergence_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError, match="did not converge"):
        graph.pagerank(edges, max_iterations=2)


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 1.0), ("c", "e", 1.0)]
    nodes = ["a", "b", "c", "d", "e", "f"]
    got = {
        r[0]: r[1]
        for r in graph.pagerank(
            spark.createDataFrame(edges, "src string, dst string, w double"),
            spark.createDataFrame([(x,) for x in nodes], "node string"),
        ).collect()
    }
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, 0.0, r).sum()
        contrib = np.array([sum(r[i] * m[i, j] / out[i] for i in range(n) if out[i] > 0) for j in range(n)])
        r = (1 - 0.85) / n + 0.85 * (contrib + spread / n)
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_conversion_model_runs_on_the_logs(spark, sf001):
    scored = jobs.conversion_model(spark, sf001)
    assert scored.where("split = 'test'").count() > 0
    assert scored.where("probability < 0 OR probability > 1").count() == 0


def test_bot_classifier_runs_on_the_logs(spark, sf001):
    scored = jobs.bot_account_classifier(spark, sf001)
    assert scored.where("listed").count() > 0
    assert scored.where("proposed AND listed").count() == 0


def test_embeddings_cover_frequent_tokens(spark, sf001):
    vectors = jobs.query_embeddings(spark, sf001)
    assert vectors.where(F.size("vector") != 32).count() == 0
    vocab = {r[0] for r in vectors.select("token").collect()}
    frequent = {r[0] for r in jobs.token_vocabulary(spark, sf001).where("occurrences >= 5").select("token").collect()}
    assert frequent <= vocab or len(frequent - vocab) == 0


def test_topic_clusters_cover_trends(spark, sf001):
    got = jobs.ngram_topic_clusters(spark, sf001).collect()
    trending = {r[0] for r in jobs.rank_trends(spark, sf001).select("ngram").collect()}
    assert {r["ngram"] for r in got} == trending
    assert all(r["cluster"] >= 0 for r in got)
