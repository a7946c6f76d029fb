"""Credit over search paths and the stability of top lists, against plain versions on made-up rows."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from trendlens.operators.stability import trend_list_stability
from trendlens.plans import jobs

LOG = "created_at timestamp, user_id string, item_id string"


def write_logs(spark, folder, searches, saves):
    frames = {
        "search_history": (searches, LOG + ", text string, pin_image_url string"), "search_area_history": ([], LOG + ", text string, original_image_url string"),
        "click_out": ([], LOG), "saved": (saves, LOG), "excluded_user_ids": ([], "user_id string"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def plain_credit(paths):
    """Removal effects by solving the whole chain once more without each text."""
    names = sorted({text for path, _ in paths for text in path})
    at = {text: i for i, text in enumerate(names)}
    start, move, converts = np.zeros(len(names)), np.zeros((len(names),) * 2), np.zeros(len(names))
    visits = Counter(text for path, _ in paths for text in path)
    for path, converted in paths:
        start[at[path[0]]] += 1 / len(paths)
        for a, b in zip(path, path[1:]):
            move[at[a], at[b]] += 1 / visits[a]
        converts[at[path[-1]]] += converted / visits[path[-1]]

    def chance(left):
        return start[left] @ np.linalg.solve(np.eye(len(left)) - move[np.ix_(left, left)], converts[left])

    everything = list(range(len(names)))
    effects = {text: 1 - chance([i for i in everything if i != at[text]]) / chance(everything) for text in names}
    converting = sum(converted for _, converted in paths)
    return {text: (effect, converting * effect / sum(effects.values())) for text, effect in effects.items()}


def test_credit_of_made_up_paths(spark, tmp_path):
    rng, at = random.Random(3), datetime(2026, 1, 5)
    texts = ["boots", "red coat", "scarf", "hat", *(f"dress {i}" for i in range(25))]
    searches, saves, paths = [], [], []
    for k in range(400):
        user, start = f"u{k % 40}", at + timedelta(hours=6 * (k // 40))
        path = rng.choices(texts, weights=[9, 7, 5, 5, *[1] * 25], k=rng.choice([1, 1, 2, 3, 6]))
        converted = rng.random() < (0.6 if path[-1] == "boots" else 0.2)
        for n, text in enumerate(path):
            searches.append((start + timedelta(minutes=5 * n), user, f"item{k}", rng.choice([text, f" {text.upper()}"]), None))
        searches.append((start + timedelta(minutes=2), user, f"item{k}", " ", None))
        if converted:
            saves.append((start + timedelta(minutes=5 * len(path)), user, f"item{k}"))
        paths.append((path, converted))
    searches.append((at, "u99", "item", None, None))  # a session without any text
    write_logs(spark, tmp_path, searches * 2, saves * 2)
    got = {r.text: (r.removal_effect, r.credit) for r in jobs.query_path_credit(spark, str(tmp_path)).collect()}
    want = plain_credit(paths)
    assert got.keys() == want.keys()
    for text, values in want.items():
        assert got[text] == pytest.approx(values, rel=0.01, abs=1e-12), text
    assert sum(credit for _, credit in got.values()) == pytest.approx(len(saves))


def test_credit_without_conversions_or_searches(spark, tmp_path):
    write_logs(spark, tmp_path / "a", [(datetime(2026, 1, 5), "u", "i", "boots", None)], [])
    assert [tuple(r) for r in jobs.query_path_credit(spark, str(tmp_path / "a")).collect()] == [("boots", 0.0, 0.0)]
    write_logs(spark, tmp_path / "b", [], [])
    assert jobs.query_path_credit(spark, str(tmp_path / "b")).collect() == []
    assert jobs.trend_list_stability(spark, str(tmp_path / "b")).collect() == []


@pytest.mark.parametrize("accounts, k", [(2, 1), (7, 3), (60, 5)])
def test_stay_shares_match_plain_resampling(spark, accounts, k):
    rng = np.random.default_rng(accounts)
    shares = {}
    for user in range(accounts):
        for ngram in rng.choice(12, size=3, replace=False, p=np.arange(12, 0, -1) / 78):
            shares[f"n{ngram:02}", user] = int(rng.integers(0, 4))
    names = sorted({ngram for ngram, _ in shares})
    weighted = np.array([[shares.get((ngram, user), 0) for user in range(accounts)] for ngram in names])
    present = np.array([[(ngram, user) in shares for user in range(accounts)] for ngram in names])

    def best(drawn):
        scores = (weighted @ drawn) * ((weighted > 0) @ drawn)
        return sorted((-score, ngram) for score, ngram, seen in zip(scores, names, present @ drawn) if seen)[:k]

    listed = [ngram for _, ngram in best(np.ones(accounts))]
    runs = 8000
    stays = Counter(ngram for _ in range(runs) for _, ngram in best(np.bincount(rng.integers(0, accounts, accounts), minlength=accounts)))
    rows = [(ngram, f"u{user}", value, int(value > 0)) for (ngram, user), value in shares.items()]
    users = spark.createDataFrame([(f"u{user}",) for user in range(accounts)], "user_id string")
    frame = spark.createDataFrame(rows, "ngram string, user_id string, weighted long, converting int")
    got = {r.ngram: r.stay_share for r in trend_list_stability(frame, users, k, resamples=6000).collect()}
    assert got.keys() == set(listed)
    for ngram in listed:
        assert got[ngram] == pytest.approx(stays[ngram] / runs, abs=0.05)
