"""Query sequences before a save and accounts alike in their items, against plain versions on made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from helpers import SAMPLE_AS_OF, assert_same
from trendlens.plans import jobs
from trendlens.plans.sql import render_sql


def test_sequences_of_made_up_sessions(spark, tmp_path):
    rng, at = random.Random(9), datetime(2026, 1, 5, 9)
    searches, saves, paths = [], [], []
    for k in range(120):
        user, start = f"u{k % 20}", at + timedelta(hours=3 * (k // 20))
        texts = rng.choices(["boots", " Boots", "red coat", "scarf", "hat", " "], k=rng.randint(3, 12))
        saved_after = rng.choice([None, len(texts), len(texts) - 1])
        # Each search shows a listing of its own session; the save is of the first one.
        for n, text in enumerate(texts):
            searches.append((start + timedelta(minutes=5 * n), user, f"item{k}", text, None))
        if saved_after:
            saves.append((start + timedelta(minutes=5 * saved_after - 4), user, f"item{k}"))
            seen = [t.strip().lower() for t in texts[:saved_after] if t.strip()]
            paths.append((user, list(dict.fromkeys(seen))))
    saves.append((at + timedelta(days=3), "u1", "item1"))  # long after its session
    holders = defaultdict(list)
    for user, path in paths:
        for n in range(2, len(path) + 1):
            for sequence in combinations(path, n):
                holders[sequence].append(user)
    want = sorted((list(s), len(set(users)), len(users)) for s, users in holders.items() if len(set(users)) >= 2)
    log = "created_at timestamp, user_id string, item_id string"
    frames = {
        "search_history": (searches * 2, log + ", text string, pin_image_url string"), "search_area_history": ([], log + ", text string, original_image_url string"),
        "click_out": ([], log), "saved": (saves * 2, log), "excluded_user_ids": ([], "user_id string"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = jobs.saved_query_sequences(spark, str(tmp_path)).collect()
    assert len(want) > 10 and sorted((r.queries, r.users, r.sessions) for r in got) == want
    assert any(len(s) > 2 for s, _, _ in want)


def test_session_funnel_against_its_statement(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same(jobs.session_conversion_funnel(spark, folder), folder, render_sql("session_conversion_funnel", SAMPLE_AS_OF))
