"""Inputs and parameters outside the sample: folder tables, other parameters on a second call, large scores, clock changes."""

import os
import random
from datetime import timedelta

import pytest

from trendlens.config import TrendConfig
from trendlens.functions.runs import DailyRuns, Run, Runs, to_utc
from trendlens.operators.graph import connected_components
from trendlens.operators.quality import CheckFailed
from trendlens.operators.scoring import normalize_scores
from trendlens.plans import jobs
from trendlens.sources.store import TableStore
from trendlens.sources.tables import EVENT_LOGS


def test_streams_read_tables_that_are_folders(spark, sf0001, tmp_path):
    for name in (*EVENT_LOGS, "excluded_user_ids"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    by_log = lambda df: sorted(map(tuple, df.collect()))
    assert by_log(jobs.stream_latest_event_times(spark, str(tmp_path))) == by_log(jobs.stream_latest_event_times(spark, sf0001))


def test_stored_results_follow_the_parameters(spark, sf0001):
    one = jobs.trends_backfill_daily(spark, sf0001, "2026-11-15", "2026-11-15", resume=True).agg({"engagement_score": "sum"}).first()[0]
    heavy = TrendConfig(click_out_multiplier=10, saved_item_multiplier=30)
    assert jobs.trends_backfill_daily(spark, sf0001, "2026-11-15", "2026-11-15", heavy, resume=True).agg({"engagement_score": "sum"}).first()[0] == 10 * one
    pairs = jobs.stream_ngram_counts(spark, sf0001)
    singles = jobs.stream_ngram_counts(spark, sf0001, TrendConfig(ngrams_n=1))
    assert pairs.where("ngram not like '% %'").count() == 0 == singles.where("ngram like '% %'").count()


def test_a_day_is_built_again_when_its_logs_change(spark, sf0001, tmp_path):
    for name in (*EVENT_LOGS, "excluded_user_ids"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    day = ("2026-11-14", "2026-11-15")
    first = jobs.trends_backfill_daily(spark, str(tmp_path), *day).count()
    os.unlink(tmp_path / "search_history.parquet")
    os.unlink(tmp_path / "search_area_history.parquet")
    for name in ("search_history", "search_area_history"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert first and jobs.trends_backfill_daily(spark, str(tmp_path), *day, resume=True).count() == first
    assert jobs.trends_backfill_daily(spark, str(tmp_path), day[1], day[1]).count() == 0
    assert jobs.trends_backfill_daily(spark, str(tmp_path), *day, resume=True).count() > 0


@pytest.mark.parametrize("top", [10**15, 9 * 10**18])
def test_large_scores_are_normalized_exactly(spark, top):
    rows = spark.createDataFrame([("a", 0), ("b", top // 3), ("c", top // 20000), ("d", top // 20000 - 1), ("e", top)], "ngram string, engagement_score long")
    got = {r.ngram: r.normalized_score for r in normalize_scores(rows, integer_scores=True).collect()}
    assert got == {"a": 0.0, "b": 0.3333, "c": 0.0001, "d": 0.0, "e": 1.0}


def test_windows_ignore_local_clock_changes(spark):
    instants = [to_utc("2026-10-28") + timedelta(hours=h, minutes=m) for h in range(200) for m in (0, 59)]
    days = [to_utc(f"2026-11-0{d}") for d in (1, 2, 3)]
    want = sorted((t.timestamp(), d.timestamp()) for t in instants for d in days if d - timedelta(hours=48) <= t < d)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(int(t.timestamp() * 10**6),) for t in instants], "t long").selectExpr("timestamp_micros(t) created_at")
        for runs in (DailyRuns("2026-11-01", "2026-11-03"), Runs([Run(d, cut=True) for d in days])):
            got = runs.tag(rows, 48).selectExpr("unix_micros(created_at) / 1e6", "unix_micros(as_of) / 1e6").collect()
            assert sorted((float(a), float(b)) for a, b in got) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_long_chain_in_any_order_is_one_component(spark):
    ids = random.Random(1).sample(range(10_000), 1000)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, min(ids)) for i in ids}


def test_faulty_table_is_stored_and_raised_and_a_valid_one_resent(spark, sf0001, tmp_path):
    store, cfg, sent = TableStore(spark, str(tmp_path)), TrendConfig(), []
    jobs.build_trends(spark, sf0001, cfg=cfg, store=store)
    stored = jobs.stored_trends(spark, cfg, store)
    assert jobs.check_stored_trends(spark, stored, cfg, store).count() == 0
    with pytest.raises(CheckFailed):
        jobs.check_stored_trends(spark, stored.union(stored), cfg, store)
    assert store.read(f"{cfg.table_name}_violations").count() == stored.count()
    assert jobs.resend_trends_digest(spark, cfg, sent.append, store).first()[0] == sent[0]


def test_runs_are_as_of_now_by_default(spark, monkeypatch):
    monkeypatch.delenv("TRENDLENS_AS_OF")
    assert abs((jobs.resolve_as_of(spark) - to_utc(jobs.datetime.now(jobs.timezone.utc))).total_seconds()) < 60
