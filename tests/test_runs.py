"""Queries built from several runs in one job equal the same runs computed one by one."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from trendlens.config import TrendConfig
from trendlens.functions.runs import DailyRuns, Run, Runs, to_utc
from trendlens.plans import jobs, trends
from trendlens.sources.tables import scan_sources

from helpers import SAMPLE_AS_OF, normalize

AS_OF = to_utc(SAMPLE_AS_OF)


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def _single(src, as_of, cut, cfg=TrendConfig()):
    return trends.trending_ngrams(src, as_of, cfg, cut=cut)


def test_daily_runs_tag_rows_with_every_window(spark):
    df = spark.createDataFrame(
        [(to_utc("2026-11-10T00:00:00"),), (to_utc("2026-11-10T23:59:59"),), (to_utc("2026-11-11T00:00:00"),)],
        "created_at timestamp",
    )
    tagged = DailyRuns("2026-11-10", "2026-11-13").tag(df, hours=48)
    got = sorted((r["created_at"].isoformat(), r["as_of"].date().isoformat()) for r in tagged.collect())
    assert got == [
        ("2026-11-10T00:00:00", "2026-11-11"),
        ("2026-11-10T00:00:00", "2026-11-12"),
        ("2026-11-10T23:59:59", "2026-11-11"),
        ("2026-11-10T23:59:59", "2026-11-12"),
        ("2026-11-11T00:00:00", "2026-11-12"),
        ("2026-11-11T00:00:00", "2026-11-13"),
    ]


def test_two_runs_in_one_job_equal_two_jobs(spark, sf001):
    src = scan_sources(spark, sf001)
    yesterday = AS_OF - timedelta(hours=24)
    both = trends.trend_rows(src, Runs([Run(AS_OF), Run(yesterday, cut=True)]), TrendConfig())
    for at, cut in ((AS_OF, False), (yesterday, True)):
        one = both.where(F.col("as_of") == F.lit(at).cast("timestamp")).drop("as_of", "n")
        assert _rows(one) == _rows(_single(src, at, cut))


def test_rank_changes(spark, sf001):
    got = {r["ngram"]: r for r in jobs.trend_rank_changes(spark, sf001).collect()}
    src = scan_sources(spark, sf001)
    today = [r["ngram"] for r in _single(src, AS_OF, False).collect()]
    yest = [r["ngram"] for r in _single(src, AS_OF - timedelta(hours=24), True).collect()]
    assert set(got) == set(today) | set(yest)
    for ngram, row in got.items():
        rt = today.index(ngram) + 1 if ngram in today else None
        ry = yest.index(ngram) + 1 if ngram in yest else None
        assert (row["rank_today"], row["rank_yesterday"]) == (rt, ry)
        assert row["change"] == (ry - rt if rt and ry else None)
        assert row["status"] == ("kept" if rt and ry else "new" if rt else "dropped")


def test_backfill_equals_daily_runs_and_resumes(spark, sf001, tmp_path):
    root = str(tmp_path / "daily")
    first, last = "2026-11-13", "2026-11-15"
    out = jobs.trends_backfill_daily(spark, sf001, first, last, days_per_job=2, store_root=root)
    src = scan_sources(spark, sf001)
    for i in range(3):
        day = to_utc(first) + timedelta(days=i)
        one = out.where(F.col("as_of") == F.lit(day).cast("timestamp")).drop("as_of")
        assert _rows(one) == _rows(_single(src, day, True))
    # A second call finds every day written and only reads them back.
    again = jobs.trends_backfill_daily(spark, sf001, first, last, store_root=root)
    assert _rows(again) == _rows(out)


def test_trends_by_source(spark, sf001):
    got = jobs.trends_by_source(spark, sf001)
    src = scan_sources(spark, sf001)
    text = _single(src.replace(search_area_history=src.search_area_history.limit(0)), AS_OF, False)
    area = _single(src.replace(search_history=src.search_history.limit(0)), AS_OF, False)
    assert _rows(got.where("source = 'text'").drop("source")) == _rows(text)
    assert _rows(got.where("source = 'area'").drop("source")) == _rows(area)


def test_daily_runs_match_a_plain_window_test(spark):
    # Made-up instants, including exact midnights, the range edges and rows outside the range.
    import random

    rnd = random.Random(7)
    base = to_utc("2026-11-01T00:00:00")
    instants = [base + timedelta(seconds=rnd.randrange(0, 20 * 86400)) for _ in range(400)]
    instants += [to_utc(f"2026-11-{d:02d}T00:00:00") for d in range(1, 21)]
    df = spark.createDataFrame([(t,) for t in instants], "created_at timestamp")
    first, last, hours = "2026-11-05", "2026-11-12", 168
    got = sorted((r["created_at"], r["as_of"]) for r in DailyRuns(first, last).tag(df, hours).collect())
    expected = []
    day = to_utc(first)
    while day <= to_utc(last):
        for t in instants:
            if day - timedelta(hours=hours) <= t < day:
                expected.append((t.replace(tzinfo=None), day.replace(tzinfo=None)))
        day += timedelta(days=1)
    assert got == sorted(expected)
    per_row = Counter(t for t, _ in got)
    assert max(per_row.values()) <= hours // 24 + 1
