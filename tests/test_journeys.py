"""Hour-of-day scores, settlement, life spans and forecasts of phrases, on rows worked out by hand or held-out days."""

from datetime import date, datetime, timedelta

from trendlens.config import TrendConfig
from trendlens.operators.forecast import forecast_users
from trendlens.operators.spelling import misspelled_pairs
from trendlens.plans import jobs, trends

from fixtures import AS_OF, golden_sources


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_scores_by_hour(spark):
    got = rows(trends.trends_by_hour(golden_sources(spark), AS_OF))
    assert {r for r in got if r[0] in ("silk dress", "leather jacket")} == {
        ("silk dress", 7, 1, 2, 6),
        ("silk dress", 12, 1, 1, 6),
        ("leather jacket", 8, 1, 5, 26),
        ("leather jacket", 9, 1, 0, 26),
        ("leather jacket", 10, 1, 8, 26),
    }


def test_settlement_counts_later_conversions_of_the_same_searches(spark):
    at = datetime(2024, 1, 10, 8, 2)
    assert rows(trends.trend_settlement(golden_sources(spark), at, 24, TrendConfig(top_k=2))) == {
        ("wool coat", 1, None, 3, 3),
        ("silk dress", 2, None, 2, 2),
        ("black leather", None, 1, 1, 5),
        ("leather jacket", None, 2, 1, 5),
    }


def test_forecast_beats_repeating_the_day_before(spark, sf001):
    day = date(2026, 11, 15)
    forecast = dict(jobs.ngram_demand_forecast(spark, sf001, day).collect())
    stats = jobs.ngram_daily_stats(spark, sf001).collect()
    users = {d: {r["ngram"]: r["users"] for r in stats if r["day"] == d} for d in (day, day - timedelta(days=1))}
    assert set(forecast) == {r["ngram"] for r in stats if r["day"] < day}
    assert min(forecast.values()) >= 0

    def error(expected):
        return sum((expected.get(ngram, 0) - users[day].get(ngram, 0)) ** 2 for ngram in forecast)

    assert error(forecast) <= 0.9 * error(users[day - timedelta(days=1)])


def test_forecast_without_a_past_to_learn_from(spark):
    schema = "day date, ngram string, users long"
    daily = spark.createDataFrame([(date(2024, 1, 9), "red dress", 7), (date(2024, 1, 10), "red dress", 99)], schema)
    assert rows(forecast_users(daily, date(2024, 1, 10))) == {("red dress", 1.0)}
    assert rows(forecast_users(daily.limit(0), date(2024, 1, 10))) == set()


def test_typing_slips(spark):
    words = [("shirt", 9), ("skirt", 9), ("shrit", 1), ("shirtt", 2), ("shir", 3), ("dress", 5), ("srihts", 1)]
    got = rows(misspelled_pairs(spark.createDataFrame(words, "word string, occurrences long")))
    assert got == {
        ("skirt", "shirt", 9, 9), ("shrit", "shirt", 1, 9), ("shirtt", "shirt", 2, 9), ("shir", "shirt", 3, 9),
    }
