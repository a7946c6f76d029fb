"""Bursts of phrases and survival of searches, against all possible answers or rows worked out by hand."""

from datetime import date, datetime, timedelta
from itertools import product
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import SAMPLE_AS_OF, assert_same
from trendlens.operators.bursts import burst_days, ngram_bursts
from trendlens.plans import jobs
from trendlens.plans.sql import render_sql


def best_states(gains, cost):
    value = lambda states: sum(g for g, s in zip(gains, states) if s) - cost * sum(s and not before for before, s in zip((False, *states), states))
    return max(product((False, True), repeat=len(gains)), key=lambda states: (value(states), -sum(states)))


def test_states_are_the_best_of_all():
    rng = np.random.default_rng(3)
    # Eighths add up exactly, so ties are real ties.
    gains = rng.integers(-24, 25, (300, 9)) / 8
    states = burst_days(gains, 2.0)
    value = lambda row, own: (sum(g for g, s in zip(row, own) if s) - 2 * sum(np.diff([0, *own]) == 1), -sum(own))
    for row, own in zip(gains, states):
        assert value(row, [*map(int, own)]) == value(row, [*map(int, best_states(row, 2.0))])


def test_bursts_of_made_up_phrases(spark):
    days = [date(2026, 1, 1) + timedelta(days=2 * k) for k in range(10)]
    series = {"steady": [5] * 10, "twice": [0, 9, 9, 0, 0, 0, 0, 0, 12, 0], "rare": [1] + [0] * 9, "everyone": [60] * 10}
    daily = spark.createDataFrame([(d, name, n) for name, own in series.items() for d, n in zip(days, own) if n], "day date, ngram string, users long")
    searchers = spark.createDataFrame([(d, 100) for d in days], "day date, users long")
    got = sorted(map(tuple, ngram_bursts(daily, searchers).collect()))
    gain = lambda users: users * log(2) + (100 - users) * log((1 - 0.06) / (1 - 0.03))
    assert [r[:3] for r in got] == [("twice", days[1], days[2]), ("twice", days[8], days[8])]
    assert [r[3] for r in got] == pytest.approx([2 * gain(9), gain(12)])
    assert ngram_bursts(daily.limit(0), searchers.limit(0)).count() == 0


def test_bursts_of_the_logs(spark, sf0001):
    found = jobs.ngram_bursts(spark, sf0001).collect()
    assert all(r.strength > log(10) and r.first_day <= r.last_day for r in found)


@pytest.mark.parametrize("name", ["conversion_survival_curves", "query_completions"])
def test_logs_against_statements(spark, sf0001, odd_dir, name):
    for folder in (sf0001, odd_dir):
        assert_same(getattr(jobs, name)(spark, folder), folder, render_sql(name, SAMPLE_AS_OF))
