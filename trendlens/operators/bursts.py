"""When a phrase was searched unusually often.

Each phrase is at any day either calm or in a burst, in which twice its usual share of people search it. A day in a burst gains
the logarithm of how much likelier its number of searchers is then; starting a burst costs the logarithm of the number of days. The bursts of a phrase
are those of the sequence of states with the greatest total.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE = 2


def burst_days(gains: np.ndarray, start_cost: float) -> np.ndarray:
    """For each row of ``gains`` (phrase, day), the days in a burst; of equal totals, the one with fewest such days."""
    n, days = gains.shape
    # Best total so far that ends calm or in a burst, and the days it spends in bursts.
    calm, calm_days = np.zeros(n), np.zeros(n, np.int64)
    burst, burst_len = np.full(n, -np.inf), np.zeros(n, np.int64)
    goes_on, ended = np.zeros((days, n), bool), np.zeros((days, n), bool)
    for day in range(days):
        opened = calm - start_cost
        goes_on[day] = (burst > opened) | ((burst == opened) & (burst_len < calm_days))
        ended[day] = (burst > calm) | ((burst == calm) & (burst_len < calm_days))
        calm, burst, calm_days, burst_len = (
            np.where(ended[day], burst, calm), np.where(goes_on[day], burst, opened) + gains[:, day],
            np.where(ended[day], burst_len, calm_days), np.where(goes_on[day], burst_len, calm_days) + 1,
        )
    states = np.zeros((n, days), bool)
    state = (burst > calm) | ((burst == calm) & (burst_len < calm_days))
    for day in reversed(range(days)):
        states[:, day] = state
        state = np.where(state, goes_on[day], ended[day])
    return states


def ngram_bursts(daily: DataFrame, searchers: DataFrame) -> DataFrame:
    """(ngram, first_day, last_day, strength) of every burst.

    ``daily`` has (day, ngram, users), ``searchers`` has (day, users) for each day with searches: a row for each day of the log, which
    every task gets. Phrases with too few searchers for any burst are left out before their series are put together.
    """
    known = {r["day"]: r["users"] for r in searchers.orderBy("day").collect()}
    days, people = list(known), np.array([*known.values()], np.float64)
    schema = "ngram string, first_day date, last_day date, strength double"
    if not days:
        return daily.sparkSession.createDataFrame([], schema)
    start_cost = log(len(days))
    # No day gains more than its searchers times log(RATE).
    series = daily.groupBy("ngram").agg(F.sum("users").alias("total"), F.collect_list(F.struct("day", "users")).alias("series"))
    series = series.where(F.col("total") * log(RATE) > start_cost).select("ngram", "series")
    place: dict[date, int] = {day: k for k, day in enumerate(days)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ngrams in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                names, own = ngrams.column("ngram").to_pylist(), ngrams.column("series").to_pylist()
                users = np.zeros((len(names), len(days)))
                for row, found in zip(users, own):
                    for point in found:
                        row[place[point["day"]]] = point["users"]
                usual = users.sum(axis=1) / people.sum()
                can = RATE * usual < 1
                names, users, usual = [n for n, c in zip(names, can) if c], users[can], usual[can]
                others = np.log((1 - RATE * usual) / (1 - usual))
                gains = users * log(RATE) + (people - users) * others[:, None]
                states = np.pad(burst_days(gains, start_cost), ((0, 0), (1, 1))).astype(np.int8)
                row, first = np.nonzero(np.diff(states, axis=1) == 1)
                _, end = np.nonzero(np.diff(states, axis=1) == -1)
                strength = [float(gains[r, a:b].sum()) for r, a, b in zip(row, first, end)]
                columns = [[names[r] for r in row], [days[a] for a in first], [days[b - 1] for b in end], strength]
                types = (pa.string(), pa.date32(), pa.date32(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["ngram", "first_day", "last_day", "strength"])

    return series.mapInArrow(run, schema)
