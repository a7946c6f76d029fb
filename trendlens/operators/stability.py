"""How firmly a top list stands: the same ranking over resampled accounts.

Each account takes part in a resample as often as a Poisson draw of mean 1 says, which is drawing as many accounts as there are with
replacement, but for the total. Only resamples whose total comes within a tenth of the number of accounts are used, so that
few accounts are resampled exactly. An account's draws follow from its id alone: no table of resamples is stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.scoring import top_k

#: Rows whose draws a task holds at once.
SLICE = 1000


def _draws(seeds: np.ndarray, resamples: int) -> np.ndarray:
    """How often each account is drawn in each resample."""
    drawn = np.empty((len(seeds), resamples))
    for row, seed in enumerate(seeds):
        drawn[row] = np.random.Generator(np.random.Philox(key=int(seed) % 2**64)).poisson(1.0, resamples)
    return drawn


def resample_sizes(accounts: DataFrame, resamples: int) -> DataFrame:
    """(resample, accounts, most): accounts drawn in each resample, and the most often that one of them was."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, most = np.zeros(resamples), np.zeros(resamples)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                drawn = _draws(batch["seed"].to_numpy()[start : start + SLICE], resamples)
                total += drawn.sum(axis=0)
                most = np.maximum(most, drawn.max(axis=0))
        yield pd.DataFrame({"resample": np.arange(resamples), "accounts": total, "most": most})

    parts = accounts.select("seed").mapInPandas(count, "resample int, accounts double, most double")
    return parts.groupBy("resample").agg(F.sum("accounts").alias("accounts"), F.max("most").alias("most"))


def resampled_scores(shares: DataFrame, resamples: int) -> DataFrame:
    """(resample, ngram, engagement_score) from each account's share of an n-gram: (ngram, seed, weighted, converting)."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.iloc[start : start + SLICE]
                seeds, rows = np.unique(part["seed"].to_numpy(), return_inverse=True)
                drawn = _draws(seeds, resamples)
                values = np.stack([part["weighted"].to_numpy(), part["converting"].to_numpy(), np.ones(len(part))])
                for ngram, members in part.groupby("ngram").indices.items():
                    weighted, converting, present = values[:, members] @ drawn[rows[members]]
                    seen = np.flatnonzero(present)
                    yield pd.DataFrame({"resample": seen, "ngram": ngram, "weighted": weighted[seen], "converting": converting[seen]})

    # Sorted, an n-gram's rows of one task are added up before they are shuffled.
    rows = shares.select("ngram", "seed", "weighted", "converting").sortWithinPartitions("ngram")
    sums = rows.mapInPandas(add_up, "resample int, ngram string, weighted double, converting double")
    return sums.groupBy("resample", "ngram").agg((F.sum("weighted") * F.sum("converting")).alias("engagement_score"))


def trend_list_stability(shares: DataFrame, accounts: DataFrame, k: int, resamples: int = 2000) -> DataFrame:
    """For each of the ``k`` best n-grams, the share of resamples whose own ``k`` best hold it.

    ``shares`` has (ngram, user_id, weighted, converting), ``accounts`` the distinct users. N-grams are left out only if they can't reach any
    resample's list: no score grows by more than the square of the most often an account was drawn.
    """
    seed = F.xxhash64("user_id").alias("seed")
    shares = shares.select("ngram", seed, F.col("weighted").cast("double").alias("weighted"), F.col("converting").cast("double").alias("converting")).checkpoint()
    sizes = resample_sizes(accounts.select(seed), resamples).checkpoint()
    near = F.abs(F.col("accounts") - accounts.count()) * 10 < F.greatest(F.lit(accounts.count()), F.lit(1))
    used = sizes.where(near).select("resample").checkpoint()
    most = sizes.agg(F.coalesce(F.max("most"), F.lit(0.0))).first()[0]

    scores = shares.groupBy("ngram").agg((F.sum("weighted") * F.sum("converting")).alias("engagement_score")).checkpoint()
    listed = top_k(scores, k).select("ngram").checkpoint()

    def lists(ngrams: DataFrame) -> DataFrame:
        rows = resampled_scores(shares.join(ngrams.select("ngram"), "ngram", "left_semi"), resamples)
        return top_k(rows.join(F.broadcast(used), "resample"), k, partition=["resample"])

    # The k-th score among the leading n-grams is one that every list's members reach.
    leaders = lists(top_k(scores, 2 * k)).groupBy("resample").agg(F.min("engagement_score").alias("least"), F.count(F.lit(1)).alias("n"))
    least = used.join(leaders, "resample", "left").agg(F.min(F.when(F.col("n") == k, F.col("least")).otherwise(0.0))).first()[0]
    stays = lists(scores.where(F.col("engagement_score") * most**2 >= (least or 0.0))).groupBy("ngram").agg(F.count(F.lit(1)).alias("n"))
    share = F.coalesce("n", F.lit(0)) / float(max(used.count(), 1))
    return listed.join(stays, "ngram", "left").select("ngram", share.alias("stay_share"))
