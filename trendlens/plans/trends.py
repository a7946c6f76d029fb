"""The trend model as one lazy chain of DataFrame transformations.

five source tables
  -> eligible, cleaned search rows (per run window)      operators.searches
  -> first click / first save per user and item          operators.attribution
  -> one row per search key with credited conversions    operators.attribution
  -> clean tokens -> n-gram occurrences                  operators.ngrams
  -> totals, converting users, engagement score          operators.scoring
  -> top k -> min-max normalization                      operators.scoring

Every stage carries ``as_of`` (and ``n``) as grouping keys, so one job can build
several runs or several phrase lengths; a single run's literal keys are folded
away by the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.config import TrendConfig
from trendlens.functions.runs import AS_OF, Runs, run_keys, to_utc
from trendlens.functions.time import utc_hour
from trendlens.operators.attribution import attribute_conversions, first_conversions, rollup_searches
from trendlens.operators.ngrams import explode_ngrams, search_tokens
from trendlens.operators.scoring import TREND_COLUMNS, ngram_stats, normalize_scores, top_k
from trendlens.operators.searches import clean_search_rows
from trendlens.sources.tables import CLICK_OUT, SAVED, SEARCH_AREA_HISTORY, SEARCH_HISTORY, Sources


def credited_search_rows(sources: Sources, runs: Runs, cfg: TrendConfig) -> DataFrame:
    """Clean search rows with ``clicked`` / ``saved`` flags from the first conversions."""
    searches = clean_search_rows(sources, runs, cfg.lookback_hours)
    conversions = first_conversions(sources, runs, cfg.attribution_lookback_hours)
    return attribute_conversions(searches, conversions)


def attributed_keys(sources: Sources, runs: Runs, cfg: TrendConfig) -> DataFrame:
    """One row per (as_of, search key) with the clicks and saves credited to it."""
    return rollup_searches(credited_search_rows(sources, runs, cfg))


def tokenized_keys(sources: Sources, runs: Runs, cfg: TrendConfig) -> DataFrame:
    return search_tokens(attributed_keys(sources, runs, cfg), cfg.minimum_token_length, cfg.stop_words)


def ngram_occurrences(sources: Sources, runs: Runs, cfg: TrendConfig, ns: Sequence[int] | None = None) -> DataFrame:
    """Every n-gram position of every search key, with the key's user, flag and counts."""
    return explode_ngrams(tokenized_keys(sources, runs, cfg).drop("text"), ns or [cfg.ngrams_n])


def trend_rows(
    sources: Sources, runs: Runs, cfg: TrendConfig, ns: Sequence[int] | None = None
) -> DataFrame:
    """Top-k normalized trends per (as_of, n): columns as_of, n and the seven trend columns."""
    occ = ngram_occurrences(sources, runs, cfg, ns)
    keys = [*run_keys(occ), "n"]
    stats = ngram_stats(occ, cfg, keys=(*keys, "ngram"))
    single = runs.is_single and (ns is None or len(ns) == 1)
    if single:
        best = top_k(stats, cfg.top_k)
        normalized = normalize_scores(best, cfg.integer_weights)
    else:
        best = top_k(stats, cfg.top_k, partition=keys)
        normalized = normalize_scores(best, cfg.integer_weights, partition=keys)
    if runs.is_single:
        normalized = normalized.withColumn(AS_OF, F.lit(runs.runs[0].as_of).cast("timestamp"))
    return normalized.select(AS_OF, "n", *TREND_COLUMNS)


def trending_ngrams(sources: Sources, as_of: datetime | str, cfg: TrendConfig = TrendConfig(), cut: bool = False) -> DataFrame:
    """The flagship query: the seven trend columns of one run, by descending score."""
    rows = trend_rows(sources, Runs.single(as_of, cut=cut), cfg)
    return rows.select(*TREND_COLUMNS).orderBy(F.col("engagement_score").desc(), F.col("ngram"))


def scores_within(rows: DataFrame, within: Sequence[str], cfg: TrendConfig) -> DataFrame:
    """Totals and score of every n-gram from credited search rows, for each value of the columns ``within`` on its own."""
    tokens = search_tokens(rollup_searches(rows, within), cfg.minimum_token_length, cfg.stop_words).drop("text")
    return ngram_stats(explode_ngrams(tokens, cfg.ngrams_n), cfg, keys=[*within, "ngram"])


def trends_by_source(sources: Sources, as_of: datetime | str, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """A top list of its own for each search log: ``source`` is text or area. Both come from one pass over the logs."""
    rows = credited_search_rows(sources, Runs.single(as_of), cfg)
    rows = rows.withColumn("source", F.when(F.col("is_image_area"), "area").otherwise("text"))
    best = top_k(scores_within(rows, ["source"], cfg), cfg.top_k, partition=["source"])
    return normalize_scores(best, cfg.integer_weights, partition=["source"]).select("source", *TREND_COLUMNS)


def trends_by_hour(sources: Sources, as_of: datetime | str, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Occurrences and score of every n-gram per UTC hour of day, next to its score over the whole window.

    A search key counts once in each hour it was searched in.
    """
    rows = credited_search_rows(sources, Runs.single(as_of), cfg).withColumn("hour", utc_hour("created_at"))

    hourly = scores_within(rows, ["hour"], cfg)
    whole = scores_within(rows, [], cfg).select("ngram", F.col("engagement_score").alias("window_score"))
    return hourly.join(whole, "ngram").select("ngram", "hour", "num_search_query_events", "engagement_score", "window_score")


def trend_settlement(sources: Sources, as_of: datetime | str, settle_hours: int = 24, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Ranks and scores of a run's top k as published at ``as_of`` and with the conversions of the ``settle_hours`` after it.

    Both lists take the same searches, those before ``as_of``, and the same first conversions; the published one lacks those that came later.
    The scores are checkpointed, as both lists read them.
    """
    at = to_utc(as_of)
    until = lambda name, end: sources.log(name).where(F.col("created_at") < F.lit(end).cast("timestamp"))
    seen = {name: until(name, at) for name in (SEARCH_HISTORY, SEARCH_AREA_HISTORY)}
    seen |= {name: until(name, at + timedelta(hours=settle_hours)) for name in (CLICK_OUT, SAVED)}
    rows = credited_search_rows(sources.replace(**seen), Runs.single(at), cfg)
    rows = rows.withColumn("settled", F.explode(F.array(F.lit(False), F.lit(True))))
    known = lambda first: F.col("settled") | (F.col(first) < F.lit(at).cast("timestamp"))
    rows = rows.withColumn("clicked", F.col("clicked") & known("first_click_at")).withColumn("saved", F.col("saved") & known("first_save_at"))
    score = lambda settled: F.max(F.when(settled, F.col("engagement_score")))
    both = scores_within(rows, ["settled"], cfg).groupBy("ngram").agg(
        score(~F.col("settled")).alias("published_score"), score(F.col("settled")).alias("settled_score")
    ).checkpoint()

    def ranks(name: str) -> DataFrame:
        best = top_k(both, cfg.top_k, score=f"{name}_score")
        position = F.row_number().over(Window.orderBy(F.col(f"{name}_score").desc(), "ngram"))
        return best.withColumn(f"{name}_rank", position)

    scored = ["ngram", "published_score", "settled_score"]
    return ranks("published").join(ranks("settled"), scored, "full").select(
        "ngram", "published_rank", "settled_rank", "published_score", "settled_score"
    )
