"""Runnable jobs over a folder of source tables.

Every job takes a Spark session and where the five tables are, plus keyword parameters, and returns
a lazy DataFrame. ``source_dir`` is the folder holding ``{table}.parquet`` for each, or ``CatalogTables``,
which names tables of Spark's catalog. Jobs that store or check tables do so before returning. Stored tables are also
registered in the catalog if the session setting ``trendlens.target`` names a schema for them.

The run instant ``as_of`` comes from the argument, else from the session setting
``trendlens.as_of``, else from the environment variable ``TRENDLENS_AS_OF``, else it is now.
"""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Callable
from functools import reduce
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import TrendConfig, trends_table_name
from trendlens.functions.runs import AS_OF, DailyRuns, Run, Runs, to_utc
from trendlens.functions.text import build_ngrams, tokenize
from trendlens.functions.time import utc_date
from trendlens.operators import accounts, analytics, approx, bursts, forecast, graph, journeys, learn, paths, quality, report, spelling, stability
from trendlens.operators.attribution import first_conversion
from trendlens.operators.ngrams import explode_ngrams, search_tokens as add_tokens
from trendlens.operators.scoring import TREND_COLUMNS, converted, converting_users as converting_users_agg, ngram_stats, ngram_totals as ngram_totals_agg, rank_trends as rank_rows, top_k, weighted_conversions
from trendlens.operators.searches import clean_searches as clean_rows, eligible_searches as eligible_rows, exclude_users, unified_searches as unified_rows
from trendlens.plans import trends
from trendlens.sources.store import TableStore, default_store, shared_dir
from trendlens.sources.tables import EVENT_LOGS, open_table, scan_sources
from trendlens.streaming.jobs import (
    stream_clean_search_sink,
    stream_daily_funnel,
    stream_first_conversions,
    stream_hourly_ngram_counts,
    stream_latest_event_times,
    stream_ngram_counts,
    stream_search_sessions,
    stream_trending_ngrams,
)

log = logging.getLogger(__name__)

AS_OF_CONF = "trendlens.as_of"
AS_OF_ENV = "TRENDLENS_AS_OF"


def resolve_as_of(spark: SparkSession, as_of: datetime | str | None = None) -> datetime:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_ENV) or datetime.now(timezone.utc)
    return to_utc(as_of)


def _drop_run(df: DataFrame) -> DataFrame:
    return df.drop(AS_OF) if AS_OF in df.columns else df


# ---------------------------------------------------------------- search rows


def unified_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both search logs as one relation: common image column, area-search flag, nothing dropped."""
    return unified_rows(scan_sources(spark, source_dir))


def eligible_searches(spark: SparkSession, source_dir: str, as_of=None, lookback_hours: int = 24) -> DataFrame:
    """Search rows of known, non-excluded users inside the search window."""
    runs = Runs.single(resolve_as_of(spark, as_of))
    return _drop_run(eligible_rows(scan_sources(spark, source_dir), runs, lookback_hours))


def clean_searches(spark: SparkSession, source_dir: str, as_of=None, lookback_hours: int = 24) -> DataFrame:
    """Eligible rows with normalized text and the user | image | text search key."""
    runs = Runs.single(resolve_as_of(spark, as_of))
    return _drop_run(clean_rows(eligible_rows(scan_sources(spark, source_dir), runs, lookback_hours)))


def _first_events(spark, source_dir, log: str, as_of, hours: int) -> DataFrame:
    src = scan_sources(spark, source_dir)
    runs = Runs.single(resolve_as_of(spark, as_of))
    return _drop_run(first_conversion(src.log(log), src.excluded_user_ids, runs, hours)).select(
        "user_id", "item_id", "created_at"
    )


def first_clicks(spark: SparkSession, source_dir: str, as_of=None, attribution_lookback_hours: int = 48) -> DataFrame:
    """Earliest click-out per user and item inside the conversion window."""
    return _first_events(spark, source_dir, "click_out", as_of, attribution_lookback_hours)


def first_saves(spark: SparkSession, source_dir: str, as_of=None, attribution_lookback_hours: int = 48) -> DataFrame:
    """Earliest save per user and item inside the conversion window."""
    return _first_events(spark, source_dir, "saved", as_of, attribution_lookback_hours)


def non_excluded_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click-out rows of accounts not on the exclusion list (SQL NOT IN semantics), no time filter."""
    src = scan_sources(spark, source_dir)
    return exclude_users(src.click_out, src.excluded_user_ids)


# ---------------------------------------------------------------- keys, tokens, n-grams


def attributed_searches(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """One row per search key with the clicks and saves credited to it."""
    runs = Runs.single(resolve_as_of(spark, as_of))
    keys = trends.attributed_keys(scan_sources(spark, source_dir), runs, cfg)
    return keys.select("id", "user_id", "text", "is_image_area", "num_click_out_events", "num_save_events")


def search_tokens(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Clean word list of each search key."""
    runs = Runs.single(resolve_as_of(spark, as_of))
    keys = trends.tokenized_keys(scan_sources(spark, source_dir), runs, cfg)
    return keys.select("id", "user_id", "is_image_area", "num_click_out_events", "num_save_events", "tokens")


def search_ngrams(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Every n-gram occurrence of every search key with the key's user, flag and counts."""
    runs = Runs.single(resolve_as_of(spark, as_of))
    occ = trends.ngram_occurrences(scan_sources(spark, source_dir), runs, cfg)
    return occ.select("id", "pos", "ngram", "user_id", "is_image_area", "num_click_out_events", "num_save_events")


def _occurrences(spark, source_dir, as_of, cfg) -> DataFrame:
    runs = Runs.single(resolve_as_of(spark, as_of))
    return trends.ngram_occurrences(scan_sources(spark, source_dir), runs, cfg)


def ngram_totals(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Occurrences, credited clicks and saves of every n-gram in the window, no limit."""
    return ngram_totals_agg(_occurrences(spark, source_dir, as_of, cfg))


def converting_users(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Exact distinct users per n-gram whose search key converted; zero counts included."""
    return converting_users_agg(_occurrences(spark, source_dir, as_of, cfg))


def engagement_scores(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Engagement score of every n-gram before any limit."""
    return ngram_stats(_occurrences(spark, source_dir, as_of, cfg), cfg).select("ngram", "engagement_score")


def top_k_ngrams(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """The k best-scoring n-grams with all their counts, before normalization."""
    stats = ngram_stats(_occurrences(spark, source_dir, as_of, cfg), cfg)
    return top_k(stats, cfg.top_k).select(*TREND_COLUMNS[:-1])


# ---------------------------------------------------------------- trend tables


def build_trends(
    spark: SparkSession,
    source_dir: str,
    as_of=None,
    cfg: TrendConfig = TrendConfig(),
    store: TableStore | None = None,
) -> DataFrame:
    """Compute the trend table, replace ``trends_{n}grams_{h}h_top{k}``, assert on the stored rows.

    Returns the stored rows read back (the version this call wrote). A failed
    assertion raises after the new table is in place.
    """
    stored = _write_trends(spark, source_dir, as_of, cfg, store)
    quality.assert_trends(stored, cfg.table_name)
    return stored.select(*TREND_COLUMNS).orderBy(F.col("engagement_score").desc(), F.col("ngram"))


def stored_trends(spark: SparkSession, cfg: TrendConfig = TrendConfig(), store: TableStore | None = None) -> DataFrame:
    """The trend table that an earlier run stored for ``cfg``, as it stands; fails if there is none."""
    return (store or default_store(spark)).read(cfg.table_name)


def resend_trends_digest(
    spark: SparkSession, cfg: TrendConfig = TrendConfig(top_k=100), deliver: Callable[[str], None] | None = None, store: TableStore | None = None
) -> DataFrame:
    """Deliver the digest of the stored trend table again, without rebuilding the table, as after a failed delivery.

    The table is found by the name that n, lookback and k give it, in the catalog if the session names a target there. Nothing else is read. A missing table
    or a NULL in a row to be shown fails the run before any message exists.
    """
    shown = top_k(stored_trends(spark, cfg, store), cfg.top_k_display)
    return _deliver(spark, shown, cfg, deliver or log_delivery)


def _write_trends(spark, source_dir, as_of, cfg, store: TableStore | None = None) -> DataFrame:
    store = store or default_store(spark)
    rows = trends.trending_ngrams(scan_sources(spark, source_dir), resolve_as_of(spark, as_of), cfg)
    return spark.read.parquet(store.replace(rows, cfg.table_name))


def trending_ngrams(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Top 50 bigrams of the last 24 hours by engagement score, stored and checked."""
    return build_trends(spark, source_dir, as_of, cfg)


def trending_ngrams_weekly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Top 50 bigrams over 168 h of searches with 336 h of conversions."""
    return build_trends(spark, source_dir, as_of, TrendConfig(lookback_hours=168, attribution_lookback_hours=336))


def trending_unigrams(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Top 50 single words of the last 24 hours."""
    return build_trends(spark, source_dir, as_of, TrendConfig(ngrams_n=1))


def trending_trigrams(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Top 50 three-word phrases of the last 24 hours."""
    return build_trends(spark, source_dir, as_of, TrendConfig(ngrams_n=3))


CUSTOM_WEIGHTS = TrendConfig(
    click_out_multiplier=2, saved_item_multiplier=5, image_area_multiplier=1, minimum_token_length=3
)


def trending_ngrams_custom_weights(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Bigram trends with click 2, save 5, image 1 and tokens of four letters or more."""
    return build_trends(spark, source_dir, as_of, CUSTOM_WEIGHTS)


def trends_multi_n(spark: SparkSession, source_dir: str, as_of=None, ns=(1, 2, 3), cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """The 24 h trend tables for n = 1, 2 and 3 from one pass over the searches, each stored and checked."""
    store = default_store(spark)
    runs = Runs.single(resolve_as_of(spark, as_of))
    rows = trends.trend_rows(scan_sources(spark, source_dir), runs, cfg, ns=list(ns))
    # One job computes all lengths; the result is stored once and split into the per-n tables.
    combined_name = f"trends_multi_n_{cfg.lookback_hours}h_top{cfg.top_k}"
    combined = spark.read.parquet(store.replace(rows.drop(AS_OF), combined_name))
    for n in ns:
        name = trends_table_name(n, cfg.lookback_hours, cfg.top_k)
        path = store.replace(combined.where(F.col("n") == n).select(*TREND_COLUMNS), name)
        quality.assert_trends(spark.read.parquet(path), name)
    return combined.select(F.col("n").cast("int").alias("n"), *TREND_COLUMNS).orderBy(
        "n", F.col("engagement_score").desc(), "ngram"
    )


def write_trends_table(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Store the trend rows under their n / lookback / k name, replacing the previous table; return it read back."""
    return _write_trends(spark, source_dir, as_of, cfg).select(*TREND_COLUMNS)


def rank_trends(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Trend rows with a 1-based rank, no shared ranks."""
    rows = trends.trending_ngrams(scan_sources(spark, source_dir), resolve_as_of(spark, as_of), cfg)
    return rank_rows(rows).select("rank", *TREND_COLUMNS)


def conform_trends(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Stored trend rows coerced to seven typed fields; rows with a NULL field are reported and left out."""
    good, rejected = report.conform_trends(_write_trends(spark, source_dir, as_of, cfg))
    n_rejected = rejected.count()
    if n_rejected:
        log.warning("conform_trends rejected %d rows with a NULL field", n_rejected)
    return good


def read_top_trends(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Top display rows of the stored trend table, ranked and typed, not recomputed."""
    return report.read_top_trends(_write_trends(spark, source_dir, as_of, cfg), cfg.top_k_display)


def digest_lines(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """The chat line block of each displayed trend."""
    return report.digest_lines(read_top_trends(spark, source_dir, as_of, cfg))


def trends_digest(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """One chat message: header naming the window, then the lines in rank order."""
    lines = digest_lines(spark, source_dir, as_of, cfg)
    return report.trends_digest(lines, cfg.top_k_display, cfg.title, cfg.lookback_hours)


def log_delivery(message: str) -> None:
    """Default delivery step: log the message (a scheduler passes its chat client instead)."""
    log.info("trend digest:\n%s", message)


def publish_trends_digest(
    spark: SparkSession,
    source_dir: str,
    as_of=None,
    cfg: TrendConfig = TrendConfig(top_k=100),
    deliver: Callable[[str], None] = log_delivery,
) -> DataFrame:
    """The daily run: build and store the trends (k 100), check them, read the top rows back, render, deliver.

    A failed build or assertion raises before any message exists. ``deliver``
    receives the message once per run (for example a chat webhook client); the
    returned one-row DataFrame is the delivered message, already computed.
    """
    stored = _write_trends(spark, source_dir, as_of, cfg)
    quality.assert_trends(stored, cfg.table_name)
    return _deliver(spark, stored, cfg, deliver)


def _deliver(spark: SparkSession, stored: DataFrame, cfg: TrendConfig, deliver: Callable[[str], None]) -> DataFrame:
    ranked = report.read_top_trends(stored, cfg.top_k_display)
    message = report.trends_digest(report.digest_lines(ranked), cfg.top_k_display, cfg.title, cfg.lookback_hours)
    text = message.first()["message"]
    deliver(text)
    return spark.createDataFrame([(text,)], "message string")


def validate_trends(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Build and store the trend table, then check it: no rows when it is valid, an error otherwise."""
    return check_stored_trends(spark, _write_trends(spark, source_dir, as_of, cfg), cfg)


def check_stored_trends(spark: SparkSession, stored: DataFrame, cfg: TrendConfig = TrendConfig(), store: TableStore | None = None) -> DataFrame:
    """Store every assertion violation of a trend table as ``{table}_violations``, and raise if there is any."""
    store = store or default_store(spark)
    violations = spark.read.parquet(store.replace(quality.trend_violations(stored), f"{cfg.table_name}_violations"))
    if not violations.isEmpty():
        quality.assert_trends(stored, cfg.table_name)
    return violations


# ---------------------------------------------------------------- source checks


def source_freshness(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Staleness of each event log at as_of: pass up to 12 h, warn up to 24 h, error beyond or when empty."""
    return quality.source_freshness(scan_sources(spark, source_dir), resolve_as_of(spark, as_of))


def check_unique_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exclusion-list ids listed more than once (exact comparison)."""
    return quality.check_unique(scan_sources(spark, source_dir).excluded_user_ids, "user_id")


def check_not_null_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of search_history with a NULL user_id, and all rows."""
    return quality.count_nulls(scan_sources(spark, source_dir).search_history, "user_id")


SPAN_START = "2026-11-02T00:00:00+00:00"


def check_value_range(spark: SparkSession, source_dir: str, as_of=None, lo: str = SPAN_START) -> DataFrame:
    """Rows of each log dated before ``lo`` or after ``as_of``."""
    return quality.event_time_range(scan_sources(spark, source_dir), lo, resolve_as_of(spark, as_of))


def ngram_search_counts(spark: SparkSession, source_dir: str, as_of=None, lookback_hours: int = 168, k: int = 10, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """The ten bigrams searched most in the last week, counting each key position once."""
    runs = Runs.single(resolve_as_of(spark, as_of))
    src = scan_sources(spark, source_dir)
    keys = clean_rows(eligible_rows(src, runs, lookback_hours)).groupBy("id").agg(F.min("text").alias("text"))
    occ = explode_ngrams(add_tokens(keys, cfg.minimum_token_length, cfg.stop_words), cfg.ngrams_n)
    counts = occ.groupBy("ngram").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, k, score="occurrences")


# ---------------------------------------------------------------- trend variants over several runs


def trend_rank_changes(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Today's ranked top-k against yesterday's (inputs cut at yesterday's instant): new, dropped, kept, rank moves.

    Both runs are built in one job: rows are tagged with each run whose window holds them.
    """
    today = resolve_as_of(spark, as_of)
    yesterday = today - timedelta(hours=24)
    runs = Runs([Run(today), Run(yesterday, cut=True)])
    rows = trends.trend_rows(scan_sources(spark, source_dir), runs, cfg)
    ranked = rank_rows(rows, partition=(AS_OF, "n"))
    t = ranked.where(F.col(AS_OF) == F.lit(today).cast("timestamp")).select("ngram", F.col("rank").alias("rank_today"))
    y = ranked.where(F.col(AS_OF) == F.lit(yesterday).cast("timestamp")).select(
        "ngram", F.col("rank").alias("rank_yesterday")
    )
    both = t.join(y, "ngram", "full")
    status = (
        F.when(F.col("rank_yesterday").isNull(), "new").when(F.col("rank_today").isNull(), "dropped").otherwise("kept")
    )
    return both.select(
        "ngram",
        F.col("rank_today").cast("int").alias("rank_today"),
        F.col("rank_yesterday").cast("int").alias("rank_yesterday"),
        (F.col("rank_yesterday") - F.col("rank_today")).cast("int").alias("change"),
        status.alias("status"),
    )


def trends_by_source(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Separate top-k lists for text searches and for image-area searches; conversions from both logs."""
    return trends.trends_by_source(scan_sources(spark, source_dir), resolve_as_of(spark, as_of), cfg)


BACKFILL_TABLE = "trends_daily"


def trends_backfill_daily(
    spark: SparkSession,
    source_dir: str,
    first=None,
    last=None,
    cfg: TrendConfig = TrendConfig(),
    days_per_job: int = 7,
    store_root: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Daily trend tables for every midnight from ``first`` to ``last``, one stored table per day.

    Days are built ``days_per_job`` at a time in one Spark job each (rows tagged with
    the days whose window holds them), then each day's table is replaced, even by an empty one.
    Other days stay as they are. With ``resume``, days that an earlier call with the same sources and
    parameters has stored are not built again. Assertions run per day.
    """
    last_d = to_utc(last).date() if last is not None else resolve_as_of(spark).date()
    first_d = to_utc(first).date() if first is not None else last_d - timedelta(days=6)
    tag = hashlib.sha1(repr((str(source_dir).rstrip("/"), cfg)).encode()).hexdigest()[:12]
    store = TableStore(spark, store_root or f"{default_store(spark).root}/{BACKFILL_TABLE}-{tag}")
    days = [first_d + timedelta(days=i) for i in range((last_d - first_d).days + 1)]
    todo = [d for d in days if not (resume and store.versions(f"day={d}"))]
    src = scan_sources(spark, source_dir)
    shared_dir(spark)  # makes sure checkpoints have a folder
    for start in range(0, len(todo), max(1, days_per_job)):
        # Contiguous runs keep the per-row fan-out bounded; gaps split a chunk.
        for block in _contiguous(todo[start : start + days_per_job]):
            rows = trends.trend_rows(src, DailyRuns(block[0], block[-1]), cfg).drop("n")
            built = rows.select(F.col(AS_OF).cast("timestamp").alias(AS_OF), *TREND_COLUMNS).checkpoint()
            for day in block:
                store.replace(built.where(utc_date(F.col(AS_OF)) == F.lit(day)).coalesce(1), f"day={day}")
    stored = spark.read.parquet(*[store.current_path(f"day={d}") for d in days])
    quality.assert_trends(stored, BACKFILL_TABLE, partition=(AS_OF,))
    return stored


def _contiguous(days: list) -> list[list]:
    blocks: list[list] = []
    for d in days:
        if blocks and (d - blocks[-1][-1]).days == 1:
            blocks[-1].append(d)
        else:
            blocks.append([d])
    return blocks


# ---------------------------------------------------------------- log analyses


def _credited(spark, source_dir, as_of, cfg) -> DataFrame:
    runs = Runs.single(resolve_as_of(spark, as_of))
    return trends.credited_search_rows(scan_sources(spark, source_dir), runs, cfg)


def daily_search_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day after exclusions: search and area rows, searchers, clicks, saves and their accounts."""
    return analytics.daily_search_funnel(scan_sources(spark, source_dir))


def user_search_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Search sessions per user: runs of searches with gaps of at most thirty minutes."""
    return analytics.user_search_sessions(scan_sources(spark, source_dir), gap_minutes)


def attribution_delays(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Exact p50 / p90 / p99 of the delay from search to credited first click, per search type."""
    return analytics.attribution_delays(_credited(spark, source_dir, as_of, cfg))


def item_conversion_leaders(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """The fifty items searches most often led to, by credited clicks and saves."""
    return analytics.item_conversion_leaders(_credited(spark, source_dir, as_of, cfg))


def token_vocabulary(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Every clean token of the window's keys with its occurrences, keys and users."""
    runs = Runs.single(resolve_as_of(spark, as_of))
    return analytics.token_vocabulary(trends.tokenized_keys(scan_sources(spark, source_dir), runs, cfg))


def ngram_conversion_rates(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Share of each n-gram's occurrences whose search key converted."""
    return analytics.ngram_conversion_rates(_occurrences(spark, source_dir, as_of, cfg))


def stop_word_usage(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Raw-token occurrences and keys of each stop word in the window's search keys."""
    runs = Runs.single(resolve_as_of(spark, as_of))
    return analytics.stop_word_usage(trends.attributed_keys(scan_sources(spark, source_dir), runs, cfg), cfg.stop_words)


def non_ascii_queries(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Normalized texts with letters outside a to z, their searches and the tokens that survive."""
    rows = clean_searches(spark, source_dir, as_of, cfg.lookback_hours)
    return analytics.non_ascii_queries(rows, cfg.minimum_token_length, cfg.stop_words)


def _all_clean_rows(spark, source_dir) -> DataFrame:
    src = scan_sources(spark, source_dir)
    eligible = exclude_users(unified_rows(src).where(F.col("user_id").isNotNull()), src.excluded_user_ids)
    return clean_rows(eligible)


def ngram_daily_stats(spark: SparkSession, source_dir: str, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Per UTC day and bigram, over the whole log: occurrences over that day's keys and distinct searchers."""
    return analytics.ngram_daily_stats(_all_clean_rows(spark, source_dir), cfg.ngrams_n, cfg.minimum_token_length, cfg.stop_words)


def emerging_ngrams(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Bigrams whose last-day count rose most against the previous week's daily average."""
    return analytics.emerging_ngrams(
        _all_clean_rows(spark, source_dir), resolve_as_of(spark, as_of), cfg.ngrams_n, cfg.minimum_token_length, cfg.stop_words
    )


def top_searchers(spark: SparkSession, source_dir: str, as_of=None, lookback_hours: int = 24) -> DataFrame:
    """The twenty non-excluded accounts with the most search rows in the window."""
    return analytics.top_searchers(eligible_searches(spark, source_dir, as_of, lookback_hours))


def excluded_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each listed account in each log, over all time."""
    return analytics.excluded_user_activity(scan_sources(spark, source_dir))


def search_filter_audit(spark: SparkSession, source_dir: str, as_of=None, lookback_hours: int = 24) -> DataFrame:
    """Window rows of each search log by the cleaning rule that drops them, or kept."""
    return analytics.search_filter_audit(scan_sources(spark, source_dir), resolve_as_of(spark, as_of), lookback_hours)


def keys_in_both_logs(spark: SparkSession, source_dir: str, as_of=None, lookback_hours: int = 24) -> DataFrame:
    """Search keys with rows in both search logs within the window."""
    return analytics.keys_in_both_logs(clean_searches(spark, source_dir, as_of, lookback_hours))


def search_log_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate row groups in each log."""
    return analytics.search_log_duplicates(scan_sources(spark, source_dir))


def orphan_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily conversions that no earlier search of the same user and item explains."""
    return analytics.orphan_conversions(scan_sources(spark, source_dir))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL and distinct counts with min and max of every column of the five tables."""
    parts = [
        quality.profile_table(open_table(spark, source_dir, name), name)
        for name in (*EVENT_LOGS, "excluded_user_ids")
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- from searches to conversions and other searches


def trends_by_hour_of_day(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Score of each n-gram by the UTC hour it was searched in, to see when phrases peak."""
    return trends.trends_by_hour(scan_sources(spark, source_dir), resolve_as_of(spark, as_of), cfg)


def trend_settlement(spark: SparkSession, source_dir: str, as_of=None, settle_hours: int = 24, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """How a published top list shifts once the next day's conversions count; by default the run one settling time ago."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    at = to_utc(as_of) if as_of is not None else resolve_as_of(spark) - timedelta(hours=settle_hours)
    return trends.trend_settlement(scan_sources(spark, source_dir), at, settle_hours, cfg)


def ngram_lifecycle(spark: SparkSession, source_dir: str, first=None, last=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """First and last day of each n-gram in the daily top lists, and its number of days; by default over two weeks.

    Lists that the backfill has stored are read; only missing days are built.
    """
    last = to_utc(last) if last is not None else resolve_as_of(spark)
    first = to_utc(first) if first is not None else last - timedelta(days=13)
    day = utc_date(F.col(AS_OF))
    return trends_backfill_daily(spark, source_dir, first, last, cfg, resume=True).groupBy("ngram").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("days_listed")
    )


def ngram_item_conversions(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """The listings that the searches for each n-gram led to."""
    rows = _credited(spark, source_dir, as_of, cfg)
    return journeys.ngram_item_conversions(rows, cfg.ngrams_n, cfg.minimum_token_length, cfg.stop_words)


def query_reformulations(spark: SparkSession, source_dir: str) -> DataFrame:
    """What people search next within a session after a given query."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    return journeys.query_reformulations(analytics.session_rows(scan_sources(spark, source_dir)))


def session_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each search session ended in a click-out or a save, with the day's share of such sessions."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    src = scan_sources(spark, source_dir)
    return journeys.session_conversion_funnel(analytics.session_rows(src), src)


def conversion_last_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each click-out and save with the latest earlier search that showed the listing."""
    return journeys.conversion_last_searches(_all_clean_rows(spark, source_dir), scan_sources(spark, source_dir))


def misspelled_token_pairs(spark: SparkSession, source_dir: str, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Search words of all times that are one typing slip apart, the rarer one first."""
    keys = analytics.collapse_keys(_all_clean_rows(spark, source_dir), [])
    words = keys.select(F.explode(tokenize("text", cfg.minimum_token_length, cfg.stop_words)).alias("word"))
    return spelling.misspelled_pairs(words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def ngram_demand_forecast(spark: SparkSession, source_dir: str, day=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """How many people will search each n-gram on ``day``, from the searches before it.

    By default that is the last full day, so that the forecast can be held against what happened.
    """
    shared_dir(spark)  # makes sure checkpoints have a folder
    day = to_utc(day if day is not None else resolve_as_of(spark) - timedelta(days=1)).date()
    rows = _all_clean_rows(spark, source_dir).where(F.col("created_at") < F.lit(to_utc(day)).cast("timestamp"))
    daily = analytics.ngram_daily_stats(rows, cfg.ngrams_n, cfg.minimum_token_length, cfg.stop_words)
    return forecast.forecast_users(daily, day)


def ngram_bursts(spark: SparkSession, source_dir: str, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """When each n-gram was searched unusually often: start, end and strength of every burst."""
    rows = _all_clean_rows(spark, source_dir)
    daily = analytics.ngram_daily_stats(rows, cfg.ngrams_n, cfg.minimum_token_length, cfg.stop_words)
    searchers = rows.select(utc_date("created_at").alias("day"), "user_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("users"))
    return bursts.ngram_bursts(daily, searchers)


def conversion_survival_curves(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """How long searches take to lead to a click-out or save, by search type, allowing for searches still open at as_of."""
    at = F.lit(resolve_as_of(spark, as_of)).cast("timestamp")
    return journeys.conversion_survival(_all_clean_rows(spark, source_dir), scan_sources(spark, source_dir), at)


def saved_query_sequences(spark: SparkSession, source_dir: str, min_users: int = 2) -> DataFrame:
    """Query sequences that several people search within a session before saving a listing."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    src = scan_sources(spark, source_dir)
    return journeys.saved_query_sequences(analytics.session_rows(src), src, min_users)


def query_path_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each query contributes to sessions with a click-out or save, crediting whole search paths."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    src = scan_sources(spark, source_dir)
    return paths.query_path_credit(analytics.session_rows(src), src)


def trend_list_stability(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """How likely each top n-gram would still be listed had a slightly different set of people searched."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    occurrences = _occurrences(spark, source_dir, as_of, cfg)
    shares = occurrences.groupBy("ngram", "user_id").agg(
        F.sum(weighted_conversions(cfg)).alias("weighted"), F.max(converted().cast("int")).alias("converting")
    )
    accounts = clean_searches(spark, source_dir, as_of, cfg.lookback_hours).select("user_id").distinct().checkpoint()
    return stability.trend_list_stability(shares, accounts, cfg.top_k)


def similar_item_accounts(spark: SparkSession, source_dir: str, min_items: int = 3, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of accounts that clicked or saved mostly the same listings, to find duplicate or coordinated accounts."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    src = scan_sources(spark, source_dir)
    rows = src.click_out.select("user_id", "item_id").unionByName(src.saved.select("user_id", "item_id"))
    known = exclude_users(rows, src.excluded_user_ids).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return accounts.similar_item_accounts(known, min_items, min_similarity)


def query_completions(spark: SparkSession, source_dir: str, k: int = 10, min_users: int = 2) -> DataFrame:
    """For whatever a user has typed so far, the most popular searches that continue it, as a lookup table."""
    return journeys.query_completions(_all_clean_rows(spark, source_dir), k, min_users)


# ---------------------------------------------------------------- approximate aggregates


def approx_converting_users(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Distinct converting users per n-gram from HyperLogLog sketches (exact zeros stay 0)."""
    return approx.approx_converting_users(_occurrences(spark, source_dir, as_of, cfg))


def approx_top_ngrams(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig(), k: int = 50) -> DataFrame:
    """Heavy-hitter n-grams by occurrences in one pass, each estimate within 0.02 % of all occurrences of the exact count."""
    return approx.heavy_hitters(_occurrences(spark, source_dir, as_of, cfg).select("ngram"), "ngram", k=k)


def approx_delay_quantiles(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Search-to-click delay percentiles per search type from quantile summaries."""
    credited = _credited(spark, source_dir, as_of, cfg).where(F.col("clicked"))
    delays = credited.select("is_image_area", analytics.seconds_between(F.col("first_click_at"), F.col("created_at")).alias("delay"))
    return approx.approx_delay_quantiles(delays)


def approx_daily_searchers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct searchers per UTC day after the funnel's rules."""
    rows = analytics.funnel_rows(scan_sources(spark, source_dir)).where(
        F.col("source").isin("search_history", "search_area_history")
    )
    return approx.approx_daily_searchers(rows)


# ---------------------------------------------------------------- graphs


def ngram_cooccurrence_components(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Families of n-grams linked by sharing a search key: component (smallest n-gram) and size."""
    occ = _occurrences(spark, source_dir, as_of, cfg)
    comp = graph.bipartite_components(occ.select(F.col("ngram").alias("left"), F.col("id").alias("right")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("left").alias("ngram"), "component", "size")


def user_item_components(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Groups of users and items linked by first clicks and saves: smallest user, users and items per group."""
    src = scan_sources(spark, source_dir)
    runs = Runs.single(resolve_as_of(spark, as_of))
    edges = [
        first_conversion(src.log(name), src.excluded_user_ids, runs, cfg.attribution_lookback_hours)
        for name in ("click_out", "saved")
    ]
    e = edges[0].unionByName(edges[1]).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    comp = graph.bipartite_components(e.select(F.col("user_id").alias("left"), F.col("item_id").alias("right")))
    items = e.select(F.col("user_id").alias("left"), "item_id").join(comp, "left").groupBy("component").agg(
        F.count_distinct("item_id").alias("items")
    )
    users = comp.groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    return comp.join(users, "component").join(items, "component").select(
        F.col("left").alias("user_id"), "component", "users", "items"
    )


def ngram_pagerank(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """PageRank of n-grams in the graph of n-grams that follow each other within a search key."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    keys = trends.tokenized_keys(scan_sources(spark, source_dir), Runs.single(resolve_as_of(spark, as_of)), cfg)
    grams = build_ngrams("tokens", cfg.ngrams_n)
    # Each n-gram with the one after it; the last of a key has none.
    follow = F.transform(grams, lambda gram, i: F.struct(gram.alias("src"), F.get(grams, i + 1).alias("dst")))
    pairs = keys.select(F.inline(follow)).groupBy("src", "dst").agg(F.count("*").cast("double").alias("n")).checkpoint()
    edges = pairs.where("dst is not null").select("src", "dst", F.col("n").alias("w"))
    nodes = pairs.select(F.col("src").alias("node")).distinct()
    return graph.pagerank(edges, nodes).select(F.col("node").alias("ngram"), "score")


# ---------------------------------------------------------------- learned models


def conversion_model(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig(lookback_hours=168, attribution_lookback_hours=336)) -> DataFrame:
    """Logistic model of whether a search key converts, from its tokens and type; every key scored."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    runs = Runs.single(resolve_as_of(spark, as_of))
    return learn.conversion_model(trends.tokenized_keys(scan_sources(spark, source_dir), runs, cfg))


def query_embeddings(spark: SparkSession, source_dir: str, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Word2Vec vectors of clean tokens learned from the search keys of the whole log."""
    keys = analytics.collapse_keys(_all_clean_rows(spark, source_dir), [])
    return learn.token_embeddings(keys.select(tokenize("text", cfg.minimum_token_length, cfg.stop_words).alias("tokens")))


def ngram_topic_clusters(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Themes among the trending n-grams from the tokens and users they share."""
    src = scan_sources(spark, source_dir)
    shared_dir(spark)  # makes sure checkpoints have a folder
    keys = trends.tokenized_keys(src, Runs.single(resolve_as_of(spark, as_of)), cfg)
    top = trends.trending_ngrams(src, resolve_as_of(spark, as_of), cfg)
    return learn.topic_clusters(top, keys, cfg.ngrams_n, k=6)


def bot_account_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that behave like listed ones, scored; unlisted look-alikes are proposed for the list."""
    shared_dir(spark)  # makes sure checkpoints have a folder
    src = scan_sources(spark, source_dir)
    feats = learn.account_features(unified_rows(src), src.click_out, src.saved)
    return learn.bot_classifier(feats, src.excluded_user_ids)


# ---------------------------------------------------------------- streams

STREAM_JOBS = (
    stream_clean_search_sink,
    stream_daily_funnel,
    stream_first_conversions,
    stream_hourly_ngram_counts,
    stream_latest_event_times,
    stream_ngram_counts,
    stream_search_sessions,
    stream_trending_ngrams,
)


def trend_concentration(spark: SparkSession, source_dir: str, as_of=None, cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """For each of the top trends, the share of its weighted conversions that its largest user contributed."""
    src = scan_sources(spark, source_dir)
    at = resolve_as_of(spark, as_of)
    occ = trends.ngram_occurrences(src, Runs.single(at), cfg)
    return analytics.trend_concentration(occ, trends.trending_ngrams(src, at, cfg), cfg)
