"""Analyses of the search and conversion logs around the trend model.

All are grouped aggregates, joins and windows; hot keys (a power user, a popular
item or n-gram) are handled by partial aggregation before each shuffle, and the
per-user windows are split into time buckets so no user lands in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.runs import to_utc
from trendlens.functions.text import has_non_ascii_letter, is_blank, raw_tokens, tokenize, trim_unicode
from trendlens.functions.time import span_number, utc_date
from trendlens.operators.ngrams import explode_ngrams
from trendlens.operators.scoring import converted, top_k
from trendlens.operators.searches import exclude_users, unified_searches
from trendlens.sources.tables import CLICK_OUT, EVENT_LOGS, IMAGE_COLUMN, SAVED, SEARCH_AREA_HISTORY, SEARCH_HISTORY, Sources

MICROS_PER_SECOND = 1_000_000


def _ts(value: datetime | str) -> Column:
    return F.lit(to_utc(value)).cast("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def excluded_flag(df: DataFrame, excluded: DataFrame, col: str = "user_id") -> DataFrame:
    """Add ``__fails_not_in``: true where ``col NOT IN (list)`` is not true (for non-NULL users).

    The list is deduplicated before the left join so rows never fan out; the NULL
    rule is a scalar subquery over the list.
    """
    listed = excluded.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("__listed")).distinct()
    has_null = excluded.where(F.col("user_id").isNull()).select(F.count(F.lit(1))).scalar() > F.lit(0)
    joined = df.join(listed, F.col(col) == F.col("__listed"), "left")
    return joined.withColumn("__fails_not_in", F.col("__listed").isNotNull() | has_null).drop("__listed")


# ---------------------------------------------------------------- daily funnel


def funnel_rows(sources: Sources) -> DataFrame:
    """(day, source, user_id) for every row kept by the funnel rules.

    The four logs are unioned first so the exclusion list is applied once; search
    rows also need a user and non-blank text.
    """
    searches = unified_searches(sources).where(F.col("user_id").isNotNull() & ~is_blank("text")).select(
        "created_at",
        "user_id",
        F.when(F.col("is_image_area"), F.lit(SEARCH_AREA_HISTORY)).otherwise(F.lit(SEARCH_HISTORY)).alias("source"),
    )
    conv = [sources.log(name).select("created_at", "user_id", F.lit(name).alias("source")) for name in (CLICK_OUT, SAVED)]
    rows = exclude_users(reduce(DataFrame.unionByName, [searches, *conv]), sources.excluded_user_ids)
    return rows.select(utc_date("created_at").alias("day"), "source", "user_id")


def funnel_per_user(rows: DataFrame) -> DataFrame:
    """Rows per log for each (day, user); a heavy user's rows collapse here, map-side, before any shuffle."""
    return rows.groupBy("day", "user_id").agg(*[F.count_if(F.col("source") == name).alias(name) for name in EVENT_LOGS])


def funnel_by_day(per_user: DataFrame) -> DataFrame:
    """Day totals from per-(day, user) counts; each distinct-account count is a count of user rows."""
    known = F.col("user_id").isNotNull()
    return (
        per_user.groupBy("day")
        .agg(
            F.sum(SEARCH_HISTORY).alias("search_rows"),
            F.sum(SEARCH_AREA_HISTORY).alias("area_rows"),
            F.count_if(known & ((F.col(SEARCH_HISTORY) + F.col(SEARCH_AREA_HISTORY)) > 0)).alias("searchers"),
            F.sum(CLICK_OUT).alias("click_rows"),
            F.sum(SAVED).alias("save_rows"),
            F.count_if(known & (F.col(CLICK_OUT) > 0)).alias("clickers"),
            F.count_if(known & (F.col(SAVED) > 0)).alias("savers"),
        )
        .select(
            "day",
            *[F.col(c).cast("bigint").alias(c) for c in ("search_rows", "area_rows", "searchers", "click_rows", "save_rows", "clickers", "savers")],
        )
    )


def daily_search_funnel(sources: Sources) -> DataFrame:
    """Per day: search and area rows, searchers, click and save rows, clickers and savers."""
    return funnel_by_day(funnel_per_user(funnel_rows(sources)))


# ---------------------------------------------------------------- sessions


def session_rows(sources: Sources) -> DataFrame:
    """Search rows that sessionization reads: known, non-excluded users, blank texts included."""
    rows = unified_searches(sources).where(F.col("user_id").isNotNull())
    return exclude_users(rows, sources.excluded_user_ids).select("user_id", "created_at", "item_id", "is_image_area", "text")


def searches_at(rows: DataFrame) -> DataFrame:
    """Rows of one user, time and text as one row with their number and the number of area searches among them."""
    return rows.groupBy("user_id", "created_at", "text").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_image_area")).alias("area_rows")
    )


def session_spans(rows: DataFrame, gap_minutes: int = 30, last: str = "created_at") -> DataFrame:
    """Sessions cut at multiples of the gap: (user_id, span, session_start, until), where ``until`` is the span's last time.

    A new session starts when the gap to the user's previous time exceeds the limit. That never happens within a span as long as the gap, so
    all of its rows are of one session. Each span becomes one row where the rows are read, and only these rows are windowed.
    A row may stand for several of one span, from ``created_at`` to ``last``.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    spans = rows.groupBy("user_id", span_number("created_at", gap_minutes).alias("span")).agg(
        F.min("created_at").alias("__first"), F.max(last).alias("until")
    )
    in_order = Window.partitionBy("user_id").orderBy("span")
    before = F.lag("until").over(in_order)
    spans = spans.withColumn("__opens", F.when(before.isNull() | (F.col("__first") > before + gap), F.col("__first")))
    newest = F.max("__opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spans.select("user_id", "span", newest.alias("session_start"), "until")


def sessionize(rows: DataFrame, gap_minutes: int = 30, spans: DataFrame | None = None) -> DataFrame:
    """Add ``session_start`` and ``span`` to rows of known users. ``spans``: their ``session_spans``, if not those of ``rows``."""
    spans = session_spans(rows, gap_minutes) if spans is None else spans
    return rows.withColumn("span", span_number("created_at", gap_minutes)).join(spans.drop("until"), ["user_id", "span"])


def summarize_sessions(sessionized: DataFrame) -> DataFrame:
    """One row per session from the sessionized rows of ``searches_at``."""
    return sessionized.groupBy("user_id", "session_start").agg(
        F.max("created_at").alias("session_end"),
        F.sum("rows").alias("rows"),
        F.sum("area_rows").alias("area_rows"),
        F.count_distinct("text").alias("texts"),
    )


def user_search_sessions(sources: Sources, gap_minutes: int = 30) -> DataFrame:
    rows = session_rows(sources)
    return summarize_sessions(sessionize(searches_at(rows), gap_minutes, session_spans(rows, gap_minutes))).select(
        "user_id", "session_start", "session_end", "rows", "area_rows", "texts"
    )


# ---------------------------------------------------------------- attribution analyses


def attribution_delays(credited_rows: DataFrame, percentiles: Iterable[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of search-to-first-click delay, per search type.

    Delays are whole seconds inside a bounded window, so the distinct delays per
    type are bounded by the window length: counts per delay, a running total and
    the first delay whose running total reaches ceil(p * rows). No group is sorted whole.
    """
    delays = credited_rows.where(F.col("clicked")).select(
        "is_image_area", seconds_between(F.col("first_click_at"), F.col("created_at")).alias("delay")
    )
    per_delay = delays.groupBy("is_image_area", "delay").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("is_image_area").orderBy("delay")
    cum = per_delay.withColumn("__cum", F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "rows", F.sum("__n").over(Window.partitionBy("is_image_area"))
    )
    aggs = []
    names = []
    for p in percentiles:
        name = f"p{int(round(p * 100))}"
        names.append(name)
        target = F.ceil(F.col("rows") * F.lit(p))
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col("delay"))).cast("bigint").alias(name))
    return cum.groupBy("is_image_area").agg(F.max("rows").cast("bigint").alias("rows"), *aggs).select("is_image_area", "rows", *names)


def item_conversion_leaders(credited_rows: DataFrame, k: int = 50, save_weight: int = 3) -> DataFrame:
    """Items that searches most often led to: rows, credited clicks and saves, converting users; top k."""
    rows = credited_rows.where(F.col("item_id").isNotNull())
    per_item = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("search_rows"),
        F.count_if(F.col("clicked")).alias("clicks"),
        F.count_if(F.col("saved")).alias("saves"),
        F.count_distinct(F.when(F.col("clicked") | F.col("saved"), F.col("user_id"))).alias("users"),
    )
    ranked = per_item.withColumn("__score", F.col("clicks") + F.col("saves") * F.lit(save_weight))
    return top_k(ranked, k, score="__score", tie="item_id").select("item_id", "search_rows", "clicks", "saves", "users")


# ---------------------------------------------------------------- tokens and n-grams


def token_vocabulary(tokenized_keys: DataFrame) -> DataFrame:
    """Per clean token: positions over all keys, keys containing it, distinct users of those keys."""
    per_key = tokenized_keys.select("id", "user_id", F.explode("tokens").alias("token")).groupBy("token", "id").agg(
        F.count(F.lit(1)).alias("__occ"), F.min("user_id").alias("user_id")
    )
    return per_key.groupBy("token").agg(
        F.sum("__occ").alias("occurrences"),
        F.count(F.lit(1)).alias("search_keys"),
        F.count_distinct("user_id").alias("users"),
    )


def ngram_conversion_rates(occurrences: DataFrame) -> DataFrame:
    """Per n-gram: occurrences, occurrences whose key converted, and their ratio."""
    return occurrences.groupBy("ngram").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(converted()).alias("converted")
    ).withColumn("rate", F.col("converted").cast("double") / F.col("occurrences").cast("double"))


def stop_word_usage(keys: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """How often each stop word longer than 2 letters appears as a raw token, and in how many keys."""
    stop = sorted({w for w in stop_words if len(w) > 2})
    toks = keys.select("id", F.explode(F.filter(raw_tokens("text"), lambda t: t.isin(stop))).alias("word"))
    per_key = toks.groupBy("word", "id").agg(F.count(F.lit(1)).alias("__occ"))
    return per_key.groupBy("word").agg(F.sum("__occ").alias("occurrences"), F.count(F.lit(1)).alias("search_keys"))


def non_ascii_queries(clean_rows: DataFrame, min_length: int, stop_words: Iterable[str]) -> DataFrame:
    """Distinct normalized texts with a letter outside a to z, their row counts and surviving tokens."""
    per_text = clean_rows.where(has_non_ascii_letter("text")).groupBy("text").agg(F.count(F.lit(1)).alias("searches"))
    return per_text.select("text", "searches", tokenize("text", min_length, stop_words).alias("tokens"))


def collapse_keys(clean_rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row per (keys..., id) with the smallest text and user.

    Distinct (id, user, text) rows are found first with hash aggregation (map-side,
    so repeated searches collapse before the shuffle); only those meet the string
    minimum.
    """
    keys = list(keys)
    variants = clean_rows.select(*keys, "id", "user_id", "text").distinct()
    return variants.groupBy(*keys, "id").agg(F.min("text").alias("text"), F.min("user_id").alias("user_id"))


def ngram_daily_stats(clean_rows: DataFrame, n: int, min_length: int, stop_words: Iterable[str]) -> DataFrame:
    """Per (UTC day, n-gram): positions over that day's keys and distinct users."""
    daily = collapse_keys(clean_rows.withColumn("day", utc_date("created_at")), ["day"])
    toks = daily.withColumn("tokens", tokenize("text", min_length, stop_words)).drop("text")
    occ = explode_ngrams(toks, n)
    return occ.groupBy("day", "ngram").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("user_id").alias("users"))


def emerging_ngrams(
    clean_rows: DataFrame, as_of: datetime | str, n: int, min_length: int, stop_words: Iterable[str], k: int = 20, baseline_days: int = 7
) -> DataFrame:
    """N-grams whose count in the last day rose most against the daily average of the days before.

    lift = (current + 1) / (baseline / baseline_days + 1); the two windows are disjoint,
    so each row is tagged with at most one of them.
    """
    at = to_utc(as_of)
    day_start = at - timedelta(hours=24)
    base_start = day_start - timedelta(days=baseline_days)
    ts = F.col("created_at")
    window = F.when((ts >= _ts(day_start)) & (ts < _ts(at)), F.lit("current")).when(
        (ts >= _ts(base_start)) & (ts < _ts(day_start)), F.lit("baseline")
    )
    tagged = clean_rows.where((ts >= _ts(base_start)) & (ts < _ts(at))).withColumn("__window", window)
    keys = collapse_keys(tagged, ["__window"])
    occ = explode_ngrams(keys.withColumn("tokens", tokenize("text", min_length, stop_words)).drop("text"), n)
    counts = occ.groupBy("ngram").agg(
        F.count_if(F.col("__window") == "current").alias("current"),
        F.count_if(F.col("__window") == "baseline").alias("__baseline"),
    )
    scored = counts.where(F.col("current") >= 1).withColumn(
        "baseline_daily", F.col("__baseline").cast("double") / F.lit(float(baseline_days))
    ).withColumn("lift", (F.col("current") + F.lit(1)).cast("double") / (F.col("baseline_daily") + F.lit(1.0)))
    return scored.orderBy(F.col("lift").desc(), F.col("current").desc(), F.col("ngram")).limit(k).select(
        "ngram", "current", "baseline_daily", "lift"
    )


# ---------------------------------------------------------------- accounts


def top_searchers(eligible_rows: DataFrame, k: int = 20) -> DataFrame:
    """Accounts with the most eligible search rows: rows, distinct search keys, share of all rows."""
    keyed = eligible_rows.withColumn(
        "__id",
        F.when(
            ~is_blank("text"),
            F.concat(F.col("user_id"), F.lit("|"), F.coalesce(F.col("search_image_url"), F.lit("")), F.lit("|"), F.lower(trim_unicode("text"))),
        ),
    )
    total = eligible_rows.select(F.count(F.lit(1))).scalar()
    per_user = keyed.groupBy("user_id").agg(F.count(F.lit(1)).alias("search_rows"), F.count_distinct("__id").alias("search_keys"))
    best = top_k(per_user, k, score="search_rows", tie="user_id")
    return best.select("user_id", "search_rows", "search_keys", (F.col("search_rows").cast("double") / total.cast("double")).alias("share"))


def excluded_user_activity(sources: Sources) -> DataFrame:
    """Rows of each listed account in each log (0 when none) and how often it is listed."""
    listed = sources.excluded_user_ids.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listed")
    )
    logs = reduce(
        DataFrame.unionByName,
        [sources.log(name).select("user_id", F.lit(name).alias("source")) for name in EVENT_LOGS],
    )
    # The semi join shrinks the logs to listed accounts before the per-account count.
    hits = logs.join(listed.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(
        F.count_if(F.col("source") == SEARCH_HISTORY).alias("search_rows"),
        F.count_if(F.col("source") == SEARCH_AREA_HISTORY).alias("area_rows"),
        F.count_if(F.col("source") == CLICK_OUT).alias("click_rows"),
        F.count_if(F.col("source") == SAVED).alias("save_rows"),
    )
    out = listed.join(hits, "user_id", "left")
    return out.select(
        "user_id",
        "listed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("search_rows", "area_rows", "click_rows", "save_rows")],
    )


def search_filter_audit(sources: Sources, as_of: datetime | str, lookback_hours: int) -> DataFrame:
    """Rows of each search log inside the window, by the first cleaning rule that drops them (or 'kept')."""
    start = _ts(to_utc(as_of) - timedelta(hours=lookback_hours))
    rows = unified_searches(sources).where(F.col("created_at") >= start)
    flagged = excluded_flag(rows, sources.excluded_user_ids)
    reason = (
        F.when(F.col("user_id").isNull(), "anonymous")
        .when(F.col("__fails_not_in"), "excluded")
        .when(is_blank("text"), "blank_text")
        .otherwise("kept")
    )
    source = F.when(F.col("is_image_area"), F.lit(SEARCH_AREA_HISTORY)).otherwise(F.lit(SEARCH_HISTORY))
    return flagged.groupBy(source.alias("source"), reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def keys_in_both_logs(clean_rows: DataFrame) -> DataFrame:
    """Search keys with rows in both the pin log and the area log, with the rows of each."""
    per_key = clean_rows.groupBy("id").agg(
        F.count_if(~F.col("is_image_area")).alias("text_rows"), F.count_if(F.col("is_image_area")).alias("area_rows")
    )
    return per_key.where((F.col("text_rows") > 0) & (F.col("area_rows") > 0))


# ---------------------------------------------------------------- raw log checks


def search_log_duplicates(sources: Sources) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more than one copy, per log."""
    parts = []
    for name in EVENT_LOGS:
        df = sources.log(name)
        text = F.col("text") if name in IMAGE_COLUMN else F.lit(None).cast("string")
        image = F.col(IMAGE_COLUMN[name]) if name in IMAGE_COLUMN else F.lit(None).cast("string")
        parts.append(
            df.select(F.lit(name).alias("source"), "created_at", "user_id", "item_id", text.alias("text"), image.alias("image_url"))
        )
    rows = reduce(DataFrame.unionByName, parts)
    keys = ["source", "created_at", "user_id", "item_id", "text", "image_url"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def orphan_conversions(sources: Sources) -> DataFrame:
    """Per (log, UTC day): conversions, and those with no search of the same user and item at or before them.

    The searches reduce to the earliest time per (user, item) before the join, so
    each conversion meets at most one row.
    """
    searches = unified_searches(sources).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    first_search = searches.groupBy("user_id", "item_id").agg(F.min("created_at").alias("__first_search"))
    conv = reduce(
        DataFrame.unionByName,
        [sources.log(name).select(F.lit(name).alias("source"), "created_at", "user_id", "item_id") for name in (CLICK_OUT, SAVED)],
    )
    joined = conv.join(first_search, ["user_id", "item_id"], "left")
    orphan = F.col("__first_search").isNull() | (F.col("__first_search") > F.col("created_at"))
    return joined.groupBy("source", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("conversions"), F.count_if(orphan).alias("orphans")
    )


# ---------------------------------------------------------------- trend breadth


def trend_concentration(occurrences: DataFrame, trends: DataFrame, cfg) -> DataFrame:
    """How much of each trend's weighted conversions its single largest user contributed.

    A trend whose score comes from one account is a weak trend even when many users
    searched it. Per (n-gram, user) weighted conversions are summed first (partial
    aggregation spreads a hot n-gram), then the largest share per n-gram is taken.
    Columns: ngram, engagement_score, users (distinct searching users), converting_users,
    top_user_share (NULL when nothing converted).
    """
    from trendlens.operators.scoring import weighted_conversions

    per_user = occurrences.join(trends.select("ngram"), "ngram", "left_semi").groupBy("ngram", "user_id").agg(
        F.sum(weighted_conversions(cfg)).alias("__w")
    )
    per_ngram = per_user.groupBy("ngram").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("__w") > 0).alias("converting_users"),
        F.max("__w").alias("__top"),
        F.sum("__w").alias("__total"),
    )
    return trends.select("ngram", "engagement_score").join(per_ngram, "ngram", "left").select(
        "ngram",
        "engagement_score",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("converting_users", F.lit(0)).cast("bigint").alias("converting_users"),
        F.when(F.col("__total") > 0, F.col("__top").cast("double") / F.col("__total").cast("double")).alias("top_user_share"),
    )
