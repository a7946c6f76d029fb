"""Typed trend rows, ranks and the chat digest, all rendered by Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.config import lookback_label
from trendlens.operators.quality import CheckFailed
from trendlens.operators.scoring import TREND_COLUMNS, rank_trends, top_k

COUNT_COLUMNS = ("num_search_query_events", "num_click_out_events", "num_save_events", "num_converting_users")

# Digest header and line templates of the chat message; the emoji are part of the format.
HEADER_TEMPLATE = "💅🏻 *Top {count} {title} over the last {label}*\n\n"
LINE_TEMPLATE = "%d. *%s*\n    • Engagement: *%.2f%%*\n    • 🔎 %,d | 🔗 %,d | 🩶 %,d | 👥 %,d\n\n"


def typed_trends(df: DataFrame) -> DataFrame:
    """The seven result fields, counts as 64-bit integers and both scores as doubles."""
    return df.select(
        F.col("ngram").cast("string").alias("ngram"),
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.col("engagement_score").cast("double").alias("engagement_score"),
        F.col("normalized_score").cast("double").alias("normalized_score"),
    )


def _complete(df: DataFrame) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in TREND_COLUMNS]) == F.lit(False)


def conform_trends(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trend rows into (conformed rows, rejected rows); a row with any NULL field is rejected."""
    typed = typed_trends(df)
    ok = _complete(typed)
    return typed.where(ok), typed.where(~ok)


def read_top_trends(stored: DataFrame, top_k_display: int) -> DataFrame:
    """Top rows of a stored trend table, ranked 1.., typed; fails when a field is NULL.

    The NULL test is one bounded aggregate over the stored rows.
    """
    typed = typed_trends(stored)
    bad = typed.where(~_complete(typed)).limit(1).count()
    if bad:
        raise CheckFailed("stored trend table holds a row with a NULL field")
    best = top_k(typed, top_k_display)
    return rank_trends(best).select("rank", *TREND_COLUMNS)


def digest_lines(ranked: DataFrame) -> DataFrame:
    """One chat line block per ranked trend: rank, bold n-gram, score as a percentage, four counts."""
    line = F.format_string(
        LINE_TEMPLATE,
        F.col("rank"),
        F.col("ngram"),
        F.col("normalized_score") * F.lit(100.0),
        *[F.col(c) for c in COUNT_COLUMNS],
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "ngram", line.alias("line"))


def digest_header(top_k_display: int, title: str, lookback_hours: int) -> str:
    return HEADER_TEMPLATE.format(count=top_k_display, title=title, label=lookback_label(lookback_hours))


def trends_digest(lines: DataFrame, top_k_display: int, title: str, lookback_hours: int) -> DataFrame:
    """One row: the header, then every line in rank order (the header alone when there are none).

    The lines are at most ``top_k_display`` rows, so one ordered string aggregate is bounded.
    """
    header = digest_header(top_k_display, title, lookback_hours)
    body = lines.agg(F.expr("listagg(line, '') WITHIN GROUP (ORDER BY rank)").alias("body"))
    return body.select(F.concat(F.lit(header), F.coalesce(F.col("body"), F.lit(""))).alias("message"))
