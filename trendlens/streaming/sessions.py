"""Search sessions kept up to date as rows stream in.

A micro-batch contributes one row for each user, text and span of time as long as the gap between sessions. All of these are of one session,
whatever arrives later, so the parts of all batches together give the sessions: a late row may extend a session or join two, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.time import span_number
from trendlens.operators.analytics import session_spans, sessionize

#: What a micro-batch contributes: rows of one user and text within one span, from ``created_at`` to ``until``.
PARTS = "user_id string, text string, created_at timestamp, until timestamp, rows long, area_rows long"


def session_parts(batch: DataFrame, gap_minutes: int) -> DataFrame:
    """The contribution of search rows (user_id, created_at, is_image_area, text) of known users."""
    return batch.groupBy("user_id", span_number("created_at", gap_minutes).alias("span"), "text").agg(
        F.min("created_at").alias("created_at"), F.max("created_at").alias("until"), F.count(F.lit(1)).alias("rows"), F.count_if("is_image_area").alias("area_rows")
    ).drop("span")


def current_sessions(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """The sessions of all parts. One is closed once a search came in that is later than its end by more than the gap."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    sessions = sessionize(parts, gap_minutes, session_spans(parts, gap_minutes, "until")).groupBy("user_id", "session_start").agg(
        F.max("until").alias("session_end"), F.sum("rows").alias("rows"), F.sum("area_rows").alias("area_rows"), F.count_distinct("text").alias("texts")
    )
    newest = parts.agg(F.max("until")).scalar()
    return sessions.withColumn("closed", F.col("session_end") + gap < newest)
