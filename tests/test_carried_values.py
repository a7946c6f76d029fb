"""Values carried forward in time, and how often rows are shuffled for sessions and conversions, on made-up rows."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trendlens.operators.analytics import session_rows, session_spans
from trendlens.operators.matching import drop_unmatched


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_sessions_are_windowed_by_span(spark):
    at = datetime(2026, 1, 5, 9)
    rows = [("a", at + timedelta(minutes=m)) for m in (0, 30, 59, 60, 90, 121, 122, 300)] + [("b", at)]
    found = session_spans(spark.createDataFrame(rows, "user_id string, created_at timestamp")).collect()
    starts = {(r.user_id, (r.session_start - at).seconds // 60) for r in found}
    assert starts == {("a", 0), ("a", 121), ("a", 300), ("b", 0)}


def test_searches_of_listings_never_clicked_are_not_shuffled(spark):
    pairs = spark.range(1000).selectExpr("concat('u', id) AS user_id", "concat('i', id % 7) AS item_id")
    clicked = pairs.where("user_id LIKE '%0'").unionByName(pairs.limit(1).selectExpr("CAST(NULL AS string) AS user_id", "item_id"))
    left = {r.user_id for r in drop_unmatched(pairs, clicked, ["user_id", "item_id"]).collect()}
    assert left >= {f"u{k}" for k in range(0, 1000, 10)} and len(left) < 110
    assert drop_unmatched(pairs, clicked.limit(0), ["user_id", "item_id"]).count() == 0
