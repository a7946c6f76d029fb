"""The trend model on a hand-built input whose results were worked out by hand."""

from datetime import datetime

import pytest

from trendlens.config import TrendConfig, lookback_label
from trendlens.operators import quality, report
from trendlens.plans.trends import trending_ngrams
from trendlens.sources.tables import SCHEMAS

from fixtures import AS_OF, EXPECTED_TRENDS, SEARCH_AREA_HISTORY, golden_sources, ts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_trends(spark):
    assert rows(trending_ngrams(golden_sources(spark), AS_OF)) == EXPECTED_TRENDS


def test_limit_changes_normalization(spark):
    top3 = rows(trending_ngrams(golden_sources(spark), AS_OF, TrendConfig(top_k=3)))
    assert [(r[0], r[5], r[6]) for r in top3] == [
        ("leather jacket", 26, 1.0),
        ("silk dress", 6, 0.0476),
        ("black leather", 5, 0.0),
    ]
    top1 = rows(trending_ngrams(golden_sources(spark), AS_OF, TrendConfig(top_k=1)))
    assert [(r[0], r[6]) for r in top1] == [("leather jacket", 0.0)]


def test_trigrams(spark):
    got = {r[0]: r[5] for r in rows(trending_ngrams(golden_sources(spark), AS_OF, TrendConfig(ngrams_n=3)))}
    assert got == {"black leather jacket": 5, "blue jeans blue": 1, "jeans blue jeans": 1, "red silk dress": 1}


def test_shorter_conversion_window_uncovers_later_click(spark):
    got = rows(trending_ngrams(golden_sources(spark), AS_OF, TrendConfig(attribution_lookback_hours=24)))
    assert got[0][:6] == ("leather jacket", 3, 4, 2, 3, 42)


def test_empty_exclusion_list_keeps_bot_but_not_anonymous(spark):
    got = rows(trending_ngrams(golden_sources(spark, excluded_user_ids=[]), AS_OF))
    assert got[0][:6] == ("leather jacket", 4, 4, 2, 3, 42)


def test_null_in_exclusion_list_leaves_nothing(spark):
    assert rows(trending_ngrams(golden_sources(spark, excluded_user_ids=[("bot",), (None,)]), AS_OF)) == []


def test_key_in_both_logs_takes_the_image_flag(spark):
    extra = SEARCH_AREA_HISTORY + [(ts("2024-01-10 08:00:00"), "u1", "i9", "black leather jacket", "p1")]
    got = {r[0]: r[5] for r in rows(trending_ngrams(golden_sources(spark, search_area_history=extra), AS_OF))}
    assert got["black leather"] == 10
    assert got["leather jacket"] == 36


def test_digest_line_and_header(spark):
    ranked = spark.createDataFrame(
        [(2, "silk dress", 2, 3, 0, 2, 6.0, 0.2308), (1, "big count", 1234, 1234567, 0, 12, 1.0, 1.0)],
        "rank int, ngram string, num_search_query_events bigint, num_click_out_events bigint, "
        "num_save_events bigint, num_converting_users bigint, engagement_score double, normalized_score double",
    )
    lines = {r["rank"]: r["line"] for r in report.digest_lines(ranked).collect()}
    assert lines[2] == "2. *silk dress*\n    • Engagement: *23.08%*\n    • 🔎 2 | 🔗 3 | 🩶 0 | 👥 2\n\n"
    assert "🔎 1,234 | 🔗 1,234,567" in lines[1]
    message = report.trends_digest(report.digest_lines(ranked), 10, "finds", 25).first()["message"]
    assert message.startswith("💅🏻 *Top 10 finds over the last 1 days*\n\n1. *big count*")
    empty = report.trends_digest(report.digest_lines(ranked.limit(0)), 10, "finds", 24).first()["message"]
    assert empty == "💅🏻 *Top 10 finds over the last 24 hours*\n\n"


@pytest.mark.parametrize("hours,label", [(1, "1 hours"), (24, "24 hours"), (25, "1 days"), (48, "2 days"), (168, "7 days")])
def test_lookback_label(hours, label):
    assert lookback_label(hours) == label


def test_assertions_pass_and_fail(spark):
    good = trending_ngrams(golden_sources(spark), AS_OF)
    assert quality.trend_violations(good).count() == 0
    schema = "ngram string, engagement_score bigint, normalized_score double"
    bad = spark.createDataFrame(
        [("a", 1, 0.0), ("a", 2, 1.0), (None, 3, 0.5), ("b", None, 0.5), ("c", 4, None), ("d", 5, -0.1), ("e", 6, 1.1)],
        schema,
    )
    got = sorted((r["check"], r["value"], r["count"]) for r in quality.trend_violations(bad).collect())
    assert got == sorted(
        [
            ("unique_ngram", "a", 2),
            ("not_null_ngram", None, 1),
            ("not_null_engagement_score", None, 1),
            ("not_null_normalized_score", None, 1),
            ("range_normalized_score", "-0.1", 1),
            ("range_normalized_score", "1.1", 1),
        ]
    )
    with pytest.raises(quality.CheckFailed):
        quality.assert_trends(bad)


@pytest.mark.parametrize(
    "at,status", [(AS_OF, "pass"), (datetime(2024, 1, 11, 0, 0), "warn"), (datetime(2024, 1, 11, 12, 0), "error")]
)
def test_freshness(spark, at, status):
    got = quality.source_freshness(golden_sources(spark), at).collect()
    assert {r["status"] for r in got} == {status}


def test_freshness_of_an_empty_log_is_an_error(spark):
    src = golden_sources(spark, saved=[])
    got = {r["source"]: (r["status"], r["age_seconds"]) for r in quality.source_freshness(src, AS_OF).collect()}
    assert got["saved"] == ("error", None)


def test_conform_rejects_incomplete_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, 1, 1, 5, 1.0), ("b", 1, None, 1, 1, 5, 0.5)],
        "ngram string, num_search_query_events bigint, num_click_out_events bigint, num_save_events bigint, "
        "num_converting_users bigint, engagement_score bigint, normalized_score double",
    )
    good, bad = report.conform_trends(df)
    assert [r["ngram"] for r in good.collect()] == ["a"]
    assert dict(good.dtypes)["engagement_score"] == "double"
    assert [r["ngram"] for r in bad.collect()] == ["b"]
    with pytest.raises(quality.CheckFailed):
        report.read_top_trends(df, 10)


def test_input_order_and_partitioning_do_not_matter(spark):
    src = golden_sources(spark)
    shuffled = src.replace(
        search_history=src.search_history.repartition(7).orderBy("text"),
        click_out=src.click_out.repartition(3),
    )
    assert rows(trending_ngrams(shuffled, AS_OF)) == EXPECTED_TRENDS


def test_schema_declared():
    assert [f.name for f in SCHEMAS["search_history"].fields] == ["created_at", "user_id", "item_id", "text", "pin_image_url"]


def test_separate_click_and_save_attribution_equal_the_combined_one(spark):
    from pyspark.sql import functions as F

    from trendlens.functions.runs import Runs
    from trendlens.operators.attribution import attribute_clicks, attribute_saves, first_conversion
    from trendlens.operators.searches import clean_search_rows
    from trendlens.plans.trends import credited_search_rows

    src = golden_sources(spark)
    runs = Runs.single(AS_OF)
    searches = clean_search_rows(src, runs, 24)
    clicks = first_conversion(src.click_out, src.excluded_user_ids, runs, 48)
    saves = first_conversion(src.saved, src.excluded_user_ids, runs, 48)
    separate = attribute_saves(attribute_clicks(searches, clicks), saves)
    combined = credited_search_rows(src, runs, TrendConfig()).drop("first_click_at")
    cols = ["id", "item_id", "created_at", "clicked", "saved"]
    assert sorted(tuple(r) for r in separate.select(*cols).collect()) == sorted(
        tuple(r) for r in combined.select(*cols).collect()
    )
    assert separate.where(F.col("clicked")).count() == 8
