"""Results do not depend on the session time zone: days and hours are UTC."""

import pytest

from trendlens.plans import jobs


@pytest.mark.parametrize("name", ["daily_search_funnel", "ngram_daily_stats", "user_search_sessions", "orphan_conversions"])
def test_same_result_in_another_session_time_zone(spark, sf001, name):
    job = getattr(jobs, name)
    utc = sorted(tuple(r) for r in job(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(tuple(r) for r in job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
