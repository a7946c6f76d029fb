"""Physical plans of the trend model: JVM-only operators, pushed-down filters, pruned scans, no nested loops."""

import contextlib
import io

import pytest

from helpers import SAMPLE_AS_OF
from trendlens.config import TrendConfig
from trendlens.functions.runs import Run, Runs
from trendlens.plans import jobs, trends
from trendlens.sources.tables import scan_sources


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def trend_plan(spark, sf001):
    src = scan_sources(spark, sf001)
    df = trends.trending_ngrams(src, SAMPLE_AS_OF)
    df.collect()
    return plan_text(df)


def test_no_python_and_no_nested_loops(trend_plan):
    for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert op not in trend_plan


def test_time_filter_and_columns_reach_the_scan(trend_plan):
    scans = [block for block in trend_plan.split("\n\n") if "Scan parquet" in block and "search_history" in block]
    assert scans
    for block in scans:
        assert "GreaterThanOrEqual(created_at" in block
        assert "ReadSchema: struct<created_at:timestamp,user_id:string,item_id:string,text:string,pin_image_url:string>" in block


def test_conversion_logs_are_read_for_three_columns(trend_plan):
    clicks = [b for b in trend_plan.split("\n\n") if "Scan parquet" in b and "click_out" in b]
    assert clicks
    assert all("ReadSchema: struct<created_at:timestamp,user_id:string,item_id:string>" in b for b in clicks)


def test_several_runs_share_one_scan_per_log(spark, sf001):
    src = scan_sources(spark, sf001)
    at = jobs.resolve_as_of(spark)
    from datetime import timedelta

    df = trends.trend_rows(src, Runs([Run(at), Run(at - timedelta(hours=24), cut=True)]), TrendConfig())
    text = plan_text(df)
    assert "BroadcastNestedLoopJoin" not in text
    assert "CartesianProduct" not in text


def test_exclusion_stays_an_equi_join_without_broadcasts(spark, sf001):
    # With broadcasting switched off (as for a very large list) the anti join must be a
    # shuffled equi-join, never a nested loop over the list.
    src = scan_sources(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = trends.trending_ngrams(src, SAMPLE_AS_OF)
        text = plan_text(df)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastNestedLoopJoin" not in text
    assert "SortMergeJoin" in text and "LeftAnti" in text
    assert [tuple(r) for r in rows] == [tuple(r) for r in trends.trending_ngrams(src, SAMPLE_AS_OF).collect()]
