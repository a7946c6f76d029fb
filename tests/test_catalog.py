"""Sources and trend tables named in Spark's catalog."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from helpers import SAMPLE_AS_OF
from trendlens.__main__ import main
from trendlens.config import TrendConfig
from trendlens.operators.quality import CheckFailed
from trendlens.plans import jobs
from trendlens.sources.store import TARGET_CONF, CatalogStore
from trendlens.sources.tables import EVENT_LOGS, EXCLUDED_USER_IDS, CatalogTables, read_stream, table_path


@pytest.fixture
def schema(spark, tmp_path, sf0001):
    """A catalog schema with the sources, one of them under another name."""
    name = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/schema'")
    spark.read.parquet(table_path(sf0001, "saved")).repartition(2).write.parquet(str(tmp_path / "favourites"))
    places = {source: (source, table_path(sf0001, source)) for source in (*EVENT_LOGS, EXCLUDED_USER_IDS)} | {"saved": ("favourites", tmp_path / "favourites")}
    for table, place in places.values():
        spark.sql(f"CREATE TABLE {name}.{table} USING parquet LOCATION '{place}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_sources_by_catalog_name(spark, schema, sf0001):
    tables = CatalogTables(schema, (("saved", "favourites"),))
    assert rows(jobs.engagement_scores(spark, tables, SAMPLE_AS_OF)) == rows(jobs.engagement_scores(spark, sf0001, SAMPLE_AS_OF))
    assert rows(jobs.source_profile(spark, tables)) == rows(jobs.source_profile(spark, sf0001))
    read_stream(spark, tables, "saved").writeStream.format("memory").queryName(schema).trigger(availableNow=True).start().awaitTermination()
    assert spark.table(schema).count() == spark.table(f"{schema}.favourites").count()
    assert CatalogTables("a", (("saved", "b.c"),)).table("saved") == "b.c"


def test_target_is_replaced_at_once_and_read_by_name(spark, schema, tmp_path, sf0001):
    store, cfg = CatalogStore(spark, schema, str(tmp_path / "tables")), TrendConfig(top_k=100)
    first = rows(jobs.build_trends(spark, sf0001, SAMPLE_AS_OF, cfg, store))
    name = f"{schema}.trends_2grams_24h_top100"
    assert rows(spark.table(name)) == first and len(first) > 20
    second = rows(jobs.build_trends(spark, sf0001, "2026-11-10T00:00:00Z", cfg, store))
    assert rows(spark.table(name)) == second != first
    # Another type of score needs another schema.
    jobs.build_trends(spark, sf0001, SAMPLE_AS_OF, cfg.with_(click_out_multiplier=0.5), store)
    assert dict(spark.table(name).dtypes)["engagement_score"] == "double"
    assert len(store.versions(cfg.table_name)) == 3


def test_a_table_made_by_others_is_left_alone(spark, schema, tmp_path):
    spark.sql(f"CREATE TABLE {schema}.mine (x int) USING parquet")
    with pytest.raises(ValueError):
        CatalogStore(spark, schema, str(tmp_path / "tables")).replace(spark.range(3), "mine")
    assert spark.table(f"{schema}.mine").columns == ["x"]


def test_resend_shows_the_stored_rows(spark, schema, tmp_path, sf0001):
    store, cfg, sent = CatalogStore(spark, schema, str(tmp_path / "tables")), TrendConfig(top_k=100, title="Trends"), []
    with pytest.raises(AnalysisException):
        jobs.resend_trends_digest(spark, cfg, sent.append, store)
    stored = jobs.build_trends(spark, sf0001, SAMPLE_AS_OF, cfg, store)
    message = jobs.publish_trends_digest(spark, sf0001, SAMPLE_AS_OF, cfg, lambda _: None).first()[0]
    # Other weights change neither the table's name nor what it holds.
    assert jobs.resend_trends_digest(spark, cfg.with_(saved_item_multiplier=9), sent.append, store).first()[0] == message
    assert sent == [message]
    lowest = stored.orderBy("engagement_score", F.desc("ngram")).first().ngram
    hole = F.when(F.col("ngram") != lowest, F.col("num_save_events")).alias("num_save_events")
    store.replace(stored.withColumn("num_save_events", hole), cfg.table_name)
    assert jobs.resend_trends_digest(spark, cfg, sent.append, store).first()[0] == message  # that row isn't shown
    store.replace(stored.withColumn("num_save_events", F.lit(None).cast("long")), cfg.table_name)
    with pytest.raises(CheckFailed):
        jobs.resend_trends_digest(spark, cfg, sent.append, store)
    store.replace(stored.limit(0), cfg.table_name)
    assert jobs.resend_trends_digest(spark, cfg, sent.append, store).first()[0] == "💅🏻 *Top 10 Trends over the last 24 hours*\n\n"
    assert len(sent) == 3


def test_run_parameters_from_the_command_line(spark, schema, capsys):
    try:
        options = ["--catalog", schema, "--table", "saved=favourites", "--target", schema, "--as-of", SAMPLE_AS_OF]
        main(["publish_trends_digest", *options, "--ngrams", "1", "--lookback-hours", "72", "--top-k", "7", "--display", "3"])
        assert "*Top 3 trending searches over the last 3 days*" in capsys.readouterr().out
        assert spark.table(f"{schema}.trends_1grams_72h_top7").count() == 7
        main(["resend_trends_digest", "--target", schema, "--ngrams", "1", "--lookback-hours", "72", "--top-k", "7", "--display", "2"])
        assert "*Top 2 trending searches over the last 3 days*" in capsys.readouterr().out
        for wrong in (["trending_ngrams"], ["trending_unigrams", "x", "--top-k", "3"], ["daily_search_funnel", "x", "--as-of", SAMPLE_AS_OF]):
            with pytest.raises(SystemExit):
                main(wrong)
    finally:
        spark.conf.unset(TARGET_CONF)
