"""A Spark session set up the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "trendlens", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution (partition coalescing and skew-join splitting) and UTC display.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces from; size
    it to the cluster (for example two to three times the total executor cores for
    a daily window, more for multi-week backfills).
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
