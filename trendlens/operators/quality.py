"""Data checks: output assertions on trend tables, source freshness and source profiling."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendlens.functions.runs import to_utc
from trendlens.functions.time import utc_text
from trendlens.sources.tables import EVENT_LOGS, Sources

VIOLATION_COLUMNS = ("check", "value", "count")


class CheckFailed(AssertionError):
    """Raised when a stored table breaks one of its assertions."""


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def count_nulls(df: DataFrame, col: str) -> DataFrame:
    """One row: violations (NULLs in ``col``) and rows."""
    return df.agg(
        F.count_if(F.col(col).isNull()).alias("violations"),
        F.count(F.lit(1)).alias("rows"),
    )


def check_range(df: DataFrame, col: str, lo, hi, inclusive: bool = True) -> DataFrame:
    """Rows with ``col`` outside [lo, hi] (or (lo, hi) when not inclusive); NULL is not a violation."""
    c = F.col(col)
    inside = c.between(lo, hi) if inclusive else (c > lo) & (c < hi)
    return df.where(c.isNotNull() & ~inside)


def trend_violations(df: DataFrame, partition: tuple[str, ...] = ()) -> DataFrame:
    """Every violation of the five trend-table assertions, as (check, value, count) rows.

    With ``partition`` (for example the run instant of a backfill) uniqueness is
    checked within each partition.
    """
    if partition:
        unique = (
            df.where(F.col("ngram").isNotNull())
            .groupBy(*partition, F.col("ngram").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1)
            .select(F.lit("unique_ngram").alias("check"), F.col("value").cast(StringType()), F.col("count"))
        )
    else:
        unique = check_unique(df, "ngram").select(
            F.lit("unique_ngram").alias("check"), F.col("value").cast(StringType()), F.col("count")
        )
    parts = [unique]
    for col in ("ngram", "engagement_score", "normalized_score"):
        parts.append(
            check_not_null(df, col).select(
                F.lit(f"not_null_{col}").alias("check"), F.lit(None).cast(StringType()).alias("value"), F.lit(1).cast("bigint").alias("count")
            )
        )
    parts.append(
        check_range(df, "normalized_score", 0, 1).select(
            F.lit("range_normalized_score").alias("check"),
            F.col("normalized_score").cast(StringType()).alias("value"),
            F.lit(1).cast("bigint").alias("count"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def assert_trends(df: DataFrame, table: str = "trends", show: int = 20, partition: tuple[str, ...] = ()) -> None:
    """Fail when the table breaks an assertion; only a bounded sample of violations reaches the driver."""
    violations = trend_violations(df, partition)
    sample = violations.limit(show).collect()
    if sample:
        total = violations.count()
        listed = "; ".join(f"{r['check']}={r['value']!r} x{r['count']}" for r in sample)
        raise CheckFailed(f"{table}: {total} assertion violations: {listed}")


def source_freshness(
    sources: Sources,
    as_of: datetime | str,
    warn_after_hours: float = 12,
    error_after_hours: float = 24,
) -> DataFrame:
    """Age of the newest ``created_at`` of each event log at ``as_of``, with pass / warn / error.

    Thresholds are strict (an age equal to the limit still passes it); an empty
    table is an error. Each log is a single global max, a partial aggregate.
    """
    at = F.lit(to_utc(as_of)).cast("timestamp")
    parts = []
    for name in EVENT_LOGS:
        newest = sources.log(name).agg(F.max("created_at").alias("max_loaded_at"))
        parts.append(newest.select(F.lit(name).alias("source"), "max_loaded_at"))
    latest = reduce(DataFrame.unionByName, parts)
    age = F.floor((F.unix_micros(at) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000)).cast("bigint")
    out = latest.withColumn("age_seconds", age)
    status = (
        F.when(F.col("age_seconds").isNull(), "error")
        .when(F.col("age_seconds") > int(error_after_hours * 3600), "error")
        .when(F.col("age_seconds") > int(warn_after_hours * 3600), "warn")
        .otherwise("pass")
    )
    return out.withColumn("status", status).select("source", "max_loaded_at", "age_seconds", "status")


def event_time_range(sources: Sources, lo: datetime | str, hi: datetime | str) -> DataFrame:
    """Per log: rows with created_at below ``lo`` and above ``hi`` (both bounds inclusive)."""
    lo_c = F.lit(to_utc(lo)).cast("timestamp")
    hi_c = F.lit(to_utc(hi)).cast("timestamp")
    parts = [
        sources.log(name).agg(
            F.count_if(F.col("created_at") < lo_c).alias("below"),
            F.count_if(F.col("created_at") > hi_c).alias("above"),
        ).select(F.lit(name).alias("source"), "below", "above")
        for name in EVENT_LOGS
    ]
    return reduce(DataFrame.unionByName, parts)


def _as_text(col: F.Column, typ: str) -> F.Column:
    if typ == "timestamp":
        return utc_text(col)
    return col.cast(StringType())


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Row, NULL and exact distinct counts with min and max per column.

    Each column is its own job part over a scan of that column alone. Its values are counted first (hash aggregation,
    map-side), and only the distinct ones meet the string minimum and maximum, so no column is sorted.
    """
    parts = []
    for f in df.schema.fields:
        value = F.col("value")
        values = df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count(value).alias("distinct_count"),
                _as_text(F.min(value), f.dataType.simpleString()).alias("min_value"),
                _as_text(F.max(value), f.dataType.simpleString()).alias("max_value"),
            ).select(
                F.lit(table).alias("table"),
                F.lit(f.name).alias("column"),
                "row_count",
                "null_count",
                "distinct_count",
                "min_value",
                "max_value",
            )
        )
    return reduce(DataFrame.unionByName, parts)
