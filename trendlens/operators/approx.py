"""Approximate aggregates for very large windows: mergeable sketches instead of exact distincts.

- distinct users: HyperLogLog sketches (``hll_sketch_agg``), merged map-side, so no
  shuffle by (key, user) is needed;
- heavy hitters: a frequent-items sketch per task, merged (``approx_top_k``);
- quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.scoring import converted

# HLL sketch size: 2^14 registers, about 0.8% relative standard error; small
# cardinalities are held exactly.
HLL_LG_K = 14


def approx_distinct(col: F.Column | str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_converting_users(occurrences: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct converting users per n-gram; n-grams with no converting user get exactly 0."""
    return occurrences.groupBy("ngram").agg(
        F.coalesce(approx_distinct(F.when(converted(), F.col("user_id")), lg_k), F.lit(0)).cast("bigint").alias(
            "approx_converting_users"
        )
    )


def approx_daily_searchers(day_user_rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct users per day."""
    return day_user_rows.groupBy("day").agg(approx_distinct("user_id", lg_k).cast("bigint").alias("searchers"))


def approx_delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """rows (exact) and p50 / p90 / p99 from a quantile summary whose rank error is at most rows / accuracy."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("is_image_area").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")).select(
        "is_image_area",
        "rows",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(keys: DataFrame, key: str, k: int = 50, tracked: int = 20_000) -> DataFrame:
    """Up to k keys with the largest estimated counts, each off by at most 3.5 * rows / tracked.

    One pass over the rows: every task keeps a frequent-items sketch of bounded size, and the sketches are merged.
    """
    top = keys.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k({key}, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias(key, "estimate"))
