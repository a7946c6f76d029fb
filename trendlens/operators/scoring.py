"""Per-n-gram totals, converting users, the engagement score, top-k and normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.config import TrendConfig

TREND_COLUMNS = (
    "ngram",
    "num_search_query_events",
    "num_click_out_events",
    "num_save_events",
    "num_converting_users",
    "engagement_score",
    "normalized_score",
)


def converted(clicks: str = "num_click_out_events", saves: str = "num_save_events") -> Column:
    return (F.col(clicks) > 0) | (F.col(saves) > 0)


def weighted_conversions(cfg: TrendConfig) -> Column:
    """(clicks * w_click + saves * w_save) * (w_image for area searches, else 1)."""
    base = F.col("num_click_out_events") * F.lit(cfg.click_out_multiplier) + F.col("num_save_events") * F.lit(
        cfg.saved_item_multiplier
    )
    return base * F.when(F.col("is_image_area"), F.lit(cfg.image_area_multiplier)).otherwise(F.lit(1))


def ngram_stats(occurrences: DataFrame, cfg: TrendConfig, keys: Sequence[str] = ("ngram",)) -> DataFrame:
    """Totals, distinct converting users and the engagement score per group of ``keys`` in one aggregate.

    The single distinct count is planned by Spark as a two-level aggregate (first
    by key and user, then by key), which spreads a popular n-gram over many tasks.
    """
    agg = occurrences.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_search_query_events"),
        F.sum("num_click_out_events").alias("num_click_out_events"),
        F.sum("num_save_events").alias("num_save_events"),
        F.count_distinct(F.when(converted(), F.col("user_id"))).alias("num_converting_users"),
        F.sum(weighted_conversions(cfg)).alias("__weighted"),
    )
    return agg.withColumn("engagement_score", F.col("__weighted") * F.col("num_converting_users")).drop("__weighted")


def ngram_totals(occurrences: DataFrame, keys: Sequence[str] = ("ngram",)) -> DataFrame:
    return occurrences.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_search_query_events"),
        F.sum("num_click_out_events").alias("num_click_out_events"),
        F.sum("num_save_events").alias("num_save_events"),
    )


def converting_users(occurrences: DataFrame, keys: Sequence[str] = ("ngram",)) -> DataFrame:
    return occurrences.groupBy(*keys).agg(
        F.count_distinct(F.when(converted(), F.col("user_id"))).alias("num_converting_users")
    )


def engagement_scores(occurrences: DataFrame, cfg: TrendConfig, keys: Sequence[str] = ("ngram",)) -> DataFrame:
    return ngram_stats(occurrences, cfg, keys).select(*keys, "engagement_score")


def top_k(df: DataFrame, k: int, partition: Sequence[str] = (), score: str = "engagement_score", tie: str = "ngram") -> DataFrame:
    """The k rows with the highest score per partition, ties by ``tie`` ascending.

    With no partition this is a sort-and-limit (TakeOrderedAndProject: each task keeps
    its own k before one merge). With partitions, row_number() <= k lets Spark apply
    a per-task group limit before the shuffle.
    """
    order = [F.col(score).desc(), F.col(tie).asc()]
    if not partition:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")


def normalize_scores(df: DataFrame, integer_scores: bool, partition: Sequence[str] = (), score: str = "engagement_score") -> DataFrame:
    """(score - min) / (max - min) over the rows given (after the limit), to 4 decimals; 0 when all are equal.

    Halves round up. For integer scores the rounding is exact, in decimals that hold any
    spread of 64-bit scores: floor((a * 20000 + b) / (2 * b)) / 10000 with a = score - min and b = max - min.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    value = F.col(score).cast("decimal(20,0)") if integer_scores else F.col(score)
    out = df.withColumn("__a", value - F.min(value).over(w)).withColumn("__b", F.max(value).over(w) - F.min(value).over(w))
    if integer_scores:
        ratio = F.when(
            F.col("__b") > 0, F.expr("(__a * 20000 + __b) div (__b * 2)").cast("double") / F.lit(10000.0)
        )
    else:
        ratio = F.round(F.try_divide(F.col("__a").cast("double"), F.col("__b").cast("double")), 4)
    return out.withColumn("normalized_score", F.coalesce(ratio, F.lit(0.0)).cast("double")).drop("__a", "__b")


def rank_trends(df: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """1-based position in score order (ties by ngram), never shared."""
    order = [F.col("engagement_score").desc(), F.col("ngram").asc()]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
