"""Search rows: both logs as one relation, exclusion, the search window and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.runs import AS_OF, Runs
from trendlens.functions.text import is_blank, search_key, trim_unicode
from trendlens.sources.tables import Sources

UNIFIED_COLUMNS = ("created_at", "user_id", "item_id", "text", "search_image_url", "is_image_area")
CLEAN_COLUMNS = ("id", "user_id", "item_id", "created_at", "text", "is_image_area")


def tag_search_source(df: DataFrame, url_col: str, is_image_area: bool) -> DataFrame:
    """Common image column and a constant flag that is true only for area searches."""
    return df.select(
        "created_at",
        "user_id",
        "item_id",
        "text",
        F.col(url_col).alias("search_image_url"),
        F.lit(is_image_area).alias("is_image_area"),
    )


def unified_searches(sources: Sources) -> DataFrame:
    """UNION ALL of the pin and area search logs; nothing is dropped or merged."""
    return union_searches(
        tag_search_source(sources.search_history, "pin_image_url", False),
        tag_search_source(sources.search_area_history, "original_image_url", True),
    )


def exclude_users(df: DataFrame, excluded: DataFrame, col: str = "user_id") -> DataFrame:
    """Rows whose user is NOT IN the exclusion list, with SQL's null-aware semantics.

    A NULL in the list leaves no rows; a NULL user passes only when the list is empty.
    The list is joined with an ordinary equi anti join (broadcast or sort-merge,
    chosen by adaptive execution from its measured size), and the two NULL rules
    read one scalar subquery over the list.
    """
    listed = excluded.select(F.col("user_id").alias("__listed_id"))
    # One scalar subquery gives both counts; Spark runs it once per query however often it is used.
    stats = listed.select(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__listed_id").isNull()).alias("nulls"),
        )
    ).scalar()
    kept = df.join(listed.where(F.col("__listed_id").isNotNull()), F.col(col) == F.col("__listed_id"), "left_anti")
    return kept.where((stats["rows"] == F.lit(0)) | ((stats["nulls"] == F.lit(0)) & F.col(col).isNotNull()))


def drop_anonymous(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull())


def eligible_searches(sources: Sources, runs: Runs, lookback_hours: int) -> DataFrame:
    """Search rows of known, non-excluded users inside each run's search window, tagged with as_of.

    The window filter comes first so that it reaches the Parquet scans of both logs.
    """
    windowed = runs.tag(unified_searches(sources), lookback_hours)
    return exclude_users(drop_anonymous(windowed), sources.excluded_user_ids)


def drop_blank_queries(df: DataFrame) -> DataFrame:
    return df.where(~is_blank("text"))


def clean_searches(eligible: DataFrame) -> DataFrame:
    """Non-blank rows with trimmed, lower-cased text and the search key ``id``."""
    trimmed = drop_blank_queries(eligible).withColumn("text", F.lower(trim_unicode("text")))
    return trimmed.select(
        search_key("user_id", "search_image_url", "text").alias("id"),
        "user_id",
        "item_id",
        "created_at",
        "text",
        "is_image_area",
        *([AS_OF] if AS_OF in eligible.columns else []),
    )


def clean_search_rows(sources: Sources, runs: Runs, lookback_hours: int) -> DataFrame:
    return clean_searches(eligible_searches(sources, runs, lookback_hours))


def union_searches(history: DataFrame, area_history: DataFrame) -> DataFrame:
    """UNION ALL of the two tagged search logs (see ``tag_search_source``); duplicates stay."""
    return history.unionByName(area_history)
