"""Crediting searches with the first click-out and first save that followed them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.runs import AS_OF, Runs, run_keys
from trendlens.operators.searches import exclude_users
from trendlens.sources.tables import Sources


def first_conversion(events: DataFrame, excluded: DataFrame, runs: Runs, hours: int) -> DataFrame:
    """Earliest in-window event per (as_of, user_id, item_id); a NULL item is its own group.

    Rows before the window neither count nor hide later ones. The min is a
    partial (map-side) aggregate, so repeats collapse before the shuffle.
    """
    windowed = exclude_users(runs.tag(events, hours), excluded)
    return windowed.groupBy(*run_keys(windowed), "user_id", "item_id").agg(F.min("created_at").alias("created_at"))


def first_conversions(sources: Sources, runs: Runs, hours: int) -> DataFrame:
    """First click and first save per (as_of, user, item) in one aggregate over both logs.

    Only rows that can ever be credited (known user and item) are kept. Unioning the
    two logs before grouping shuffles them once, into one table keyed like the
    searches it is joined with.
    """
    clicks = sources.click_out.select("created_at", "user_id", "item_id", F.lit(True).alias("__is_click"))
    saves = sources.saved.select("created_at", "user_id", "item_id", F.lit(False).alias("__is_click"))
    events = exclude_users(runs.tag(clicks.unionByName(saves), hours), sources.excluded_user_ids)
    events = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return events.groupBy(*run_keys(events), "user_id", "item_id").agg(
        F.min(F.when(F.col("__is_click"), F.col("created_at"))).alias("first_click_at"),
        F.min(F.when(~F.col("__is_click"), F.col("created_at"))).alias("first_save_at"),
    )


def attribute_conversions(searches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Flag each search row credited with a click and with a save.

    A row is credited when the first conversion for its (user, item) came at or after
    it. Because the conversion side holds one row per key, this left equi-join cannot
    fan out, and the time test applied after it equals the theta join. A NULL item
    never matches.
    """
    conv = conversions.withColumnRenamed("user_id", "__c_user").withColumnRenamed("item_id", "__c_item")
    cond = (F.col("user_id") == F.col("__c_user")) & (F.col("item_id") == F.col("__c_item"))
    if run_keys(searches):
        conv = conv.withColumnRenamed(AS_OF, "__c_as_of")
        cond = (F.col(AS_OF) == F.col("__c_as_of")) & cond
    joined = searches.join(conv, cond, "left")
    return joined.select(
        *searches.columns,
        F.coalesce(F.col("first_click_at") >= F.col("created_at"), F.lit(False)).alias("clicked"),
        F.coalesce(F.col("first_save_at") >= F.col("created_at"), F.lit(False)).alias("saved"),
        F.col("first_click_at"),
        F.col("first_save_at"),
    )


def _attribute_first(searches: DataFrame, firsts: DataFrame, flag: str) -> DataFrame:
    f = firsts.select(
        *[F.col(k).alias(f"__f_{k}") for k in run_keys(firsts)],
        F.col("user_id").alias("__f_user"),
        F.col("item_id").alias("__f_item"),
        F.col("created_at").alias("__f_at"),
    )
    cond = (F.col("user_id") == F.col("__f_user")) & (F.col("item_id") == F.col("__f_item"))
    for k in run_keys(firsts):
        cond = cond & (F.col(k) == F.col(f"__f_{k}"))
    # The time test stays in the join condition: as a filter it would drop unconverted searches.
    joined = searches.join(f, cond & (F.col("__f_at") >= F.col("created_at")), "left")
    return joined.select(*searches.columns, F.col("__f_user").isNotNull().alias(flag))


def attribute_clicks(searches: DataFrame, first_clicks: DataFrame) -> DataFrame:
    """Add ``clicked``: the (user, item) has a first click at or after the search row."""
    return _attribute_first(searches, first_clicks, "clicked")


def attribute_saves(searches: DataFrame, first_saves: DataFrame) -> DataFrame:
    """Add ``saved``: the (user, item) has a first save at or after the search row; a save needs no click."""
    return _attribute_first(searches, first_saves, "saved")


def rollup_searches(attributed_rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per search key (and run, and value of the columns ``within``) with the number of its rows credited with a click and with a save.

    user_id and text are the smallest among the key's rows (they differ only when a
    field contains the separator); the key is an area search if any row is.

    The rows are first reduced by (key, user, text) with hash aggregation (partial,
    map-side, so a heavily repeated search collapses before the shuffle); only the
    reduced rows meet the string minimum, which Spark computes by sorting.
    """
    keys = [*run_keys(attributed_rows), *within, "id"]
    per_variant = attributed_rows.groupBy(*keys, "user_id", "text").agg(
        F.max("is_image_area").alias("is_image_area"),
        F.count_if(F.col("clicked")).alias("num_click_out_events"),
        F.count_if(F.col("saved")).alias("num_save_events"),
    )
    return per_variant.groupBy(*keys).agg(
        F.min("user_id").alias("user_id"),
        F.min("text").alias("text"),
        F.max("is_image_area").alias("is_image_area"),
        F.sum("num_click_out_events").alias("num_click_out_events"),
        F.sum("num_save_events").alias("num_save_events"),
    )
