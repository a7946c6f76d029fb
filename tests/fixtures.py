"""A hand-built set of source rows whose trend table is worked out by hand.

All ids, texts and image names are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from trendlens.sources.tables import SCHEMAS, Sources

AS_OF = datetime(2024, 1, 10, 12, 0, 0)


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


SEARCH_HISTORY = [
    (ts("2024-01-10 08:00:00"), "u1", "i1", "\t Black Leather Jacket ", "p1"),
    (ts("2024-01-10 08:00:00"), "u1", "i2", "black leather jacket", "p1"),
    (ts("2024-01-10 09:00:00"), "u2", "i1", "leather jacket for women", None),
    (ts("2024-01-09 12:00:00"), "u3", "i3", "red silk dress", "p3"),
    (ts("2024-01-09 11:59:59"), "u3", "i4", "wool coat", "p3"),
    (ts("2024-01-10 09:00:00"), "bot", "i1", "leather jacket", "p1"),
    (ts("2024-01-10 09:00:00"), None, "i1", "leather jacket", "p1"),
    (ts("2024-01-10 09:00:00"), "u4", "i5", "\t ", "p4"),
    (ts("2024-01-10 09:00:00"), "u4", "i5", None, "p4"),
    (ts("2024-01-10 10:00:00"), "u4", "i6", "Y2K XL t-shirt", "p4"),
    (ts("2024-01-10 10:00:00"), "u5", "i7", "blue jeans, blue jeans", "p5"),
    (ts("2024-01-10 10:00:00"), "u6", None, "coat with the hood", "p6"),
    (ts("2024-01-10 07:00:00"), "u7", "i8", "silk dress", "p7"),
    (ts("2024-01-10 07:30:00"), "u7", "i8", "silk dress", "p7"),
]

SEARCH_AREA_HISTORY = [
    (ts("2024-01-10 10:00:00"), "u8", "i1", "Leather jacket", "o1"),
]

CLICK_OUT = [
    (ts("2024-01-10 08:05:00"), "u1", "i1"),
    (ts("2024-01-10 08:10:00"), "u1", "i1"),
    (ts("2024-01-10 08:00:00"), "u1", "i2"),
    (ts("2024-01-09 06:00:00"), "u2", "i1"),
    (ts("2024-01-10 09:30:00"), "u2", "i1"),
    (ts("2024-01-08 11:00:00"), "u3", "i3"),
    (ts("2024-01-09 13:00:00"), "u3", "i3"),
    (ts("2024-01-10 09:05:00"), "bot", "i1"),
    (ts("2024-01-10 10:05:00"), "u4", "i6"),
    (ts("2024-01-10 10:05:00"), "u5", "i7"),
    (ts("2024-01-10 10:05:00"), "u6", None),
    (ts("2024-01-10 08:00:00"), "u7", "i8"),
    (ts("2024-01-10 10:01:00"), "u8", "i1"),
]

SAVED = [
    (ts("2024-01-10 08:20:00"), "u1", "i1"),
    (ts("2024-01-10 10:02:00"), "u8", "i1"),
    (ts("2024-01-09 13:00:00"), "u3", "i4"),
]

EXCLUDED = [("bot",)]

EXPECTED_TRENDS = [
    ("leather jacket", 3, 3, 2, 2, 26, 1.0),
    ("silk dress", 2, 3, 0, 2, 6, 0.2308),
    ("black leather", 1, 2, 1, 1, 5, 0.1923),
    ("blue jeans", 2, 2, 0, 1, 2, 0.0769),
    ("jeans blue", 1, 1, 0, 1, 1, 0.0385),
    ("red silk", 1, 1, 0, 1, 1, 0.0385),
    ("coat hood", 1, 0, 0, 0, 0, 0.0),
]


def _frame(spark: SparkSession, name: str, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def golden_sources(spark: SparkSession, **overrides) -> Sources:
    tables = {
        "search_history": SEARCH_HISTORY,
        "search_area_history": SEARCH_AREA_HISTORY,
        "click_out": CLICK_OUT,
        "saved": SAVED,
        "excluded_user_ids": EXCLUDED,
    }
    tables.update(overrides)
    return Sources(**{name: _frame(spark, name, rows) for name, rows in tables.items()})
