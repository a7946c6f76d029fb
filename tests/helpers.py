"""Comparison helpers: Spark results against DuckDB statements and hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

SOURCE_TABLES = ("search_history", "search_area_history", "click_out", "saved", "excluded_user_ids")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def normalize(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def duck(data_dir: str, sql: str, tables=SOURCE_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalize([tuple(r) for r in df.collect()], ordered)
    exp = normalize(expected, ordered)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)


#: Midnight after the last full day of the sample logs.
SAMPLE_AS_OF = "2026-11-16T00:00:00+00:00"
