"""DuckDB statements that state what several queries return, used to test them.

Each file is one SELECT over the source tables registered as views under their
own names. ``{{name}}`` pulls in another file as a subquery; ``$param`` takes a
run parameter. Tests and the entry module render them with ``render_sql``.
"""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from string import Template

from trendlens.config import TrendConfig, lookback_label
from trendlens.functions.runs import to_utc

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _load(name: str, seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular include of {name}")
    text = (_DIR / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + _load(m.group(1), (*seen, name)) + ")", text)


def sql_params(as_of: datetime | str, cfg: TrendConfig = TrendConfig(), **extra) -> dict[str, str]:
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in cfg.stop_words)
    params = {
        "as_of": to_utc(as_of).strftime("%Y-%m-%d %H:%M:%S+00"),
        "lookback_hours": str(cfg.lookback_hours),
        "attribution_hours": str(cfg.attribution_lookback_hours),
        "n": str(cfg.ngrams_n),
        "min_len": str(cfg.minimum_token_length),
        "stop_words": f"[{stop}]::VARCHAR[]",
        "w_click": str(cfg.click_out_multiplier),
        "w_save": str(cfg.saved_item_multiplier),
        "w_image": str(cfg.image_area_multiplier),
        "top_k": str(cfg.top_k),
        "top_k_display": str(cfg.top_k_display),
        "title": cfg.title.replace("'", "''"),
        "label": lookback_label(cfg.lookback_hours),
        "cut": "",
        "pin_rows": "TRUE",
        "area_rows": "TRUE",
    }
    params.update({k: str(v) for k, v in extra.items()})
    return params


def render_sql(name: str, as_of: datetime | str, cfg: TrendConfig = TrendConfig(), **extra) -> str:
    return Template(_load(name)).substitute(sql_params(as_of, cfg, **extra))


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def render_trends_multi_n(as_of: datetime | str, cfg: TrendConfig = TrendConfig(), ns=(1, 2, 3)) -> str:
    """The trend statement once per phrase length, each tagged with its n."""
    parts = [
        f"SELECT CAST({n} AS INTEGER) AS n, * FROM ({render_sql('trending_ngrams', as_of, cfg.with_(ngrams_n=n))}) t{n}"
        for n in ns
    ]
    return "\nUNION ALL\n".join(parts)


def render_trends_by_source(as_of: datetime | str, cfg: TrendConfig = TrendConfig()) -> str:
    """Trends from the pin log alone and from the area log alone, conversions from both."""
    text = render_sql("trending_ngrams", as_of, cfg, area_rows="FALSE")
    area = render_sql("trending_ngrams", as_of, cfg, pin_rows="FALSE")
    return f"SELECT 'text' AS source, * FROM ({text}) t\nUNION ALL\nSELECT 'area' AS source, * FROM ({area}) a"


def _cut(at: datetime) -> str:
    return f"AND created_at < TIMESTAMPTZ '{at.strftime('%Y-%m-%d %H:%M:%S+00')}'"


def render_trend_rank_changes(as_of: datetime | str, cfg: TrendConfig = TrendConfig()) -> str:
    """Ranks today and yesterday (inputs cut at yesterday's instant), with moves and status."""
    from datetime import timedelta

    today = to_utc(as_of)
    yesterday = today - timedelta(hours=24)
    t = render_sql("rank_trends", today, cfg)
    y = render_sql("rank_trends", yesterday, cfg, cut=_cut(yesterday))
    return f"""SELECT coalesce(t.ngram, y.ngram) AS ngram, t.rank AS rank_today, y.rank AS rank_yesterday,
       CAST(y.rank - t.rank AS INTEGER) AS change,
       CASE WHEN y.rank IS NULL THEN 'new' WHEN t.rank IS NULL THEN 'dropped' ELSE 'kept' END AS status
FROM ({t}) t FULL OUTER JOIN ({y}) y ON t.ngram = y.ngram"""


def render_trends_backfill(first: str, last: str, cfg: TrendConfig = TrendConfig()) -> str:
    """One cut run per midnight from first to last, each normalized on its own."""
    from datetime import timedelta

    start, end = to_utc(first), to_utc(last)
    parts = []
    day = start
    while day <= end:
        sql = render_sql("trending_ngrams", day, cfg, cut=_cut(day))
        parts.append(f"SELECT TIMESTAMPTZ '{day.strftime('%Y-%m-%d %H:%M:%S+00')}' AS as_of, * FROM ({sql}) d")
        day += timedelta(days=1)
    return "\nUNION ALL\n".join(parts)
