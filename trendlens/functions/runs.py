"""Run instants and trailing windows.

A trend run looks back a number of hours from an instant, ``as_of``. Several runs
(yesterday and today, or every midnight of a backfill) are computed in one Spark
job: each event row is tagged with the ``as_of`` of every run whose window holds
it, and every later grouping carries ``as_of`` as a key. A single run adds no
column at all, so its plans group and join on the data's own keys only.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR

AS_OF = "as_of"


def to_utc(value: datetime | date | str) -> datetime:
    """Parse an instant; naive values and bare dates are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def _ts_lit(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def run_keys(df: DataFrame) -> list[str]:
    """The run key columns of a tagged DataFrame: ``as_of`` for several runs, none for one."""
    return [AS_OF] if AS_OF in df.columns else []


@dataclass(frozen=True)
class Run:
    """One run at ``as_of``. With ``cut`` set, rows dated at or after as_of are ignored
    (replaying history); without it the window has no upper bound, so future-dated rows count."""

    as_of: datetime
    cut: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", to_utc(self.as_of))


class Runs:
    """A fixed set of runs, small enough to list on the driver (a handful of instants)."""

    def __init__(self, runs: list[Run] | tuple[Run, ...]):
        if not runs:
            raise ValueError("at least one run is needed")
        self.runs = tuple(runs)

    @classmethod
    def single(cls, as_of: datetime | str, cut: bool = False) -> "Runs":
        return cls([Run(to_utc(as_of), cut)])

    @property
    def is_single(self) -> bool:
        return len(self.runs) == 1

    def tag(self, df: DataFrame, hours: int, ts: str = "created_at") -> DataFrame:
        """Rows inside each run's window; with several runs, tagged with the run's as_of (a row in k windows appears k times)."""
        col = F.col(ts)
        span = timedelta(hours=hours)
        if self.is_single:
            r = self.runs[0]
            cond = col >= _ts_lit(r.as_of - span)
            if r.cut:
                cond = cond & (col < _ts_lit(r.as_of))
            return df.where(cond)
        # One coarse range filter for the scan, then the exact per-run test.
        lo = min(r.as_of for r in self.runs) - span
        pre = col >= _ts_lit(lo)
        if all(r.cut for r in self.runs):
            pre = pre & (col < _ts_lit(max(r.as_of for r in self.runs)))
        candidates = F.array(
            *[F.struct(_ts_lit(r.as_of).alias("t"), F.lit(r.cut).alias("cut")) for r in self.runs]
        )
        hits = F.filter(
            candidates,
            lambda s: (F.unix_micros(col) >= F.unix_micros(s["t"]) - hours * MICROS_PER_HOUR) & (~s["cut"] | (col < s["t"])),
        )
        return (
            df.where(pre)
            .withColumn("__run", F.explode(hits))
            .withColumn(AS_OF, F.col("__run.t"))
            .drop("__run")
        )


class DailyRuns(Runs):
    """Runs at every midnight UTC from ``first`` to ``last`` inclusive, each with inputs cut at its as_of.

    A row at time t belongs to the runs d with d - hours <= t < d, so it is tagged
    with the midnights in (t, t + hours]; the fan-out is bounded by hours / 24 + 1
    whatever the length of the range.
    """

    def __init__(self, first: date | str, last: date | str):
        first_d = to_utc(first).date() if not isinstance(first, date) or isinstance(first, datetime) else first
        last_d = to_utc(last).date() if not isinstance(last, date) or isinstance(last, datetime) else last
        if last_d < first_d:
            raise ValueError("last date precedes first date")
        self.first = first_d
        self.last = last_d
        days = (last_d - first_d).days + 1
        super().__init__([Run(to_utc(first_d + timedelta(days=i)), cut=True) for i in range(days)])

    def tag(self, df: DataFrame, hours: int, ts: str = "created_at") -> DataFrame:
        col = F.col(ts)
        lo = to_utc(self.first) - timedelta(hours=hours)
        hi = to_utc(self.last)
        # Days since the epoch: local clock changes play no part.
        day = lambda micros: F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
        start = F.greatest(day(F.unix_micros(col)) + 1, F.lit((self.first - date(1970, 1, 1)).days))
        end = F.least(day(F.unix_micros(col) + hours * MICROS_PER_HOUR), F.lit((self.last - date(1970, 1, 1)).days))
        days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<bigint>"))
        return (
            df.where((col >= _ts_lit(lo)) & (col < _ts_lit(hi)))
            .withColumn(AS_OF, F.explode(days))
            .withColumn(AS_OF, F.timestamp_micros(F.col(AS_OF) * MICROS_PER_DAY))
        )
