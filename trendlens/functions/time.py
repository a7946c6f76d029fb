"""UTC calendar arithmetic on instants, independent of the session time zone.

Days and hours are computed from microseconds since the epoch, so a job gives the
same UTC days whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(c: Column | str, unit: int) -> Column:
    return F.floor(F.unix_micros(_col(c)) / F.lit(unit)).cast("bigint")


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(_floor_micros(c, MICROS_PER_DAY).cast("int"))


def minute_number(c: Column | str) -> Column:
    """Whole minutes since the epoch."""
    return _floor_micros(c, MICROS_PER_MINUTE)


def span_number(c: Column | str, minutes: int) -> Column:
    """Number of the span of ``minutes`` since the epoch that holds an instant."""
    return _floor_micros(c, max(minutes * MICROS_PER_MINUTE, 1))


def utc_hour_number(c: Column | str) -> Column:
    """Whole hours since the epoch."""
    return _floor_micros(c, MICROS_PER_HOUR)


def utc_hour(c: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(utc_hour_number(c), F.lit(24)).cast("int")


def utc_hour_start(c: Column | str) -> Column:
    """The instant at the start of the UTC hour holding ``c``."""
    return F.timestamp_micros(_floor_micros(c, MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def utc_text(c: Column | str) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC."""
    micros = F.unix_micros(_col(c))
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
    rest = micros - day * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (rest / F.lit(MICROS_PER_HOUR)).cast("bigint"),
        ((rest % F.lit(MICROS_PER_HOUR)) / F.lit(60_000_000)).cast("bigint"),
        ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("bigint"),
        rest % F.lit(1_000_000),
    )
