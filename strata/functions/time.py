"""Event-time arithmetic on epoch milliseconds.

Partition values are computed with integer arithmetic rather than through the
session time zone, so the same row lands in the same UTC ``date``/``hour``
whatever ``spark.sql.session.timeZone`` is set to, and times before 1970 round
down (``-1`` ms is 1969-12-31, hour 23).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_ms(c: Column | str) -> Column:
    """Epoch milliseconds as a whole number, rounding fractions down."""
    return F.floor(_as_col(c)).cast("long")


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value; null stays null."""
    ms = floor_ms(ms)
    day = F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(day)


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of day, 0-23, of an epoch-millisecond value; null stays null."""
    ms = floor_ms(ms)
    return F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def instant_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    return utc_date(F.unix_millis(_as_col(ts)))


def instant_hour(ts: Column | str) -> Column:
    """UTC hour of day of a timestamp column."""
    return utc_hour(F.unix_millis(_as_col(ts)))
