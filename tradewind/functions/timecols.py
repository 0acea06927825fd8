"""Time columns computed in UTC whatever the session time zone is.

Truncation works on epoch microseconds, so results never depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(ts, micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``micros`` since the epoch."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def utc_minute(ts) -> Column:
    return utc_floor(ts, MICROS_PER_MINUTE)


def utc_hour(ts) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts) -> Column:
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def millis_between(later, earlier) -> Column:
    """``later - earlier`` in whole milliseconds (floor), as bigint."""
    return F.floor((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1000)).cast("bigint")


def epoch_millis_to_timestamp(t) -> Column:
    """Exact instant of an epoch-milliseconds long; null stays null."""
    return F.timestamp_millis(_col(t))
