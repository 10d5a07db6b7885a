"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``hour``, ``to_date`` and ``date_trunc`` read a timestamp in the session
zone. The warehouse defines every part in UTC, so the parts here are computed from
the instant's microseconds since the epoch, which no zone setting changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Meteorological seasons by month number.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)

# Daytime is the UTC hours 6 to 20 inclusive.
DAYTIME_FIRST_HOUR = 6
DAYTIME_LAST_HOUR = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    m = _micros(ts)
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """The UTC hour, 0 to 23."""
    return F.floor(F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def day_of_week(ts: Column | str) -> Column:
    """Weekday of the UTC date, 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(utc_date(ts)) - 1).cast("int")


def month_of_year(ts: Column | str) -> Column:
    """The UTC month, 1 to 12."""
    return F.month(utc_date(ts)).cast("int")


def month_start(ts: Column | str) -> Column:
    """The first day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def season_of_month(month: Column) -> Column:
    """Meteorological season of a month number, ignoring hemisphere."""
    return (
        F.when(month.isin(*WINTER_MONTHS), F.lit("winter"))
        .when(month.isin(*SPRING_MONTHS), F.lit("spring"))
        .when(month.isin(*SUMMER_MONTHS), F.lit("summer"))
        .otherwise(F.lit("autumn"))
    )


def season(ts: Column | str) -> Column:
    """Meteorological season of the timestamp's UTC month."""
    return season_of_month(month_of_year(ts))


def is_daytime(ts: Column | str) -> Column:
    """True for UTC hours 6 to 20 inclusive; never NULL for a non-NULL timestamp."""
    h = hour_of_day(ts)
    return F.when(h.between(DAYTIME_FIRST_HOUR, DAYTIME_LAST_HOUR), F.lit(True)).otherwise(F.lit(False))
