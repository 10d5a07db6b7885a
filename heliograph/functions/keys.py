"""Text keys hashed from an ordered list of fields.

A key is the lower-case hex MD5 of the fields' text joined by ``-``, with NULL
written as a fixed marker. The text must be byte-for-byte what the warehouse's
original SQL engine printed, so timestamps and doubles get explicit renderings:

* a timestamp prints as ``yyyy-MM-dd HH:mm:ss`` in UTC, then ``.ffffff`` with
  trailing zeros dropped when it has a fraction, then ``+00``;
* a double prints as its shortest round-trip decimal, without exponent, trailing
  zeros or trailing point (``58.0`` is ``58``, ``1.0E-4`` is ``0.0001``, ``-0.0``
  is ``0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliograph.functions.calendar import MICROS_PER_DAY, utc_date

# Text that stands for a NULL field inside a hashed key.
NULL_FIELD_TEXT = "_dbt_utils_surrogate_key_null_"

# Doubles are printed through a decimal with this many fraction digits, which is
# exact for coordinates and any value between 1e-20 and 1e18 in magnitude.
_DOUBLE_TEXT_SCALE = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_timestamp(ts: Column | str) -> Column:
    """UTC text of a timestamp as the key rendering requires."""
    m = F.unix_micros(_col(ts))
    sod = F.pmod(m, F.lit(MICROS_PER_DAY))
    hh = F.floor(sod / F.lit(3_600_000_000))
    mm = F.floor(F.pmod(sod, F.lit(3_600_000_000)) / F.lit(60_000_000))
    ss = F.floor(F.pmod(sod, F.lit(60_000_000)) / F.lit(1_000_000))
    frac = F.pmod(sod, F.lit(1_000_000))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    fraction = F.when(
        frac > 0, F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    ).otherwise(F.lit(""))
    return F.concat(
        utc_date(ts).cast("string"), F.lit(" "), two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss),
        fraction, F.lit("+00"),
    )


def render_double(x: Column | str) -> Column:
    """Shortest plain decimal text of a double: 58, 0.0001, -1.5, 0 for -0.0."""
    text = _col(x).cast(T.DecimalType(38, _DOUBLE_TEXT_SCALE)).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")
    return F.when(stripped.isin("-0", ""), F.lit("0")).otherwise(stripped)


def _render(c: Column | str, dtype: T.DataType | None) -> Column:
    col = _col(c)
    if isinstance(dtype, T.TimestampType):
        return render_timestamp(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return render_double(col)
    return col.cast("string")


def key_text(*fields: tuple[Column | str, T.DataType | None]) -> Column:
    """The text a key hashes: rendered fields joined by ``-``, NULL as a marker."""
    parts = [F.coalesce(_render(c, t), F.lit(NULL_FIELD_TEXT)) for c, t in fields]
    return F.concat_ws("-", *parts)


def surrogate_key(*fields: tuple[Column | str, T.DataType | None]) -> Column:
    """Lower-case hex MD5 of :func:`key_text` over ``(column, type)`` pairs."""
    return F.md5(key_text(*fields))


def hour_location_key(ts: str = "timestamp_utc", lat: str = "latitude", lon: str = "longitude") -> Column:
    """Key of an hour at a location: timestamp, latitude, longitude in that order."""
    return surrogate_key((ts, T.TimestampType()), (lat, T.DoubleType()), (lon, T.DoubleType()))


def time_key(ts: str = "timestamp_utc") -> Column:
    """Key of a timestamp."""
    return surrogate_key((ts, T.TimestampType()))


def location_key(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Key of a coordinate pair."""
    return surrogate_key((lat, T.DoubleType()), (lon, T.DoubleType()))
