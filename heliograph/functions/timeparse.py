"""Parsing of ISO-8601 time strings from weather payloads.

Accepted text is a date, ``T`` or one space, hours and minutes, optional seconds
with an optional fraction, and an optional offset ``Z`` or ``+hh:mm``/``-hh:mm``.
Text with an offset names that instant; text without one is read as UTC (or, for
:func:`parse_local_timestamp`, as local time at a given offset). Anything else,
including impossible dates and times, gives NULL.

One regular expression checks the shape; Spark's strict datetime parser then
reads the text with an explicit zone (``Z`` is appended when the text has none),
so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"


def _col(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _has_offset(t: Column) -> Column:
    return t.rlike(OFFSET_SUFFIX)


def _as_utc_instant(t: Column) -> Column:
    """The instant of accepted text, reading text without offset as UTC."""
    normalized = F.regexp_replace(t, " ", "T")
    zoned = F.when(_has_offset(t), normalized).otherwise(F.concat(normalized, F.lit("Z")))
    return F.when(t.rlike(ISO_SHAPE), F.try_to_timestamp(zoned, F.lit(PARSE_PATTERN)))


def parse_timestamp_utc(text: Column | str) -> Column:
    """Timestamp of an ISO-8601 text; no offset means UTC; NULL when not accepted."""
    return _as_utc_instant(_col(text))


def parse_local_timestamp(text: Column | str, utc_offset_seconds: Column) -> Column:
    """Like :func:`parse_timestamp_utc`, but text without an offset is local time.

    Local text is shifted by ``utc_offset_seconds`` (UTC = local - offset); a NULL
    offset counts as 0. Text with an explicit offset is honoured and not shifted.
    """
    t = _col(text)
    instant = _as_utc_instant(t)
    shift = F.when(_has_offset(t), F.lit(0)).otherwise(F.coalesce(utc_offset_seconds.cast("long"), F.lit(0)))
    return F.timestamp_micros(F.unix_micros(instant) - shift * F.lit(1_000_000))
