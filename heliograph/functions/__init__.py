"""Column expressions: key rendering, timestamp parsing and UTC calendar parts.

All of them are built from Spark's own functions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from heliograph.functions.calendar import (
    day_of_week,
    hour_of_day,
    hour_start,
    is_daytime,
    month_of_year,
    month_start,
    season,
    utc_date,
)
from heliograph.functions.keys import render_double, render_timestamp, surrogate_key, key_text
from heliograph.functions.timeparse import parse_timestamp_utc, parse_local_timestamp

__all__ = [
    "day_of_week",
    "hour_of_day",
    "hour_start",
    "is_daytime",
    "key_text",
    "month_of_year",
    "month_start",
    "parse_local_timestamp",
    "parse_timestamp_utc",
    "render_double",
    "render_timestamp",
    "season",
    "surrogate_key",
    "utc_date",
]
