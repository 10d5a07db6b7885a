"""Decoding and flattening of landed weather API payloads.

A payload body is JSON with an ``hourly`` object holding a ``time`` array and one
parallel array per variable, and an ``hourly_units`` object mapping variables to
units. Everything here works on whole payload rows with Spark's JSON and
higher-order array functions: one parse per body, no Python per row, and the
per-payload decisions (bad times, NULL units) are made inside the row, so no join
or shuffle is needed to reject a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliograph.functions.calendar import utc_date
from heliograph.functions.timeparse import parse_local_timestamp, parse_timestamp_utc

# The body is decoded with this fixed schema. Series are kept as text and parsed one by
# one, so that a section or a series of another type is missing and spoils nothing else.
BODY_SCHEMA = "hourly map<string,string>, hourly_units map<string,string>, utc_offset_seconds string"

UNKNOWN_UNIT = "unknown"

# Reasons a payload contributes nothing, in the order they are tested.
QUARANTINE_REASONS = ("http_error", "malformed_json", "no_series", "bad_time", "null_unit", "empty")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload id; rows sharing an id are exact copies."""
    return payloads.dropDuplicates(["payload_id"])


def is_json_object(body: Column) -> Column:
    """True when a text is exactly one well-formed JSON object.

    The parser takes an object followed by other text for the object alone. So the text must be
    the one element of an array and the one member of an object: none can close both early.
    """
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    single = F.size(F.try_variant_get(element, "$", "array<variant>")) == 1
    return F.coalesce(single & member.isNotNull() & F.try_variant_get(element, "$[0]", "map<string,variant>").isNotNull(), F.lit(False))


# Texts and everything else up to the next number, then the number.
NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def with_numbers_as_text(body: Column) -> Column:
    """The JSON text with its numbers in quotes, so that parsing keeps them as written."""
    return F.regexp_replace(body, NUMBER, '$1"$2"')


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later steps use them.

    Spark copies the expression of an ordinary column into each filter above it, and there into
    functions that run per array element. It does not copy what a generator returns.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def decode(payloads: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``hourly``, ``hourly_units`` and ``utc_offset_seconds``.

    ``is_valid`` is true when the body is one well-formed JSON object. For valid bodies a
    missing section, or one that is not an object, becomes an empty map, and a series that
    is not an array is NULL; for invalid bodies both maps are NULL. Numbers stay as written.
    """
    series = F.transform_values(F.col("_p.hourly"), lambda k, v: F.when(v.startswith("["), F.from_json(v, "array<string>")))
    empty_series = F.create_map().cast("map<string,array<string>>")
    empty_units = F.create_map().cast("map<string,string>")
    parsed = with_computed(payloads, _p=F.from_json(with_numbers_as_text(F.col("body")), BODY_SCHEMA), is_valid=is_json_object(F.col("body")))
    return with_computed(
        parsed,
        hourly=F.when(F.col("is_valid"), F.coalesce(series, empty_series)),
        hourly_units=F.when(F.col("is_valid"), F.coalesce(F.col("_p.hourly_units"), empty_units)),
        utc_offset_seconds=F.col("_p.utc_offset_seconds").try_cast("double").cast("bigint"),
    ).drop("_p")


def _series(hourly: Column) -> Column:
    """Entries of the hourly map other than ``time``: array<struct<key, value>>."""
    return F.map_entries(F.map_filter(hourly, lambda k, v: k != F.lit("time")))


def _unit_of(units: Column, variable: Column) -> Column:
    return F.when(F.map_contains_key(units, variable), F.element_at(units, variable)).otherwise(F.lit(UNKNOWN_UNIT))


def _rows_of(entry: Column, times: Column) -> Column:
    return F.when(entry["value"].isNull(), 0).otherwise(F.least(F.size(times), F.size(entry["value"])))


def annotate(decoded: DataFrame, local_times: bool = False) -> DataFrame:
    """Add per-payload columns the flatten and the quarantine decide on.

    ``_times`` holds the parsed time array; ``reason`` is the first quarantine
    reason that applies, or NULL when the payload contributes rows.
    """
    hourly = F.col("hourly")
    times_text = F.element_at(hourly, F.lit("time"))
    if local_times:
        times = F.transform(times_text, lambda t: parse_local_timestamp(t, F.col("utc_offset_seconds")))
    else:
        times = F.transform(times_text, parse_timestamp_utc)
    df = with_computed(decoded, _times=times)
    series = _series(hourly)
    has_series = (
        F.col("is_valid") & (F.size(hourly) > 0) & F.map_contains_key(hourly, F.lit("time"))
        & times_text.isNotNull()
    )
    bad_time = F.exists(F.col("_times"), lambda t: t.isNull())
    null_unit = F.exists(
        series,
        lambda e: (_rows_of(e, F.col("_times")) > 0)
        & F.map_contains_key(F.col("hourly_units"), e["key"])
        & F.element_at(F.col("hourly_units"), e["key"]).isNull(),
    )
    produced = F.aggregate(series, F.lit(0), lambda acc, e: acc + _rows_of(e, F.col("_times")))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("is_valid"), F.lit("malformed_json"))
        .when(~has_series, F.lit("no_series"))
        .when(bad_time, F.lit("bad_time"))
        .when(null_unit, F.lit("null_unit"))
        .when(produced == 0, F.lit("empty"))
    )
    return df.withColumn("reason", reason)


def explode_rows(annotated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per payload, variable and position below the shorter array.

    Columns: payload_id, variable_name, pos, timestamp_utc, latitude, longitude,
    value, unit, plus ``keep``. Coordinates are the request's, never the body's.
    Works on any annotated payloads; the caller decides which ones to pass.
    """
    per_var = annotated.select(
        "payload_id", "latitude", "longitude", "hourly_units", "_times", *keep,
        F.explode(_series(F.col("hourly"))).alias("_e"),
    )
    n = _rows_of(F.col("_e"), F.col("_times"))
    # Each value goes with its time, so that no row carries the times of the whole payload.
    values = F.arrays_zip(F.slice("_e.value", 1, n).alias("value"), F.slice("_times", 1, n).alias("time"))
    return with_computed(per_var, variable_name=F.col("_e.key"), unit=_unit_of(F.col("hourly_units"), F.col("_e.key"))).select(
        "payload_id", "variable_name", F.posexplode(values).alias("pos", "_v"), "latitude", "longitude", "unit", *keep
    ).select(
        "payload_id",
        "variable_name",
        F.col("pos").cast("int").alias("pos"),
        F.col("_v.time").alias("timestamp_utc"),
        "latitude",
        "longitude",
        F.col("_v.value").try_cast("double").alias("value"),
        "unit",
        *keep,
    )


def valid_200(decoded: DataFrame) -> DataFrame:
    """Payloads answered with status 200 whose body is valid JSON."""
    return decoded.where((F.col("http_status") == 200) & F.col("is_valid"))


def flatten_hourly(payloads: DataFrame, local_times: bool = False) -> DataFrame:
    """Long rows of every 200 payload with a valid body and parseable times.

    Unit rules: the unit map's text when the key is present (NULL when that text is
    JSON null), ``unknown`` when absent. Unknown variables are kept.
    """
    annotated = annotate(valid_200(decode(distinct_payloads(payloads))), local_times=local_times)
    accepted = annotated.where(~F.exists(F.col("_times"), lambda t: t.isNull()) & F.col("_times").isNotNull())
    return explode_rows(accepted)


def unit_lookup(payloads: DataFrame) -> DataFrame:
    """One row per payload and hourly variable, with its unit or ``unknown``."""
    decoded = valid_200(decode(distinct_payloads(payloads)))
    return decoded.select(
        "payload_id",
        F.explode(F.map_keys(F.map_filter("hourly", lambda k, v: k != F.lit("time")))).alias("variable_name"),
        "hourly_units",
    ).select("payload_id", "variable_name", _unit_of(F.col("hourly_units"), F.col("variable_name")).alias("unit"))


def time_strings(payloads: DataFrame) -> DataFrame:
    """Every distinct time text of valid 200 payloads with its parsed instant."""
    decoded = valid_200(decode(payloads))
    texts = decoded.select(F.explode(F.element_at("hourly", F.lit("time"))).alias("time_text")).distinct()
    return texts.select(
        "time_text",
        parse_timestamp_utc(F.col("time_text")).alias("timestamp_utc"),
    ).withColumn("ok", F.col("timestamp_utc").isNotNull())


def quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that contribute no bronze row, with the first reason that applies."""
    annotated = annotate(decode(distinct_payloads(payloads)))
    return annotated.where(F.col("reason").isNotNull()).select("payload_id", "site_id", "requested_at", "reason")


def bronze_rows_of(annotated: DataFrame, ingested_at: Column) -> DataFrame:
    """Bronze candidate rows of annotated payloads that pass every check.

    Repeated payload rows are not removed here: they produce identical rows, which
    the last-write-wins merge collapses, so no extra shuffle of bodies is needed.
    """
    rows = explode_rows(annotated.where(F.col("reason").isNull()), keep=("requested_at",))
    return rows.select(
        "timestamp_utc", "latitude", "longitude", "variable_name", "value", "unit", "payload_id", "requested_at",
        ingested_at.alias("ingested_at"),
        utc_date("timestamp_utc").alias("date_day"),
    )


def has_odd_members(body: Column) -> Column:
    """True when ``hourly`` holds a member that is no array, or a value that is neither number nor null.

    The type of each series is judged as written, so a number in quotes is a text.
    """
    members = F.try_variant_get(F.try_parse_json(body), "$.hourly", "map<string,variant>")
    types = F.map_entries(F.transform_values(members, lambda k, v: F.coalesce(F.schema_of_variant(v), F.lit("VOID"))))
    numbers = r"^ARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$"
    odd = F.exists(types, lambda e: F.when(e["key"] == "time", ~e["value"].startswith("ARRAY<")).otherwise(~e["value"].rlike(numbers)))
    return F.coalesce(odd, F.lit(False))
