"""The warehouse's declared data-quality checks.

Each check returns its failing rows (or values) as a DataFrame and passes when
that is empty. The suite reports all 23 declared checks with a failure count and
a pass flag. NULL passes every check except not_null. All counting happens in
Spark: not_null and range checks are one aggregation per model, uniqueness is a
grouped count, and relationships are anti joins against the (small) dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliograph.functions.calendar import utc_date

# Declared checks, in report order.
NOT_NULL_CHECKS = (
    ("stg_meteo_hourly", "meteo_hourly_key"),
    ("stg_meteo_hourly", "timestamp_utc"),
    ("stg_meteo_hourly", "latitude"),
    ("stg_meteo_hourly", "longitude"),
    ("dim_location", "location_key"),
    ("dim_location", "latitude"),
    ("dim_location", "longitude"),
    ("dim_time", "time_key"),
    ("dim_time", "timestamp_utc"),
    ("dim_time", "hour_of_day"),
    ("fct_meteo_hourly", "meteo_hourly_key"),
    ("fct_meteo_hourly", "time_key"),
    ("fct_meteo_hourly", "location_key"),
)
UNIQUE_CHECKS = (
    ("stg_meteo_hourly", "meteo_hourly_key"),
    ("dim_location", "location_key"),
    ("dim_time", "time_key"),
    ("dim_time", "timestamp_utc"),
    ("fct_meteo_hourly", "meteo_hourly_key"),
)
ACCEPTED_VALUES_CHECKS = (("dim_time", "season", ("winter", "spring", "summer", "autumn")),)
BETWEEN_CHECKS = (
    ("dim_time", "hour_of_day", 0, 23, "time_key"),
    ("fct_meteo_hourly", "cloud_cover_pct", 0, 100, "meteo_hourly_key"),
)
RELATIONSHIP_CHECKS = (
    ("fct_meteo_hourly", "time_key", "dim_time", "time_key"),
    ("fct_meteo_hourly", "location_key", "dim_location", "location_key"),
)

REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Models:
    """The four published models a suite runs on."""

    stg_meteo_hourly: DataFrame
    dim_location: DataFrame
    dim_time: DataFrame
    fct_meteo_hourly: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def _report_row(df: DataFrame, model: str, column: str, check: str, failures) -> DataFrame:
    return df.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        failures.cast("bigint").alias("failures"),
    )


def dq_not_null(models: Models) -> DataFrame:
    """NULL counts of the 13 declared not-null columns: (model, column_name, failures, passed)."""
    parts = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL_CHECKS):
        cols = [c for m, c in NOT_NULL_CHECKS if m == model]
        counts = models.get(model).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures")) for c in cols])).alias("_v")
        )
        parts.append(stacked.select(F.lit(model).alias("model"), "_v.column_name", "_v.failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, as text, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def dq_unique(models: Models, raw: dict[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    """Repeated values of the declared unique columns, and of raw id columns.

    ``raw`` maps a table name to (frame, id column). Columns: table_name,
    column_name, value, occurrences.
    """
    checks = [(m, c, models.get(m)) for m, c in UNIQUE_CHECKS]
    for name, (frame, column) in (raw or {}).items():
        checks.append((name, column, frame))
    parts = [
        repeated_values(frame, column).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"
        )
        for name, column, frame in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_accepted_values(models: Models) -> DataFrame:
    """Distinct non-NULL seasons outside the accepted list, with their row counts."""
    model, column, values = ACCEPTED_VALUES_CHECKS[0]
    df = models.get(model)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def dq_between(models: Models) -> DataFrame:
    """Rows outside inclusive bounds: (model, column_name, row_key, value)."""
    parts = []
    for model, column, lo, hi, key in BETWEEN_CHECKS:
        df = models.get(model)
        parts.append(
            df.where(F.col(column).isNotNull() & ~F.col(column).between(lo, hi)).select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                F.col(key).alias("row_key"), F.col(column).cast("double").alias("value"),
            )
        )
    return parts[0].unionByName(parts[1])


def dq_relationships(models: Models) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no dimension row."""
    parts = []
    for child, fk, parent, pk in RELATIONSHIP_CHECKS:
        c = models.get(child).where(F.col(fk).isNotNull())
        p = models.get(parent).select(F.col(pk).alias(fk))
        orphans = c.join(p, fk, "left_anti")
        parts.append(orphans.select("meteo_hourly_key", F.lit(fk).alias("column_name"), F.col(fk).alias("value")))
    return parts[0].unionByName(parts[1])


def dq_suite(models: Models) -> DataFrame:
    """All 23 checks: (model, column_name, check_name, failures, passed)."""
    parts = [
        dq_not_null(models).select("model", "column_name", F.lit("not_null").alias("check_name"), "failures")
    ]
    for model, column in UNIQUE_CHECKS:
        df = models.get(model)
        failures = repeated_values(df, column).agg(F.count(F.lit(1)).alias("n"))
        parts.append(_report_row(failures, model, column, "unique", F.col("n")))
    for model, column, values in ACCEPTED_VALUES_CHECKS:
        df = models.get(model)
        bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).agg(
            F.count_distinct(F.col(column)).alias("n")
        )
        parts.append(_report_row(bad, model, column, "accepted_values", F.col("n")))
    for model, column, lo, hi, _ in BETWEEN_CHECKS:
        df = models.get(model)
        bad = df.agg(F.count_if(F.col(column).isNotNull() & ~F.col(column).between(lo, hi)).alias("n"))
        parts.append(_report_row(bad, model, column, "between", F.col("n")))
    for child, fk, parent, pk in RELATIONSHIP_CHECKS:
        c = models.get(child).where(F.col(fk).isNotNull()).select(fk)
        p = models.get(parent).select(F.col(pk).alias(fk))
        orphans = c.join(p, fk, "left_anti").agg(F.count(F.lit(1)).alias("n"))
        parts.append(_report_row(orphans, child, fk, "relationships", F.col("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# What a check found on one UTC date; the results of all dates add up to the report.
RESULTS_BY_DATE = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("checked", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("date_day", T.DateType()),
])


def _row_checks(model: str) -> dict[tuple[str, str], F.Column]:
    """Failure counts of the checks that need only the model's rows, by column and check."""
    found = {(c, "not_null"): F.count_if(F.col(c).isNull()) for m, c in NOT_NULL_CHECKS if m == model}
    found |= {(c, "unique"): F.lit(0) for m, c in UNIQUE_CHECKS if m == model}
    found |= {(c, "accepted_values"): F.count_distinct(F.when(~F.col(c).isin(*values), F.col(c))) for m, c, values in ACCEPTED_VALUES_CHECKS if m == model}
    found |= {(c, "between"): F.count_if(~F.col(c).between(lo, hi)) for m, c, lo, hi, _ in BETWEEN_CHECKS if m == model}
    return found | {(c, "relationships"): F.lit(0) for m, c, _, _ in RELATIONSHIP_CHECKS if m == model}


def results_by_date(models: Models) -> DataFrame:
    """Every check per UTC date on which its model has rows (see ``RESULTS_BY_DATE``).

    ``models`` may hold only some dates, but must hold the dimension rows of these. A model
    without timestamps gives one result per check, with a NULL date.
    """
    dated = {}
    for model in dict.fromkeys(m for m, _ in NOT_NULL_CHECKS):
        df = models.get(model)
        dated[model] = df.withColumn("date_day", utc_date("timestamp_utc") if "timestamp_utc" in df.columns else F.lit(None).cast("date"))
    parts = []

    def add(counts: DataFrame, model: str, column, check, failures) -> None:
        parts.append(counts.select(
            F.lit(model).alias("model"), column.alias("column_name"), check.alias("check_name"), F.col("checked").cast("long"), failures.cast("long").alias("failures"), "date_day"
        ))

    for model, df in dated.items():
        checks = _row_checks(model)
        counts = df.groupBy("date_day").agg(F.count(F.lit(1)).alias("checked"), *[n.alias(f"_{i}") for i, n in enumerate(checks.values())])
        rows = [F.struct(F.lit(c).alias("column"), F.lit(k).alias("check"), F.col(f"_{i}").cast("long").alias("n")) for i, (c, k) in enumerate(checks)]
        add(counts.withColumn("_c", F.explode(F.array(*rows))), model, F.col("_c.column"), F.col("_c.check"), F.col("_c.n"))
    # Checks that compare rows with each other or with a dimension add their failures to these rows.
    for model, column in UNIQUE_CHECKS:
        repeated = dated[model].where(F.col(column).isNotNull()).groupBy("date_day", column).count().where("count > 1")
        add(repeated.groupBy("date_day").agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("checked")), model, F.lit(column), F.lit("unique"), F.col("n"))
    for child, fk, parent, pk in RELATIONSHIP_CHECKS:
        orphans = dated[child].where(F.col(fk).isNotNull()).join(models.get(parent).select(F.col(pk).alias(fk)), fk, "left_anti")
        add(orphans.groupBy("date_day").agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("checked")), child, F.lit(fk), F.lit("relationships"), F.col("n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    summed = out.groupBy("model", "column_name", "check_name", "date_day").agg(F.sum("checked").alias("checked"), F.sum("failures").alias("failures"))
    return summed.select(*RESULTS_BY_DATE.fieldNames())


def report_from(results: DataFrame) -> DataFrame:
    """The report of all declared checks, summed from their results per date."""
    declared = [(m, *check) for m in dict.fromkeys(m for m, _ in NOT_NULL_CHECKS) for check in _row_checks(m)]
    names = ["model", "column_name", "check_name"]
    rows = results.sparkSession.createDataFrame(declared, ", ".join(f"{n} string" for n in names))
    summed = results.groupBy(*names).agg(F.sum("failures").alias("failures"))
    report = rows.join(summed, names, "left").withColumn("failures", F.coalesce("failures", F.lit(0).cast("long")))
    return report.withColumn("passed", F.col("failures") == 0)


class QualityCheckFailed(RuntimeError):
    """Raised after publishing when a declared check fails; stops downstream jobs."""
