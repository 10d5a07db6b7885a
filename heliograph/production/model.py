"""One model of how weather drives production, trained on the days of all sites together.

It predicts the capacity factor, so that sites of every size teach it and a new site needs no
history. Every feature holds the day's radiation: without sun there is no production. A robust
loss keeps days with missing hours or faulty meters from bending the fit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliograph.production.forecast import capacity_factor
from heliograph.schemas import METRIC_COLUMNS

TRAINING_SHARE = 0.8
# A missing cloud cover counts as half; radiation at or above 1000 W/m2 for a whole day does not occur.
FEATURES = {
    "sun": "greatest(shortwave_radiation_wm2, 0) / 1000",
    "clouds": "greatest(shortwave_radiation_wm2, 0) / 1000 * coalesce(cloud_cover_pct, 50) / 100",
    "strong_sun": "pow(greatest(shortwave_radiation_wm2, 0) / 1000, 2)",
    "summer": "greatest(shortwave_radiation_wm2, 0) / 1000 * -cos(2 * pi() * dayofyear(date_day) / 365) * sign(latitude)",
}


def site_days(daily: DataFrame, daily_weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Days with radiation and a capacity factor from 0 to 1, with the weather and the site's latitude."""
    factors = capacity_factor(daily, sites).where(F.col("capacity_factor").between(0, 1)).drop("actual_kwh")
    weather = daily_weather.where(F.col("shortwave_radiation_wm2").isNotNull()).select("site_id", "date_day", *METRIC_COLUMNS)
    return factors.join(weather, ["site_id", "date_day"]).join(sites.select("site_id", "latitude"), "site_id")


def split_date(days: DataFrame, share: float = TRAINING_SHARE):
    """The earliest date with at least ``share`` of the days on or before it; None without days."""
    per_date = days.groupBy("date_day").count()
    # One row per date of the calendar, however many sites there are.
    running = F.sum("count").over(Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("count").over(Window.partitionBy())
    return per_date.select("date_day", (running >= total * F.lit(Decimal(str(share)))).alias("enough")).where("enough").agg(F.min("date_day")).first()[0]


def train(days: DataFrame, path: str) -> None:
    """Fit the model to ``days`` and store it at ``path``."""
    features = ", ".join(f"cast({rule} AS DOUBLE) AS {name}" for name, rule in FEATURES.items())
    Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(labelCol="capacity_factor", predictionCol="fitted", loss="huber", maxIter=50),
    ]).fit(days).write().overwrite().save(path)


def predict(days: DataFrame, path: str) -> DataFrame:
    """``days`` with the capacity factor that the model stored at ``path`` gives them, from 0 to 1."""
    fitted = PipelineModel.load(path).transform(days)
    return fitted.select(*days.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "fitted")).alias("predicted"))
