"""Daily soil moisture of the coming days, from each location's recent level and trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

MEASURE = "avg_soil_moisture"
#: A day counts half as much as one this many days later.
HALF_LIFE_DAYS = 21
#: Pulls the trend of locations with few readings towards none, in readings times squared days.
TREND_SHRINKAGE = 10_000.0


def moisture_trends(metrics: DataFrame, half_life: float = HALF_LIFE_DAYS, shrinkage: float = TREND_SHRINKAGE) -> DataFrame:
    """``(location, latest, center, level, slope, plain_mean)``: a weighted line through each location's daily averages.

    Days weigh by their number of readings and by how recent they are.  ``center`` is the weighted
    mean day, counted from the ``latest`` one, ``level`` the line's height there and ``slope`` its change per day.
    """
    latest = F.max("metric_date").over(Window.partitionBy("location"))
    # Metrics have one row per location and day, so the window holds as many rows as the calendar has days.
    days = metrics.withColumn("latest", latest).withColumn("x", F.datediff("metric_date", "latest"))
    w, x, y = F.col("w"), F.col("x"), F.col(MEASURE)
    sums = days.withColumn("w", F.col("reading_count") * F.pow(F.lit(2.0), x / half_life)).groupBy("location", "latest").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * x * x).alias("wxx"), F.sum(w * y).alias("wy"),
        F.sum(w * x * y).alias("wxy"), F.avg(y).alias("plain_mean"))
    slope = (F.col("wxy") - F.col("wx") * F.col("wy") / w) / (F.col("wxx") - F.col("wx") * F.col("wx") / w + shrinkage)
    return sums.select("location", "latest", (F.col("wx") / w).alias("center"), (F.col("wy") / w).alias("level"),
                       slope.alias("slope"), "plain_mean")


def _predicted(day: str):
    """The line's height on a day, within the possible percentages."""
    line = F.col("level") + F.col("slope") * (F.datediff(day, "latest") - F.col("center"))
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), line))


def trial(metrics: DataFrame, first_day: dt.date) -> tuple[int, float | None, float | None]:
    """Forecast the days from ``first_day`` on from those before.

    Returns their number and the root mean squared errors of the forecast and of each location's plain mean.
    Locations without earlier days are left out; without any day to forecast the errors are None.
    """
    past, coming = (metrics.where(c) for c in (F.col("metric_date") < F.lit(first_day), F.col("metric_date") >= F.lit(first_day)))
    judged = coming.join(moisture_trends(past), "location")

    def error(guess):
        return F.sqrt(F.avg(F.pow(guess - F.col(MEASURE), 2)))

    return tuple(judged.agg(F.count("*"), error(_predicted("metric_date")), error(F.col("plain_mean"))).first())


def moisture_forecast(metrics: DataFrame, as_of: dt.date, days: int = 7, too_dry: float = 40.0) -> DataFrame:
    """The average soil moisture of each of the ``days`` after ``as_of``, for every location with one up to then.

    ``too_dry`` marks forecasts below that percentage.  The last three columns, equal on all rows,
    tell how the same method did on the latest ``days`` known days, against each location's plain mean.
    """
    checkpoint_root(metrics.sparkSession)
    # Read for the trial and for the forecast; written once to the shared checkpoint folder.
    known = metrics.where(F.col(MEASURE).isNotNull() & (F.col("metric_date") <= F.lit(as_of))).select(
        "location", "metric_date", MEASURE, "reading_count").checkpoint()
    n, rmse, baseline = trial(known, as_of - dt.timedelta(days=days - 1))
    coming = F.explode(F.array(*(F.lit(as_of + dt.timedelta(days=i + 1)) for i in range(days))))
    return moisture_trends(known).where("location IS NOT NULL").withColumn("forecast_date", coming).select(
        "location", "forecast_date", _predicted("forecast_date").alias("predicted_soil_moisture"),
        (_predicted("forecast_date") < too_dry).alias("too_dry"), F.lit(n).cast("bigint").alias("holdout_rows"),
        F.lit(rmse).cast("double").alias("holdout_rmse"), F.lit(baseline).cast("double").alias("baseline_rmse"))
