"""Dry spells: consecutive days on which a location's soil stayed too dry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dry_spells(metrics: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Longest runs of consecutive dates with an average soil moisture below the threshold.

    A date that is absent, without an average or not below the threshold ends a spell.  ``ongoing``
    marks spells that reach the location's latest date.  A location has one row of metrics per
    date, so the windows hold as many rows as the calendar has days.
    """
    place = Window.partitionBy("location")
    latest = F.max("metric_date").over(place)
    dry = metrics.select("location", "metric_date", "avg_soil_moisture", latest.alias("latest")).where(
        F.col("avg_soil_moisture") < threshold)
    # Dates rise by one a row within a spell, so date minus row number names the spell.
    spell = F.date_sub("metric_date", F.row_number().over(place.orderBy("metric_date")))
    return dry.withColumn("spell", spell).groupBy("location", "spell").agg(
        F.min("metric_date").alias("start_date"), F.max("metric_date").alias("end_date"), F.count("*").alias("days"),
        F.min("avg_soil_moisture").alias("min_soil_moisture"),
        (F.max("metric_date") == F.max("latest")).alias("ongoing")).drop("spell")
