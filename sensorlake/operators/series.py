"""Regular hourly series from readings that arrive at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600


def hourly_series(readings: DataFrame, measures: list[str], by: str = "location", time_col: str = "event_time",
                  max_gap_hours: int = 6) -> DataFrame:
    """Hourly means of each measure, with short gaps filled along a straight line.

    An hour is known if it has a value of the measure.  Between two known hours that start at most
    ``max_gap_hours`` apart, every hour gets a row with ``readings`` 0.  Longer gaps stay open, as do the
    times before the first and after the last known hour.  Rows without a ``by`` value are left out.

    Readings are aggregated before they are ordered, so a window holds one row per
    hour of the calendar, however many readings a location has.
    """
    hour = F.date_trunc("hour", time_col)
    hours = readings.where(F.col(by).isNotNull()).groupBy(by, hour.alias("hour")).agg(
        *(F.struct(F.avg(m).alias("value"), F.count(m).alias("readings")).alias(m) for m in measures))
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("known")) for m in measures)))
    known = hours.select(by, F.unix_seconds("hour").alias("start"), each.alias("m")).select(
        by, "m.measure", "start", "m.known.value", "m.known.readings").where("readings > 0")
    following = Window.partitionBy(by, "measure").orderBy("start")
    gap = (F.lead("start").over(following) - F.col("start")) / HOUR_SECONDS
    spaced = known.withColumn("gap", gap.cast("int")).withColumn("rise", F.lead("value").over(following) - F.col("value"))
    rows = F.when(F.col("gap") <= max_gap_hours, F.col("gap")).otherwise(1)
    filled = spaced.withColumn("step", F.explode(F.sequence(F.lit(0), rows - 1)))
    first = F.col("step") == 0
    return filled.select(
        by, "measure", F.timestamp_seconds(F.col("start") + F.col("step") * HOUR_SECONDS).alias("hour_start"),
        F.when(first, F.col("value")).otherwise(F.col("value") + F.col("rise") * F.col("step") / F.col("gap")).alias("value"),
        F.when(first, F.col("readings")).otherwise(F.lit(0)).cast("bigint").alias("readings"))
