"""Where sensors stand: periods at each location, and how a sensor compares with its neighbours there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.sequence import CHUNK, CHUNK_ROWS, SEQ, sequence_within, with_chunks


def location_periods(readings: DataFrame, by: str = "sensor_id", place: str = "location", time_col: str = "reading_timestamp",
                     chunk_rows: int = CHUNK_ROWS, partitions: int | None = None) -> DataFrame:
    """Longest runs of consecutive readings of a sensor from one location.

    ``valid_from`` is a run's first reading time and ``valid_to`` that of the sensor's next run,
    NULL for its last.  Readings without a location are left out; times are expected once per sensor.

    Readings are numbered in one global order, so a run begins where the location differs
    from the reading before, and ends before the next run begins.  Only the beginnings, one row per
    run, are ordered again; no task holds all readings or all runs of a sensor.
    """
    located = readings.where(F.col(place).isNotNull()).select(by, place, time_col)
    numbered = sequence_within(located, by, [F.col(time_col).asc()], partitions)
    before = F.lag(place).over(Window.partitionBy(by, CHUNK).orderBy(SEQ))
    begins = (with_chunks(numbered, 1, chunk_rows).withColumn("_before", before)
              .where(~F.col("_context") & (F.col("_before").isNull() | (F.col("_before") != F.col(place))))
              .select(by, place, F.col(time_col).alias("valid_from"), F.col(SEQ).alias("_begin")))
    runs = sequence_within(begins, by, [F.col("valid_from").asc()], partitions)
    after = runs.select((F.col(SEQ) - 1).alias(SEQ), F.col(by).alias("_next"), F.col("valid_from").alias("_until"),
                        F.col("_begin").alias("_end"))
    end = F.coalesce("_end", F.lit(numbered.count() + 1))
    return (runs.join(after, SEQ, "left")
            .withColumn("valid_to", F.when(F.col("_next") == F.col(by), F.col("_until")))
            .select(by, place, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                    (end - F.col("_begin")).alias("readings")))


def neighbour_bias(readings: DataFrame, measure: str = "temperature", by: str = "sensor_id", place: str = "location",
                   time_col: str = "reading_timestamp") -> DataFrame:
    """How far each sensor's measure departs from the other sensors at its location in the same hour.

    A difference is the sensor's mean in such a cell minus the mean over all readings of the others;
    cells weigh the same in a sensor's mean.  Sensors that were never beside another are left out.

    The others' mean is the cell's sum without the sensor's own, so sensors are never paired.
    """
    known = readings.where(F.col(place).isNotNull() & F.col(measure).isNotNull())
    own = known.groupBy(place, F.date_trunc("hour", time_col).alias("hour"), by).agg(
        F.sum(measure).alias("own_sum"), F.count(measure).alias("own_n"))
    cell = own.groupBy(place, "hour").agg(F.sum("own_sum").alias("cell_sum"), F.sum("own_n").alias("cell_n"))
    others = F.col("cell_n") - F.col("own_n")
    difference = F.col("own_sum") / F.col("own_n") - (F.col("cell_sum") - F.col("own_sum")) / others
    return (own.join(cell, [place, "hour"]).where(others > 0).withColumn("difference", difference)
            .groupBy(by).agg(F.count("*").alias("compared_cells"), F.avg("difference").alias("mean_difference"),
                             F.max(F.abs("difference")).alias("max_abs_difference")))
