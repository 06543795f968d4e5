"""Cutting a measurement table into landing batches tagged with an id and a time.

Each batch holds at most ``batch_size`` rows and becomes one landing file.
Batch numbers come from each row's partition and position, so cutting needs
no global sort and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.columns import normalize_headers, select_measures, tag_readings
from sensorlake.schemas import MEASURES

POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def batch_numbers(df: DataFrame, batch_size: int = 50) -> DataFrame:
    """Add ``batch_id`` and ``batch_pos``: rows of one partition are cut into runs of ``batch_size``."""
    mid = F.monotonically_increasing_id()
    part = F.shiftright(mid, POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return (
        df.withColumn("_mid", mid)
        .withColumn("batch_id", F.shiftleft(part, POSITION_BITS) + F.floor(pos / batch_size))
        .withColumn("batch_pos", pos % batch_size)
        .drop("_mid")
    )


def default_batch_time(batch_id: Column, start: str = "2026-04-01 00:00:00") -> Column:
    """A distinct arrival instant per batch: ``start`` plus the batch number in microseconds."""
    return F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + batch_id)


def default_sensor(batch_id: Column, sensors: int = 10) -> Column:
    """``AGRI-IOT-<n>`` with ``n`` in 1..``sensors``, spread over batches."""
    return F.concat(F.lit("AGRI-IOT-"), (F.pmod(batch_id, F.lit(sensors)) + 1).cast("string"))


def cut_into_batches(source: DataFrame, batch_size: int = 50,
                     sensor: Callable[[Column], Column] = default_sensor,
                     arrival: Callable[[Column], Column] = default_batch_time) -> DataFrame:
    """Readings cut from a measurement table: nine measures, ``sensor_id``, ``event_time``.

    Header names are trimmed; every missing measure is named in one error.
    Other columns are dropped.  Each batch gets one id and one time, chosen
    by ``sensor`` and ``arrival`` from the batch number; ``event_time`` is the
    arrival time as ``yyyy-MM-dd HH:mm:ss``, ``file_name`` the landing file
    ``sensor_ping_<yyyyMMdd>_<HHmmss>_<micros>.json`` and ``batch_pos`` the
    row's place in its batch.
    """
    rows = select_measures(normalize_headers(source), MEASURES)
    cut = batch_numbers(rows, batch_size)
    stamp = arrival(F.col("batch_id"))
    tagged = tag_readings(cut, sensor(F.col("batch_id")), F.date_format(stamp, "yyyy-MM-dd HH:mm:ss"))
    name = F.concat(
        F.lit("sensor_ping_"), F.date_format(stamp, "yyyyMMdd_HHmmss"), F.lit("_"),
        F.lpad((F.unix_micros(stamp) % 1000000).cast("string"), 6, "0"), F.lit(".json"))
    return tagged.withColumn("file_name", name).select(*MEASURES, "sensor_id", "event_time", "file_name",
                                                       "batch_pos")
