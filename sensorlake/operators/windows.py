"""Time-window aggregation per sensor: tumbling and sliding windows.

Windows are ``[start, end)`` aligned to whole UTC units, so a reading exactly
on a boundary belongs to the later window.  Empty windows emit nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import CANONICAL_MEASURES

BRONZE_CANONICAL = [m for m in CANONICAL_MEASURES if m != "soil_moisture"]


def window_aggregates(measures: list[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("reading_count")]
    for m in measures:
        aggs += [F.avg(m).alias(f"avg_{m}"), F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    return aggs


def window_columns(measures: list[str]) -> list[str]:
    names = ["reading_count"]
    for m in measures:
        names += [f"avg_{m}", f"min_{m}", f"max_{m}"]
    return names


def sensor_window_agg(df: DataFrame, size: str = "1 hour", slide: str | None = None,
                      measures: list[str] = BRONZE_CANONICAL, time_col: str = "event_time") -> DataFrame:
    """Per sensor and window: reading count and mean, minimum and maximum per measure."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        df.groupBy("sensor_id", win.alias("w"))
        .agg(*window_aggregates(measures))
        .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                *window_columns(measures))
    )


def sliding_summary(df: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Count, mean temperature and rainfall, and peak rainfall per sliding window."""
    aggs = [
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("rainfall").alias("avg_rainfall"),
        F.max("rainfall").alias("max_rainfall"),
    ]
    win = F.window("event_time", size, slide)
    return (
        df.groupBy("sensor_id", win.alias("w")).agg(*aggs)
        .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "reading_count", "avg_temperature", "avg_rainfall", "max_rainfall")
    )
