"""Watermarked windowed aggregates over a reading stream, emitted once per closed window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.windows import BRONZE_CANONICAL, window_aggregates, window_columns


def stream_window_agg(stream: DataFrame, size: str = "1 hour", slide: str | None = None,
                      watermark: str = "10 minutes", measures: list[str] = BRONZE_CANONICAL) -> DataFrame:
    """Per sensor and window aggregates for append-mode output.

    A window is emitted once the watermark (``watermark`` behind the
    greatest reading time seen) passes its end; rows arriving later for it are
    dropped.
    """
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (
        stream.withWatermark("event_time", watermark)
        .groupBy("sensor_id", win.alias("w"))
        .agg(*window_aggregates(measures))
        .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                *window_columns(measures))
    )


def stream_daily_metrics(stream: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Daily per-location metrics, each UTC day emitted once the watermark passes its end."""
    located = stream.where(F.col("location").isNotNull()).withWatermark("event_time", watermark)
    agg = located.groupBy("location", F.window("event_time", "1 day").alias("w")).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("soil_moisture").alias("avg_soil_moisture"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("reading_count"),
    )
    return agg.select("location", F.to_date("w.start").alias("metric_date"), "avg_temperature",
                      "avg_humidity", "avg_soil_moisture", "min_temperature", "max_temperature",
                      "reading_count")


def run_to_parquet(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run an append-mode stream into a Parquet folder until no input is left."""
    q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", path).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def read_stream_output(spark: SparkSession, path: str, template: DataFrame) -> DataFrame:
    """Read what a stream wrote, under the stream's own schema."""
    return spark.read.schema(template.schema).parquet(path)
