"""What a per-file stream of hourly windows would drop as late, computed in batch.

Files arrive one per micro-batch in arrival order.  The watermark in force
for a file is the greatest reading time of all earlier files minus the delay;
a row is dropped when its hourly window ended at or before that watermark.

The running maximum over files is a prefix computation over one global
order.  Files are numbered in that order without a single task
(:func:`sequence_within` on one constant group), cut into chunks, and the
maximum is carried across chunks from a table of one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import arrival_time_from_name
from sensorlake.operators.sequence import CHUNK, CHUNK_ROWS, SEQ, sequence_within


def running_max_before(df: DataFrame, value: str, order: list, chunk_rows: int = CHUNK_ROWS,
                       partitions: int | None = None) -> DataFrame:
    """Add ``_prior_max``: the greatest ``value`` over all rows before each row in ``order``."""
    seq = sequence_within(df.withColumn("_all", F.lit(0)), "_all", order, partitions)
    chunked = seq.withColumn(CHUNK, F.floor((F.col(SEQ) - 1) / chunk_rows))
    inside = Window.partitionBy(CHUNK).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = chunked.groupBy(F.col(CHUNK).alias("_c")).agg(F.max(value).alias("_cmax"))
    earlier = chunk_max.select(
        "_c", F.max("_cmax").over(Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    return (
        chunked.withColumn("_inside", F.max(value).over(inside))
        .join(earlier, F.col(CHUNK) == F.col("_c"), "left")
        .withColumn("_prior_max", F.greatest("_inside", "_carry"))
        .drop("_all", SEQ, CHUNK, "_c", "_inside", "_carry")
    )


def late_row_drops(rows: DataFrame, delay_seconds: int = 600, window: str = "1 hour",
                   chunk_rows: int = CHUNK_ROWS, partitions: int | None = None) -> DataFrame:
    """Rows with ``source_file``, ``sensor_id`` and ``event_time`` that would be dropped."""
    rows = rows.withColumn("arrival_time", arrival_time_from_name("source_file"))
    files = rows.groupBy("source_file", "arrival_time").agg(F.max("event_time").alias("file_max"))
    order = [F.col("arrival_time").asc_nulls_first(), F.col("source_file").asc()]
    marks = running_max_before(files, "file_max", order, chunk_rows, partitions).select(
        "source_file", (F.col("_prior_max") - F.expr(f"make_dt_interval(0, 0, 0, {delay_seconds})")).alias("watermark"))
    win_end = F.window("event_time", window).end
    return (
        rows.join(marks, "source_file")
        .withColumn("window_end", win_end)
        .where(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))
        .select("source_file", "sensor_id", "event_time", "window_end", "watermark")
    )
