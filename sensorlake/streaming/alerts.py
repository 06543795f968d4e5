"""Anomaly alerts while readings stream in, each sensor judged against its own preceding readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.operators.sequence import SEQ, sequence_within
from sensorlake.operators.trends import alerts_in_order
from sensorlake.schemas import CANONICAL_SCHEMA
from sensorlake.sources.stores import staged
from sensorlake.sources.versions import is_finished, newest_version, version_path

BATCH = "batch_id"


def alert_stream(spark: SparkSession, readings: DataFrame, alerts: str, state: str, checkpoint: str, order: list[str],
                 measure: str = "rainfall", delay_seconds: int = 600, lookback: int = 20, min_history: int = 5, z: float = 3.0) -> None:
    """Process all waiting readings and append each alert once.

    A reading is judged when the watermark, ``delay_seconds`` behind the greatest event time seen,
    reaches its event time, by the rules of the batch alerts; ``order`` begins with ``event_time``.  Readings
    that arrive at or before the watermark are dropped.

    Between batches the folder ``state`` holds the readings still waiting and each sensor's last ``lookback``
    judged ones, a version per batch.  A batch repeated after a failure starts from the version before
    it and replaces its own alerts, so restarts neither lose nor repeat any.
    """
    columns = ["sensor_id", *dict.fromkeys([*order, measure])]
    schema = StructType([CANONICAL_SCHEMA[c] for c in columns])

    def handle(batch: DataFrame, number: int) -> None:
        new = version_path(state, number)
        if is_finished(spark, f"{new}/seen"):
            return
        version = newest_version(spark, state, "seen", below=number)
        old = version_path(state, version) if version is not None else None
        seen = spark.read.parquet(f"{old}/seen").first()[0] if old else None
        delay = F.expr(f"interval {delay_seconds} seconds")
        arrived = batch.select(*columns)
        if seen is not None:
            arrived = arrived.where(F.col("event_time") > F.lit(seen) - delay)
            arrived = arrived.unionByName(spark.read.schema(schema).parquet(f"{old}/waiting"))
        with staged(arrived, "arrived_readings") as waiting:
            newest = waiting.agg(F.max("event_time")).first()[0]
            seen = max((t for t in (seen, newest) if t is not None), default=None)
            due = F.col("event_time") <= F.lit(seen).cast("timestamp") - delay
            known = spark.read.schema(schema).parquet(f"{old}/judged") if old else waiting.limit(0)
            both = waiting.where(due).withColumn("_due", F.lit(True)).unionByName(known.withColumn("_due", F.lit(False)))
            numbered = sequence_within(both, "sensor_id", [F.col(c).asc_nulls_last() for c in order])
            found = alerts_in_order(numbered, measure, "sensor_id", lookback, min_history, z).where("_due").drop("_due")
            (found.withColumn(BATCH, F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(alerts))
            last = numbered.groupBy("sensor_id").agg(F.max(SEQ).alias("_last"))
            (numbered.join(last, "sensor_id").where(F.col(SEQ) > F.col("_last") - lookback).select(*columns)
             .write.mode("overwrite").parquet(f"{new}/judged"))
            waiting.where(~due).write.mode("overwrite").parquet(f"{new}/waiting")
            spark.range(1).select(F.lit(seen).cast("timestamp").alias("seen")).write.mode("overwrite").parquet(f"{new}/seen")

    query = (readings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
