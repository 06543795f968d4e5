"""The newest reading of every sensor, kept current while readings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.operators.readings import newest_reading
from sensorlake.schemas import CANONICAL_SCHEMA
from sensorlake.sources.files import delete_own
from sensorlake.sources.versions import is_finished, newest_version, version_path

STATUS_COLUMNS = ["sensor_id", "event_time", "temperature", "humidity", "soil_moisture", "location"]
STATUS_SCHEMA = StructType([CANONICAL_SCHEMA[c] for c in STATUS_COLUMNS])


def status_stream(spark: SparkSession, readings: DataFrame, status: str, checkpoint: str) -> None:
    """Process all waiting readings and keep the table at ``status`` current after each batch.

    The stream's state holds one row per sensor, the newest by event time, so neither the
    order of arrival nor the split into batches matters and no reading is too late.  Each
    batch writes the table as a version of its own; a batch that is repeated after a failure finds it
    written.  The table belongs to this checkpoint: a new checkpoint needs a new folder.
    """
    own: list[str] = []

    def handle(table: DataFrame, batch: int) -> None:
        folder = version_path(status, batch)
        if is_finished(spark, folder):
            return
        table.select(*STATUS_COLUMNS).write.mode("overwrite").parquet(folder)
        own.append(folder)
        # Readers may still be on the version before this one.
        if len(own) > 2:
            delete_own(spark, own.pop(0))

    newest = newest_reading(readings.select(*STATUS_COLUMNS), ["sensor_id"], "event_time")
    query = (newest.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_status(spark: SparkSession, status: str) -> DataFrame:
    """The table after the last finished batch; empty before the first."""
    version = newest_version(spark, status)
    if version is None:
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.schema(STATUS_SCHEMA).parquet(version_path(status, version))
