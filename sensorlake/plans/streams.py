"""Streaming jobs over stored silver readings, plus the batch view of late drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.lateness import late_row_drops
from sensorlake.plans.inputs import table
from sensorlake.plans.readings import read_readings, save_readings
from sensorlake.plans.silver import (
    clean_bronze,
    clean_bronze_with_file,
    clean_located,
    clean_rows,
    save_silver,
    silver_to_sensor_readings,
)
from sensorlake.schemas import CANONICAL_MEASURES, CANONICAL_SCHEMA, SENSOR_READINGS_SCHEMA
from sensorlake.session import scratch_path
from sensorlake.sources.stores import read_store
from sensorlake.streaming.aggregates import run_to_parquet, stream_daily_metrics, stream_window_agg
from sensorlake.streaming.alerts import BATCH, alert_stream
from sensorlake.streaming.merge import upsert_stream
from sensorlake.streaming.status import read_status, status_stream
from sensorlake.plans import sql_fragments as Q
from sensorlake.plans.silver import DAILY_METRICS_SQL, RAINFALL_ANOMALY_ALERTS_SQL, SENSOR_HOURLY_WINDOW_AGG_SQL

# Readings of one sensor and time follow each other in this order.
ALERT_ORDER = ["event_time", *(m for m in CANONICAL_MEASURES if m != "soil_moisture")]
ALERT_SCHEMA = ("sensor_id string, event_time timestamp, rainfall double, hist_count bigint, "
                "hist_mean double, hist_stddev double, z_score double")


def _silver_stream(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    save_silver(rows, path)
    return spark.readStream.schema(CANONICAL_SCHEMA).parquet(path)


def stream_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly per-sensor aggregates of the clean bronze stream, emitted as windows close."""
    stream = _silver_stream(spark, clean_bronze(spark, tables), "silver_bronze")
    agg = stream_window_agg(stream, "1 hour", None, "10 minutes")
    out = scratch_path(spark, "window_metrics")
    run_to_parquet(agg, out, scratch_path(spark, "window_metrics_checkpoint"))
    return spark.read.schema(agg.schema).parquet(out)


def stream_daily_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily per-location metrics of the located silver stream, emitted as days close."""
    stream = _silver_stream(spark, clean_located(spark, tables), "silver_located")
    agg = stream_daily_metrics(stream, "10 minutes")
    out = scratch_path(spark, "daily_metrics_stream")
    run_to_parquet(agg, out, scratch_path(spark, "daily_metrics_checkpoint"))
    return spark.read.schema(agg.schema).parquet(out)


def stream_late_row_drops(spark: SparkSession, tables: str) -> DataFrame:
    """Clean bronze rows a per-file stream of hourly windows would drop as late."""
    return late_row_drops(clean_bronze_with_file(spark, tables), 600, "1 hour")


def stream_readings_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the stream of silver readings into the reading table batch by batch."""
    store = scratch_path(spark, "sensor_readings")
    save_readings(table(spark, tables, "warehouse_readings"), store)
    incoming_path = scratch_path(spark, "incoming_readings")
    silver_to_sensor_readings(spark, tables).write.parquet(incoming_path)
    incoming = spark.readStream.schema(SENSOR_READINGS_SCHEMA).parquet(incoming_path)
    upsert_stream(spark, incoming, store, scratch_path(spark, "upsert_checkpoint"))
    return read_readings(spark, store)


def stream_sensor_status(spark: SparkSession, tables: str) -> DataFrame:
    """The newest clean reading of every sensor, from the stream of silver readings."""
    status = scratch_path(spark, "sensor_status")
    status_stream(spark, _silver_stream(spark, clean_rows(spark, tables), "silver_status"), status,
                  scratch_path(spark, "sensor_status_checkpoint"))
    return read_status(spark, status)


def stream_rainfall_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Rainfall alerts raised while the clean bronze readings stream in."""
    alerts = scratch_path(spark, "rainfall_alerts")
    alert_stream(spark, _silver_stream(spark, clean_bronze(spark, tables), "silver_alerts"), alerts,
                 scratch_path(spark, "rainfall_alerts_state"), scratch_path(spark, "rainfall_alerts_checkpoint"), ALERT_ORDER)
    return read_store(spark, alerts, ALERT_SCHEMA).drop(BATCH)


# Reference SQL (DuckDB) of the stream jobs: what they emit once all input has arrived.

STREAM_WINDOW_METRICS_SQL = f"""WITH h AS ({SENSOR_HOURLY_WINDOW_AGG_SQL}),
{Q.CLEAN_CTE}
SELECT h.* FROM h WHERE window_end <= (SELECT max(event_time) FROM clean WHERE source = 'sensor_pings')
  - INTERVAL 10 MINUTE"""

STREAM_DAILY_METRICS_SQL = f"""WITH d AS ({DAILY_METRICS_SQL}),
{Q.CLEAN_CTE}
SELECT d.* FROM d WHERE CAST(metric_date + INTERVAL 1 DAY AS TIMESTAMP) <=
  (SELECT max(event_time) FROM clean WHERE location IS NOT NULL) - INTERVAL 10 MINUTE"""

STREAM_SENSOR_STATUS_SQL = f"""WITH {Q.CLEAN_CTE}
SELECT sensor_id, event_time, temperature, humidity, soil_moisture, location FROM clean
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, temperature ASC NULLS LAST,
  humidity ASC NULLS LAST, soil_moisture ASC NULLS LAST, location ASC NULLS LAST) = 1"""

STREAM_RAINFALL_ALERTS_SQL = f"""WITH a AS ({RAINFALL_ANOMALY_ALERTS_SQL}),
{Q.CLEAN_CTE}
SELECT a.* FROM a WHERE event_time <= (SELECT max(event_time) FROM clean WHERE source = 'sensor_pings') - INTERVAL 10 MINUTE"""

_ARRIVAL = ("CASE WHEN regexp_matches(source_file, '^sensor_ping_\\d{8}_\\d{6}_\\d{6}\\.json$') THEN "
            "try_strptime(regexp_extract(source_file, '(\\d{8}_\\d{6}_\\d{6})', 1), '%Y%m%d_%H%M%S_%f') END")

STREAM_LATE_ROW_DROPS_SQL = f"""WITH {Q.CHECKED_CTE},
rows AS (SELECT DISTINCT {Q.CANONICAL_SQL}, source_file FROM checked
         WHERE source = 'sensor_pings' AND len(failed_checks) = 0),
files AS (SELECT source_file, {_ARRIVAL} AS arrival_time, max(event_time) AS file_max FROM rows GROUP BY source_file),
marks AS (SELECT source_file, max(file_max) OVER (ORDER BY arrival_time ASC NULLS FIRST, source_file
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark FROM files)
SELECT r.source_file, r.sensor_id, r.event_time,
       time_bucket(INTERVAL 1 HOUR, r.event_time) + INTERVAL 1 HOUR AS window_end, m.watermark
FROM rows r JOIN marks m USING (source_file)
WHERE m.watermark IS NOT NULL AND time_bucket(INTERVAL 1 HOUR, r.event_time) + INTERVAL 1 HOUR <= m.watermark"""
