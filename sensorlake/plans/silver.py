"""Jobs over the silver layer built from both raw reading tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import silver as S
from sensorlake.operators.approx import approx_median
from sensorlake.operators.nulls import forward_fill
from sensorlake.operators.outliers import zscore_outliers
from sensorlake.operators.readings import daily_metrics as metrics_of
from sensorlake.operators.readings import daily_trends, sensor_readings
from sensorlake.operators.standardize import standardize_field, standardize_readings
from sensorlake.operators.trends import (
    anomaly_alerts,
    daily_mean,
    historical_trend,
    reporting_gaps,
)
from sensorlake.operators.windows import sensor_window_agg, sliding_summary
from sensorlake.plans.inputs import bronze, field_readings
from sensorlake.session import scratch_path, table_path, use_utc
from sensorlake.sources.stores import dealt_by, write_partitions
from sensorlake.schemas import CANONICAL_COLUMNS, CANONICAL_MEASURES, CANONICAL_SCHEMA
from sensorlake.plans import sql_fragments as Q

SOURCES = ["sensor_pings", "field_pings"]
# Run date stamped on reading-table loads and the "as of" date of weekly trends.
RUN_DATE = "2026-06-30"


def checked(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared canonical rows of both raw tables with their failed checks."""
    return S.validated(bronze(spark, tables), field_readings(spark, tables))


def clean_with_source(spark: SparkSession, tables: str) -> DataFrame:
    return S.silver_with_source(checked(spark, tables))


def clean_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows that came from the bronze readings."""
    return clean_with_source(spark, tables).where(F.col("source") == "sensor_pings").drop("source")


def clean_located(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of both tables that carry a location."""
    return clean_with_source(spark, tables).where(F.col("location").isNotNull()).drop("source")


def standardize_both_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Both raw shapes mapped to the canonical reading shape with a UTC time."""
    return standardize_readings(bronze(spark, tables), field_readings(spark, tables))


def raw_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Build silver from both raw tables into a store; return the stored clean rows.

    Clean rows are stored by reading day, rejected rows quarantined with
    their failed checks, and every input row is accounted for.
    """
    store = scratch_path(spark, "silver_build")
    build_silver(spark, table_path(tables, "sensor_pings"), table_path(tables, "field_pings"),
                 f"{store}/silver", f"{store}/quarantine")
    return read_silver(spark, f"{store}/silver")


def clean_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The clean silver rows of both raw tables, computed lazily (no store)."""
    return S.silver_rows(checked(spark, tables))


def silver_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine: every raw row failing validation, with its failed checks."""
    return S.rejected_rows(checked(spark, tables))


def validation_error_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows failing each validation check, per source table."""
    return S.error_summary(checked(spark, tables))


def silver_row_accounting(spark: SparkSession, tables: str) -> DataFrame:
    """Per source: input rows split into clean, rejected and removed copies."""
    return S.row_accounting(checked(spark, tables), SOURCES)


def silver_to_sensor_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed warehouse reading table built from silver, stamped with the run date."""
    return sensor_readings(clean_rows(spark, tables), RUN_DATE)


def daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Daily per-location metrics over the located silver rows."""
    return metrics_of(clean_located(spark, tables), "event_time")


def daily_trends_last_week(spark: SparkSession, tables: str) -> DataFrame:
    """Average temperature and soil moisture per location for the week through the run date."""
    return daily_trends(daily_metrics(spark, tables), RUN_DATE, 7)


def location_historical_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares temperature trend per location from its daily mean temperature."""
    return historical_trend(daily_metrics(spark, tables), "location", "metric_date", "avg_temperature")


def historical_trend_by_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares temperature trend per bronze sensor from its daily mean temperature."""
    daily = daily_mean(clean_bronze(spark, tables), "sensor_id", "temperature")
    return historical_trend(daily, "sensor_id", "day", "temperature")


def multi_location_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Sensors reporting under more than one location, with the sorted locations."""
    pairs = clean_located(spark, tables).select("sensor_id", "location").distinct()
    return (
        pairs.groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("location_count"), F.array_sort(F.collect_list("location")).alias("locations"))
        .where(F.col("location_count") >= 2)
    )


def approx_location_median_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median temperature per location and UTC day, with exact counts."""
    located = clean_located(spark, tables).withColumn("metric_date", F.to_date("event_time"))
    return approx_median(located, ["location", "metric_date"], "temperature")


def zscore_outliers_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Located readings more than three sample deviations from their location's mean."""
    out = zscore_outliers(clean_located(spark, tables), "temperature", "location", 3.0)
    return out.select("sensor_id", "event_time", "location", "temperature",
                      "mean_temperature", "stddev_temperature")


def sensor_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per bronze sensor: first and last reading, reading count and active days."""
    return clean_bronze(spark, tables).groupBy("sensor_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("reading_count"),
        F.count_distinct(F.to_date("event_time")).alias("active_days"),
    )


def sensor_hourly_window_agg(spark: SparkSession, tables: str) -> DataFrame:
    """Per bronze sensor and tumbling hour: count and mean, min and max of each measure."""
    return sensor_window_agg(clean_bronze(spark, tables), "1 hour")


def sensor_sliding_window_agg(spark: SparkSession, tables: str) -> DataFrame:
    """Per bronze sensor, one-hour windows sliding every fifteen minutes."""
    return sliding_summary(clean_bronze(spark, tables), "1 hour", "15 minutes")


def rainfall_anomaly_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Readings whose rainfall departs > 3 deviations from the sensor's 20 preceding readings."""
    order = ["event_time"] + [m for m in CANONICAL_MEASURES if m != "soil_moisture"]
    alerts = anomaly_alerts(clean_bronze(spark, tables), "rainfall", order, "sensor_id", 20, 5, 3.0)
    return alerts.select("sensor_id", "event_time", "rainfall", "hist_count", "hist_mean",
                         "hist_stddev", "z_score")


def sensor_reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Periods over six hours in which a bronze sensor sent no valid reading."""
    return reporting_gaps(clean_bronze(spark, tables), "sensor_id", "event_time", 6 * 3600)


def forward_fill_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Field readings with gaps filled from the sensor's last earlier known value."""
    std = standardize_field(field_readings(spark, tables))
    measures = ["temperature", "humidity", "soil_moisture"]
    rows = (
        std.select("sensor_id", "event_time", *measures, "location")
        .withColumns({m: F.when(~F.isnan(m), F.col(m)) for m in measures})
        .where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .distinct()
    )
    return forward_fill(rows, measures, "sensor_id", ["event_time", *measures, "location"])




def save_silver(clean: DataFrame, path: str, fmt: str = "parquet", written: Observation | None = None) -> None:
    """Store silver rows partitioned by UTC reading day, replacing the days written.

    ``fmt`` is ``parquet`` (default) or ``csv`` (with a header, NULL as an
    empty field) for consumers that take text files.  ``written`` observes
    the number of ``rows`` written.
    """
    from sensorlake.sources.exports import CSV_WRITE_OPTIONS

    rows = clean.withColumn("reading_day", F.to_date("event_time"))
    if fmt == "parquet":
        write_partitions(rows, path, "reading_day", written)
    elif fmt == "csv":
        (dealt_by(rows, "reading_day", written).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**CSV_WRITE_OPTIONS).partitionBy("reading_day").csv(path))
    else:
        raise ValueError(f"unknown silver format {fmt!r}")


def clean_bronze_with_file(spark: SparkSession, tables: str) -> DataFrame:
    """Clean bronze rows with the landing file they came from; copies within a file collapsed."""
    checked = S.validated_bronze_with_file(bronze(spark, tables))
    return checked.where(~S.is_rejected()).select(*CANONICAL_COLUMNS, "source_file").distinct()


# Reference SQL (DuckDB) of the silver jobs.

_BRONZE_MEASURES = "temperature, humidity, rainfall, ph, ec, solar_radiation, wind_speed, ndvi, evi"

STANDARDIZE_BOTH_SHAPES_SQL = f"""WITH {Q.STANDARDIZED_CTE}
SELECT {Q.CANONICAL_SQL}, source FROM std"""

RAW_TO_SILVER_SQL = f"WITH {Q.CLEAN_CTE} SELECT DISTINCT {Q.CANONICAL_SQL} FROM clean"

SILVER_REJECTS_SQL = f"""WITH {Q.CHECKED_CTE}
SELECT {Q.CANONICAL_SQL}, source, failed_checks FROM checked WHERE len(failed_checks) > 0"""

VALIDATION_ERROR_SUMMARY_SQL = f"""WITH {Q.CHECKED_CTE}
SELECT source, c AS "check", count(*) AS failing_rows
FROM (SELECT source, unnest(failed_checks) AS c FROM checked) GROUP BY source, c"""

SILVER_ROW_ACCOUNTING_SQL = f"""WITH {Q.CHECKED_CTE},
totals AS (SELECT source, count(*) AS input_rows, count_if(len(failed_checks) > 0) AS rejected_rows
           FROM checked GROUP BY source),
groups AS (SELECT source, count(*) AS clean_rows, sum(n) AS kept FROM (
             SELECT source, count(*) AS n FROM checked WHERE len(failed_checks) = 0
             GROUP BY source, {Q.CANONICAL_SQL}) GROUP BY source),
src AS (SELECT * FROM (VALUES ('sensor_pings'), ('field_pings')) t(source))
SELECT src.source, coalesce(input_rows, 0) AS input_rows, coalesce(clean_rows, 0) AS clean_rows,
       coalesce(rejected_rows, 0) AS rejected_rows, coalesce(kept, 0) - coalesce(clean_rows, 0) AS removed_copies
FROM src LEFT JOIN totals USING (source) LEFT JOIN groups USING (source)"""

SILVER_TO_SENSOR_READINGS_SQL = f"WITH {Q.READINGS_CTE} SELECT * FROM incoming"

DAILY_METRICS_SQL = f"""WITH {Q.CLEAN_CTE}
SELECT {Q.METRICS_SELECT.format(date="CAST(event_time AS DATE)")}
FROM clean WHERE location IS NOT NULL GROUP BY location, CAST(event_time AS DATE)"""

DAILY_TRENDS_LAST_WEEK_SQL = f"""WITH m AS ({DAILY_METRICS_SQL})
SELECT location, metric_date, avg_temperature, avg_soil_moisture FROM m
WHERE metric_date >= DATE '2026-06-30' - INTERVAL 7 DAY ORDER BY location, metric_date"""

_TREND = """count(*) AS days,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope_per_day,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_r2(y, x) END AS r2"""

LOCATION_HISTORICAL_TREND_SQL = f"""WITH m AS ({DAILY_METRICS_SQL}),
p AS (SELECT location, CAST(metric_date - DATE '1970-01-01' AS DOUBLE) AS x, avg_temperature AS y
      FROM m WHERE avg_temperature IS NOT NULL)
SELECT location, {_TREND} FROM p GROUP BY location"""

HISTORICAL_TREND_BY_SENSOR_SQL = f"""WITH {Q.CLEAN_CTE},
d AS (SELECT sensor_id, CAST(event_time AS DATE) AS day, avg(temperature) AS y FROM clean
      WHERE source = 'sensor_pings' AND temperature IS NOT NULL GROUP BY sensor_id, CAST(event_time AS DATE)),
p AS (SELECT sensor_id, CAST(day - DATE '1970-01-01' AS DOUBLE) AS x, y FROM d)
SELECT sensor_id, {_TREND} FROM p GROUP BY sensor_id"""

MULTI_LOCATION_SENSORS_SQL = f"""WITH {Q.CLEAN_CTE}
SELECT sensor_id, count(DISTINCT location) AS location_count, list_sort(list(DISTINCT location)) AS locations
FROM clean WHERE location IS NOT NULL GROUP BY sensor_id HAVING count(DISTINCT location) >= 2"""

ZSCORE_OUTLIERS_BY_LOCATION_SQL = f"""WITH {Q.CLEAN_CTE},
v AS (SELECT * FROM clean WHERE location IS NOT NULL AND temperature IS NOT NULL),
s AS (SELECT location, avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature
      FROM v GROUP BY location)
SELECT v.sensor_id, v.event_time, v.location, v.temperature, s.mean_temperature, s.stddev_temperature
FROM v JOIN s USING (location)
WHERE s.stddev_temperature > 0 AND abs(v.temperature - s.mean_temperature) > 3 * s.stddev_temperature"""

SENSOR_ACTIVITY_SUMMARY_SQL = f"""WITH {Q.CLEAN_CTE}
SELECT sensor_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS reading_count,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM clean WHERE source = 'sensor_pings' GROUP BY sensor_id"""

SENSOR_HOURLY_WINDOW_AGG_SQL = f"""WITH {Q.CLEAN_CTE}
SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS reading_count,
       {', '.join(f'avg({m}) AS avg_{m}, min({m}) AS min_{m}, max({m}) AS max_{m}' for m in _BRONZE_MEASURES.split(', '))}
FROM clean WHERE source = 'sensor_pings' GROUP BY ALL"""

SENSOR_SLIDING_WINDOW_AGG_SQL = f"""WITH {Q.CLEAN_CTE},
w AS (SELECT c.*, time_bucket(INTERVAL 15 MINUTE, event_time) - k * INTERVAL 15 MINUTE AS window_start
      FROM clean c, range(4) r(k) WHERE source = 'sensor_pings')
SELECT sensor_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS reading_count,
       avg(temperature) AS avg_temperature, avg(rainfall) AS avg_rainfall, max(rainfall) AS max_rainfall
FROM w GROUP BY sensor_id, window_start"""

RAINFALL_ANOMALY_ALERTS_SQL = f"""WITH {Q.CLEAN_CTE},
h AS (SELECT sensor_id, event_time, rainfall,
        count(rainfall) OVER w AS hist_count, avg(rainfall) OVER w AS hist_mean,
        stddev_samp(rainfall) OVER w AS hist_stddev
      FROM clean WHERE source = 'sensor_pings'
      WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time ASC NULLS LAST,
        {', '.join(f'{m} ASC NULLS LAST' for m in _BRONZE_MEASURES.split(', '))}
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT sensor_id, event_time, rainfall, hist_count, hist_mean, hist_stddev,
       (rainfall - hist_mean) / hist_stddev AS z_score
FROM h WHERE rainfall IS NOT NULL AND hist_count >= 5 AND hist_stddev > 0
  AND abs(rainfall - hist_mean) > 3 * hist_stddev"""

SENSOR_REPORTING_GAPS_SQL = f"""WITH {Q.CLEAN_CTE},
t AS (SELECT DISTINCT sensor_id, event_time FROM clean WHERE source = 'sensor_pings'),
g AS (SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start,
             event_time AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end, epoch(gap_end) - epoch(gap_start) AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 21600"""

FORWARD_FILL_MEASURES_SQL = f"""WITH {Q.STANDARDIZED_CTE},
r AS (SELECT DISTINCT sensor_id, event_time, {Q.nan_null_sql('temperature')} AS temperature,
        {Q.nan_null_sql('humidity')} AS humidity, {Q.nan_null_sql('soil_moisture')} AS soil_moisture, location
      FROM std WHERE source = 'field_pings' AND sensor_id IS NOT NULL AND event_time IS NOT NULL)
SELECT sensor_id, event_time,
  last_value(temperature IGNORE NULLS) OVER w AS temperature,
  last_value(humidity IGNORE NULLS) OVER w AS humidity,
  last_value(soil_moisture IGNORE NULLS) OVER w AS soil_moisture, location
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time ASC NULLS LAST, temperature ASC NULLS LAST,
  humidity ASC NULLS LAST, soil_moisture ASC NULLS LAST, location ASC NULLS LAST
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def sensor_health_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per source table, sensor and day: rows received, rejected and out of range."""
    return S.sensor_health(checked(spark, tables))


SENSOR_HEALTH_DAILY_SQL = f"""WITH {Q.CHECKED_CTE}
SELECT source, sensor_id, CAST(event_time AS DATE) AS day, count(*) AS "rows",
       count_if(len(failed_checks) > 0) AS rejected_rows,
       count_if(len(list_filter(failed_checks, lambda c: starts_with(c, 'range_'))) > 0) AS out_of_range_rows,
       count_if(len(failed_checks) > 0) / count(*) AS rejected_share
FROM checked GROUP BY source, sensor_id, CAST(event_time AS DATE)"""


@dataclass
class SilverReport:
    """Row accounting of one silver build."""

    counts: dict[str, int] = field(default_factory=dict)


def build_silver(spark: SparkSession, bronze_path: str, field_path: str, silver_path: str,
                 quarantine_path: str) -> SilverReport:
    """Build silver from both raw tables: store clean rows by reading day, quarantine the rest.

    Rejected rows are written with their failed checks (the quarantine is
    replaced); clean rows replace their reading days in the silver store.
    The counts account for every input row: raw = silver + rejected +
    removed copies.
    """
    use_utc(spark)
    tables = [spark.read.parquet(p) for p in (bronze_path, field_path)]
    # Validated once for each store: reading the raw tables twice costs less than keeping all validated rows.
    checked = S.validated(*tables)
    # Rows are counted as they pass, so that nothing is read again for the report.
    received, stored = Observation("received"), Observation("silver")
    save_silver(S.silver_rows(checked), silver_path, written=stored)
    counted = checked.observe(received, F.count(F.lit(1)).alias("rows"))
    S.rejected_rows(counted).write.mode("overwrite").parquet(quarantine_path)
    raw, silver = (int(seen.get.get("rows", 0)) for seen in (received, stored))
    rejected = spark.read.parquet(quarantine_path).count()
    return SilverReport({"raw": raw, "silver": silver, "rejected": rejected,
                         "removed_copies": raw - silver - rejected})


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver rows of a store, canonical columns in order."""
    return spark.read.schema(CANONICAL_SCHEMA).parquet(path).select(*CANONICAL_SCHEMA.fieldNames())
