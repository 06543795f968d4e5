"""Reports on sensors in the field: where they stood, how they agree, dry soil, and abnormal readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.moisture import dry_spells
from sensorlake.operators.moisture_forecast import moisture_forecast
from sensorlake.operators.placement import location_periods, neighbour_bias
from sensorlake.operators.seasonal import daily_cycle_anomalies
from sensorlake.operators.series import hourly_series
from sensorlake.plans import sql_fragments as Q
from sensorlake.plans.silver import DAILY_METRICS_SQL, RUN_DATE, clean_rows, daily_metrics, silver_to_sensor_readings

SERIES_MEASURES = ["temperature", "humidity", "soil_moisture"]


def sensor_location_history(spark: SparkSession, tables: str) -> DataFrame:
    """The periods in which each field sensor reported from each location."""
    return location_periods(silver_to_sensor_readings(spark, tables))


def colocated_sensor_bias(spark: SparkSession, tables: str) -> DataFrame:
    """How far each field sensor's temperature departs from its neighbours' in the same hour."""
    return neighbour_bias(silver_to_sensor_readings(spark, tables))


def irrigation_dry_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive days on which a location's soil moisture stayed below 40 percent."""
    return dry_spells(daily_metrics(spark, tables), 40.0)


def seasonal_temperature_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Readings far from their sensor's usual temperature at that time of day and season."""
    return daily_cycle_anomalies(clean_rows(spark, tables))


def hourly_location_series(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly temperature, humidity and soil moisture per location, gaps of up to six hours filled."""
    return hourly_series(clean_rows(spark, tables), SERIES_MEASURES)


def soil_moisture_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Each location's soil moisture in the week after the run date, and the days that need water."""
    return moisture_forecast(daily_metrics(spark, tables), dt.date.fromisoformat(RUN_DATE))


# Reference SQL (DuckDB) of the reports.

_KNOWN_HOURS = " UNION ALL ".join(
    f"""SELECT location, '{m}' AS measure, date_trunc('hour', event_time) AS hour, avg({m}) AS value, count({m}) AS readings
  FROM clean WHERE location IS NOT NULL AND {m} IS NOT NULL GROUP BY ALL""" for m in SERIES_MEASURES)

HOURLY_LOCATION_SERIES_SQL = f"""WITH {Q.CLEAN_CTE},
known AS ({_KNOWN_HOURS}),
spaced AS (SELECT *, date_diff('hour', hour, lead(hour) OVER s) AS gap, lead(value) OVER s AS next_value
           FROM known WINDOW s AS (PARTITION BY location, measure ORDER BY hour)),
steps AS (SELECT *, unnest(range(CASE WHEN gap <= 6 THEN gap ELSE 1 END)) AS step FROM spaced)
SELECT location, measure, hour + step * INTERVAL 1 HOUR AS hour_start,
       CASE WHEN step = 0 THEN value ELSE value + (next_value - value) * step / gap END AS value,
       CASE WHEN step = 0 THEN readings ELSE 0 END AS readings FROM steps"""

SENSOR_LOCATION_HISTORY_SQL = f"""WITH {Q.READINGS_CTE},
marked AS (SELECT *, lag(location) OVER s IS DISTINCT FROM location AS begins FROM incoming
           WHERE location IS NOT NULL WINDOW s AS (PARTITION BY sensor_id ORDER BY reading_timestamp)),
numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY sensor_id ORDER BY reading_timestamp) AS period FROM marked),
periods AS (SELECT sensor_id, any_value(location) AS location, min(reading_timestamp) AS valid_from, count(*) AS readings
            FROM numbered GROUP BY sensor_id, period),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY valid_from) AS valid_to FROM periods)
SELECT sensor_id, location, valid_from, valid_to, valid_to IS NULL AS is_current, readings FROM ended"""

COLOCATED_SENSOR_BIAS_SQL = f"""WITH {Q.READINGS_CTE},
r AS (SELECT sensor_id, location, date_trunc('hour', reading_timestamp) AS hour, temperature
      FROM incoming WHERE location IS NOT NULL AND temperature IS NOT NULL),
own AS (SELECT location, hour, sensor_id, avg(temperature) AS own_mean FROM r GROUP BY ALL),
cells AS (SELECT o.sensor_id, any_value(o.own_mean) - avg(r.temperature) AS difference
          FROM own o JOIN r ON r.location = o.location AND r.hour = o.hour AND r.sensor_id <> o.sensor_id
          GROUP BY o.location, o.hour, o.sensor_id)
SELECT sensor_id, count(*) AS compared_cells, avg(difference) AS mean_difference, max(abs(difference)) AS max_abs_difference
FROM cells GROUP BY sensor_id"""

IRRIGATION_DRY_SPELLS_SQL = f"""WITH m AS ({DAILY_METRICS_SQL}),
latest AS (SELECT location, max(metric_date) AS latest FROM m GROUP BY location),
dry AS (SELECT location, metric_date, avg_soil_moisture,
          metric_date - CAST(row_number() OVER (PARTITION BY location ORDER BY metric_date) AS INT) AS spell
        FROM m WHERE avg_soil_moisture < 40)
SELECT location, min(metric_date) AS start_date, max(metric_date) AS end_date, count(*) AS days,
       min(avg_soil_moisture) AS min_soil_moisture, max(metric_date) = any_value(latest) AS ongoing
FROM dry JOIN latest USING (location) GROUP BY location, spell"""
