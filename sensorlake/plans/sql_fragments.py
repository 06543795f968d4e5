"""DuckDB SQL fragments shared by the reference SQL of the jobs.

Each job that SQL can state keeps a ``*_SQL`` constant beside its code; the
tests run it in DuckDB over the same Parquet tables (registered as views
under their table names) and compare results with the Spark job.
"""

from __future__ import annotations

# Reading-time text accepted by the jobs: date, optional space/T time with an
# optional fraction, optional Z or +hh:mm offset.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


def parse_time_sql(text: str) -> str:
    """SQL expression: the UTC timestamp of reading-time text, NULL when it does not parse."""
    t = f"trim({text})"
    return (
        f"(CASE WHEN NOT regexp_matches({t}, '{TIME_PATTERN}') THEN NULL "
        f"WHEN regexp_matches({t}, '{ZONE_PATTERN}') THEN timezone('UTC', try_cast({t} AS TIMESTAMPTZ)) "
        f"ELSE try_cast({t} AS TIMESTAMP) END)"
    )


def nan_null_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F\p{Zs}\x{85}\x{2028}\x{2029}]"


def trim_null_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
    return f"(CASE WHEN {t} = '' THEN NULL ELSE {t} END)"


MEASURES_SQL = "Temperature, Humidity, Rainfall, pH, EC, Solar_Radiation, Wind_Speed, NDVI, EVI"

FACT_CTE = f"""fact AS (
  SELECT sensor_id, {parse_time_sql('event_time')} AS event_time, {MEASURES_SQL},
         strftime({parse_time_sql('event_time')}, '%Y%m%d') AS date_key
  FROM sensor_pings)"""

CANONICAL_SQL = ("sensor_id, event_time, temperature, humidity, rainfall, ph, ec, solar_radiation, "
                 "wind_speed, ndvi, evi, soil_moisture, location")

STANDARDIZED_CTE = f"""std AS (
  SELECT CAST(sensor_id AS VARCHAR) AS sensor_id, {parse_time_sql('event_time')} AS event_time,
         Temperature AS temperature, Humidity AS humidity, Rainfall AS rainfall, pH AS ph, EC AS ec,
         Solar_Radiation AS solar_radiation, Wind_Speed AS wind_speed, NDVI AS ndvi, EVI AS evi,
         CAST(NULL AS DOUBLE) AS soil_moisture, CAST(NULL AS VARCHAR) AS location,
         'sensor_pings' AS source, event_time AS raw_time, source_file
  FROM sensor_pings
  UNION ALL
  SELECT CAST(sensor_id AS VARCHAR), {parse_time_sql('"timestamp"')}, temperature, humidity,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, soil_moisture, location,
         'field_pings', "timestamp", NULL
  FROM field_pings)"""

_BOUNDS = [("temperature", -50, 60), ("humidity", 0, 100), ("rainfall", 0, 1000), ("ph", 0, 14),
           ("ec", 0, 20), ("solar_radiation", 0, 1500), ("wind_speed", 0, 120), ("ndvi", -1, 1),
           ("evi", -1, 1), ("soil_moisture", 0, 100)]

_PREPARED_COLS = ", ".join(
    [f"{trim_null_sql('sensor_id')} AS sensor_id", "event_time"]
    + [f"{nan_null_sql(m)} AS {m}" for m, _, _ in _BOUNDS]
    + [f"{trim_null_sql('location')} AS location", "source", "raw_time", "source_file"]
)

_CHECKS = ", ".join(
    [
        "CASE WHEN sensor_id IS NULL THEN 'missing_sensor_id' END",
        "CASE WHEN raw_time IS NULL OR regexp_matches(raw_time, '^\\s*$') THEN 'missing_event_time' END",
        "CASE WHEN NOT (raw_time IS NULL OR regexp_matches(raw_time, '^\\s*$')) AND event_time IS NULL "
        "THEN 'bad_event_time' END",
        "CASE WHEN length(sensor_id) > 50 THEN 'sensor_id_too_long' END",
        "CASE WHEN length(location) > 100 THEN 'location_too_long' END",
    ]
    + [f"CASE WHEN {m} IS NOT NULL AND NOT ({m} BETWEEN {lo} AND {hi}) THEN 'range_{m}' END"
       for m, lo, hi in _BOUNDS]
)

CHECKED_CTE = f"""{STANDARDIZED_CTE},
prepared AS (SELECT {_PREPARED_COLS} FROM std),
checked AS (
  SELECT *, list_sort(list_filter([{_CHECKS}], lambda x: x IS NOT NULL)) AS failed_checks FROM prepared)"""

# Clean silver rows with their source: passed every check, copies collapsed per source.
CLEAN_CTE = f"""{CHECKED_CTE},
clean AS (SELECT DISTINCT {CANONICAL_SQL}, source FROM checked WHERE len(failed_checks) = 0)"""

READINGS_CTE = f"""{CLEAN_CTE},
ranked AS (
  SELECT sensor_id, CAST(timezone('UTC', CAST(event_time AS TIMESTAMPTZ)) AS TIMESTAMP) AS reading_timestamp,
         temperature, humidity, soil_moisture, location,
         row_number() OVER (PARTITION BY sensor_id, event_time
                            ORDER BY temperature ASC NULLS LAST, humidity ASC NULLS LAST,
                                     soil_moisture ASC NULLS LAST, location ASC NULLS LAST) AS rn
  FROM clean),
incoming AS (
  SELECT sensor_id, reading_timestamp, temperature, humidity, soil_moisture, location,
         DATE '2026-06-30' AS ingestion_date
  FROM ranked WHERE rn = 1)"""

METRICS_SELECT = """location, {date} AS metric_date, avg(temperature) AS avg_temperature,
  avg(humidity) AS avg_humidity, avg(soil_moisture) AS avg_soil_moisture,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  count(*) AS reading_count"""
