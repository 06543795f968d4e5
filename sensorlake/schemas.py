"""Schemas, column names and plausibility bounds shared by all jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The nine measures of a bronze reading, in their declared order and spelling.
MEASURES = [
    "Temperature",
    "Humidity",
    "Rainfall",
    "pH",
    "EC",
    "Solar_Radiation",
    "Wind_Speed",
    "NDVI",
    "EVI",
]

# The fixed eleven-field landing/bronze schema: id, raw time text, nine measures.
PING_SCHEMA = StructType(
    [StructField("sensor_id", StringType()), StructField("event_time", StringType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)

# Field devices report this shape: an ISO time, three measures and a location.
FIELD_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("temperature", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("soil_moisture", DoubleType()),
        StructField("location", StringType()),
    ]
)

# Canonical measure names: the bronze measures lower-cased, plus soil moisture.
CANONICAL_MEASURES = [m.lower() for m in MEASURES] + ["soil_moisture"]

# One reading shape for both device types; event_time is a UTC timestamp.
CANONICAL_SCHEMA = StructType(
    [StructField("sensor_id", StringType()), StructField("event_time", TimestampType())]
    + [StructField(m, DoubleType()) for m in CANONICAL_MEASURES]
    + [StructField("location", StringType())]
)
CANONICAL_COLUMNS = CANONICAL_SCHEMA.fieldNames()

# Inclusive plausible physical ranges of the canonical measures.
BOUNDS = {
    "temperature": (-50.0, 60.0),
    "humidity": (0.0, 100.0),
    "rainfall": (0.0, 1000.0),
    "ph": (0.0, 14.0),
    "ec": (0.0, 20.0),
    "solar_radiation": (0.0, 1500.0),
    "wind_speed": (0.0, 120.0),
    "ndvi": (-1.0, 1.0),
    "evi": (-1.0, 1.0),
    "soil_moisture": (0.0, 100.0),
}

# The same bounds under the bronze spelling (soil moisture is not a bronze measure).
BRONZE_BOUNDS = {m: BOUNDS[m.lower()] for m in MEASURES}

# Longest accepted identifier and location, as declared by the warehouse DDL.
MAX_SENSOR_ID_LENGTH = 50
MAX_LOCATION_LENGTH = 100

# The keyed warehouse reading table.
SENSOR_READINGS_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("reading_timestamp", TimestampNTZType()),
        StructField("temperature", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("soil_moisture", DoubleType()),
        StructField("location", StringType()),
        StructField("ingestion_date", DateType()),
    ]
)
READING_KEY = ["sensor_id", "reading_timestamp"]

# The daily per-location metrics table.
DAILY_METRICS_SCHEMA = StructType(
    [
        StructField("location", StringType()),
        StructField("metric_date", DateType()),
        StructField("avg_temperature", DoubleType()),
        StructField("avg_humidity", DoubleType()),
        StructField("avg_soil_moisture", DoubleType()),
        StructField("min_temperature", DoubleType()),
        StructField("max_temperature", DoubleType()),
        StructField("reading_count", LongType()),
    ]
)

# Columns of the warehouse export and of the SENSOR_DATA table.
EXPORT_COLUMNS = ["sensor_id", "Temperature", "Humidity", "Rainfall"]
