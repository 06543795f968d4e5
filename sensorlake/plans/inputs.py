"""Shared inputs of the jobs, read lazily from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.gold import fact_sensor_readings
from sensorlake.session import table_path, use_utc


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables, name))


def bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze readings (``sensor_pings``), with their ``source_file``."""
    return table(spark, tables, "sensor_pings")


def field_readings(spark: SparkSession, tables: str) -> DataFrame:
    """README-shaped field readings (``field_pings``)."""
    return table(spark, tables, "field_pings")


def fact(spark: SparkSession, tables: str) -> DataFrame:
    """The reading fact over all of bronze, computed lazily."""
    return fact_sensor_readings(bronze(spark, tables))
