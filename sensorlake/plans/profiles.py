"""Stored data-quality profiles of bronze, one per arrival day, from which any period is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import arrival_time_from_name
from sensorlake.operators.profiles import PROFILE, column_profiles, merged_profiles, profile_report
from sensorlake.plans.inputs import bronze
from sensorlake.schemas import PING_SCHEMA
from sensorlake.session import scratch_path
from sensorlake.sources.stores import read_store, rewrite_partitions, staged

DAY = "arrival_day"
STORE_SCHEMA = f"{PROFILE}, {DAY} date"


def add_to_profiles(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Profile new bronze rows and merge them into the stored profiles of their arrival days.

    ``rows`` carry their landing file's name in ``source_file``; earlier files are not read again.
    """
    arrived = rows.withColumn(DAY, F.to_date(arrival_time_from_name("source_file")))
    with staged(column_profiles(arrived, DAY, PING_SCHEMA.fieldNames()), "new_profiles") as new:
        days = new.select(F.col(DAY).alias("touched")).distinct()
        stored = read_store(spark, store, STORE_SCHEMA)
        same = stored.join(F.broadcast(days), F.col(DAY).eqNullSafe(F.col("touched")), "left_semi")  # a row per day
        rewrite_partitions(store, merged_profiles(same.unionByName(new), DAY), DAY)


def profiles_between(spark: SparkSession, store: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Report on all files that arrived from ``first`` to ``last``, from stored profiles alone."""
    rows = read_store(spark, store, STORE_SCHEMA)
    if first:
        rows = rows.where(F.col(DAY) >= F.lit(first).cast("date"))
    if last:
        rows = rows.where(F.col(DAY) <= F.lit(last).cast("date"))
    return profile_report(merged_profiles(rows, F.lit("all").alias("period"))).drop("period")


def monthly_profiles(spark: SparkSession, store: str) -> DataFrame:
    """Report per arrival month (its first day; NULL for files without an arrival time)."""
    month = F.trunc(DAY, "month").alias("arrival_month")
    return profile_report(merged_profiles(read_store(spark, store, STORE_SCHEMA), month))


def bronze_quality_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Profile bronze by arrival day into a store, and report on each month from it."""
    store = scratch_path(spark, "quality_profiles")
    add_to_profiles(spark, bronze(spark, tables), store)
    return monthly_profiles(spark, store)
