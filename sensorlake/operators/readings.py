"""The keyed warehouse reading table and its daily per-location metrics.

The reading table holds one row per ``(sensor_id, reading_timestamp)``.
Loads into it never create duplicate keys: ``keep`` inserts only new keys,
``replace`` lets each incoming row win over whatever the table held.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import READING_KEY, SENSOR_READINGS_SCHEMA

READING_COLUMNS = SENSOR_READINGS_SCHEMA.fieldNames()
# Among rows sharing a key, the kept row is the smallest of these, NULLs last.
KEY_TIEBREAK = ["temperature", "humidity", "soil_moisture", "location"]


def _nulls_last_struct(cols: list[str]) -> Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c)]
    return F.struct(*parts)


def one_row_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the smallest by ``order`` ascending, NULLs last.

    Runs as a grouped ``min`` over a struct, so it aggregates map-side before
    the shuffle and never sorts a whole key group, even for a hot key.
    """
    rest = [c for c in df.columns if c not in keys]
    extra = [c for c in rest if c not in order]
    best = F.min(F.struct(_nulls_last_struct(order).alias("o"), F.struct(*rest).alias("r")))
    return (
        df.groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, *[F.col(f"_best.r.{c}").alias(c) for c in order + extra])
        .select(*df.columns)
    )


def newest_reading(df: DataFrame, keys: list[str], time_col: str, order: list[str] = KEY_TIEBREAK) -> DataFrame:
    """The row of each key with the greatest time; of several the smallest by ``order``, NULLs last."""
    aged = df.withColumn("_age", -F.unix_micros(time_col))
    return one_row_per_key(aged, keys, ["_age", *order]).drop("_age")


def newest_load_per_key(readings: DataFrame, keys: list[str] = READING_KEY) -> DataFrame:
    """One row per key: that with the newest ingestion date, of several the smallest by its values."""
    aged = readings.withColumn("_age", -F.datediff("ingestion_date", F.lit("1970-01-01").cast("date")))
    return one_row_per_key(aged, keys, ["_age", *KEY_TIEBREAK]).drop("_age")


def differences(expected: DataFrame, actual: DataFrame, keys: list[str] = READING_KEY, values: list[str] = KEY_TIEBREAK) -> DataFrame:
    """Keys on which two tables disagree: ``missing`` from ``actual``, ``unexpected`` in it, or ``changed`` there.

    Both tables have one row per key.  ``changed_columns`` names the values that differ, sorted, and is empty
    for other statuses.  NULL equals only NULL and NaN only NaN.
    """
    sides = [df.select(*keys, F.struct(*values).alias(name)) for name, df in (("expected", expected), ("actual", actual))]
    # Stacking both sides and grouping by key matches NULL keys too.
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(
        F.max("expected").alias("expected"), F.max("actual").alias("actual"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"expected.{c}").eqNullSafe(F.col(f"actual.{c}")), F.lit(c)) for c in sorted(values))))
    status = F.when(F.col("actual").isNull(), "missing").when(F.col("expected").isNull(), "unexpected").otherwise("changed")
    return rows.select(
        *keys, status.alias("status"), F.when(status == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where((F.col("status") != "changed") | (F.size("changed_columns") > 0))


def sensor_readings(silver: DataFrame, ingestion_date: dt.date | str) -> DataFrame:
    """Build the reading table from silver, stamped with the ingestion date.

    ``reading_timestamp`` is the UTC reading time as a zone-less timestamp.
    Bronze-only measures are dropped.
    """
    d = F.lit(str(ingestion_date)).cast("date")
    rows = silver.select(
        "sensor_id",
        F.col("event_time").cast("timestamp_ntz").alias("reading_timestamp"),
        "temperature",
        "humidity",
        "soil_moisture",
        "location",
    )
    return one_row_per_key(rows, READING_KEY, KEY_TIEBREAK).withColumn("ingestion_date", d)


def _key_match(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> Column:
    return F.expr(" AND ".join(f"e.`{k}` <=> i.`{k}`" for k in keys))


def new_keys_only(existing: DataFrame, incoming: DataFrame, keys: list[str] = READING_KEY) -> DataFrame:
    """Incoming rows whose key is absent from ``existing`` (NULL equals NULL)."""
    return incoming.alias("i").join(
        existing.select(*keys).alias("e"), _key_match(existing, incoming, keys), "left_anti"
    )


def untouched_rows(existing: DataFrame, incoming: DataFrame, keys: list[str] = READING_KEY) -> DataFrame:
    """Existing rows whose key does not occur in ``incoming``, copies kept."""
    return existing.alias("e").join(
        incoming.select(*keys).alias("i"), _key_match(existing, incoming, keys), "left_anti"
    ).select(*existing.columns)


def incremental_load(existing: DataFrame, incoming: DataFrame, keys: list[str] = READING_KEY) -> DataFrame:
    """The table after inserting only incoming rows with new keys."""
    return existing.unionByName(new_keys_only(existing, incoming, keys).select(*existing.columns))


def upsert_replace(existing: DataFrame, incoming: DataFrame, keys: list[str] = READING_KEY) -> DataFrame:
    """The table after a merge in which each incoming row replaces its key."""
    return untouched_rows(existing, incoming, keys).unionByName(incoming.select(*existing.columns))


def daily_metrics(readings: DataFrame, time_col: str = "reading_timestamp") -> DataFrame:
    """Per ``(location, metric_date)``: averages, temperature range and row count.

    Averages and extremes cover non-NULL values; ``reading_count`` counts every
    row of the group.  Rows without a location are left out.
    """
    return (
        readings.where(F.col("location").isNotNull())
        .groupBy("location", F.to_date(time_col).alias("metric_date"))
        .agg(
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
            F.avg("soil_moisture").alias("avg_soil_moisture"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.count(F.lit(1)).alias("reading_count"),
        )
    )


def daily_trends(metrics: DataFrame, as_of: dt.date | str | None = None, days: int = 7) -> DataFrame:
    """Average temperature and soil moisture from ``as_of - days`` on, sorted.

    The bound is inclusive and there is no upper bound.  ``as_of`` defaults
    to today.
    """
    bound = F.date_sub(F.lit(str(as_of)).cast("date") if as_of else F.current_date(), days)
    return (
        metrics.where(F.col("metric_date") >= bound)
        .select("location", "metric_date", "avg_temperature", "avg_soil_moisture")
        .orderBy("location", "metric_date")
    )


def latest_readings(readings: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` readings; ties broken by the other columns, NULLs last."""
    order = [F.col("reading_timestamp").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in readings.columns if c != "reading_timestamp"
    ]
    return readings.orderBy(*order).limit(n)


def incremental_upsert(existing: DataFrame, incoming: DataFrame, keys: list[str] = READING_KEY,
                       on_match: str = "keep") -> DataFrame:
    """Load without duplicate keys: ``keep`` inserts new keys only, ``replace`` lets incoming win."""
    if on_match == "keep":
        return incremental_load(existing, incoming, keys)
    if on_match == "replace":
        return upsert_replace(existing, incoming, keys)
    raise ValueError(f"unknown on_match {on_match!r}")
