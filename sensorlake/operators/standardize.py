"""Timestamp standardization: both reading shapes mapped to one canonical shape.

Bronze readings (``event_time`` text, nine capitalised measures) and field
readings (ISO ``timestamp``, three measures, a location) share only the id.
Both are mapped to :data:`sensorlake.schemas.CANONICAL_SCHEMA` with a UTC
``event_time``; fields a shape lacks are NULL.  An explicit offset in the
text always wins; zone-less text is UTC.  Nothing is dropped or cleaned here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import parse_time
from sensorlake.schemas import CANONICAL_MEASURES, MEASURES

RAW_TIME = "raw_time"


def _canonical(df: DataFrame, time_col: str, measure_map: dict[str, str], location: bool,
               source: str, keep_raw_time: bool, carry: list[str] = ()) -> DataFrame:
    cols = [F.col("sensor_id").cast("string").alias("sensor_id"),
            parse_time(time_col).alias("event_time")]
    for m in CANONICAL_MEASURES:
        src = measure_map.get(m)
        cols.append((F.col(src) if src else F.lit(None)).cast("double").alias(m))
    cols.append((F.col("location") if location else F.lit(None)).cast("string").alias("location"))
    cols.append(F.lit(source).alias("source"))
    if keep_raw_time:
        cols.append(F.col(time_col).cast("string").alias(RAW_TIME))
    cols += [F.col(c) for c in carry]
    return df.select(*cols)


def standardize_bronze(bronze: DataFrame, keep_raw_time: bool = False, carry: list[str] = ()) -> DataFrame:
    """Bronze readings in the canonical shape, tagged ``source = 'sensor_pings'``.

    ``carry`` names bookkeeping columns (such as ``source_file``) kept at the end.
    """
    return _canonical(bronze, "event_time", {m.lower(): m for m in MEASURES}, False,
                      "sensor_pings", keep_raw_time, carry)


def standardize_field(field: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """Field readings in the canonical shape, tagged ``source = 'field_pings'``."""
    mapping = {"temperature": "temperature", "humidity": "humidity", "soil_moisture": "soil_moisture"}
    return _canonical(field, "timestamp", mapping, True, "field_pings", keep_raw_time)


def standardize_readings(bronze: DataFrame | None, field: DataFrame | None,
                         keep_raw_time: bool = False) -> DataFrame:
    """Union of both shapes in canonical form; either input may be omitted."""
    parts = []
    if bronze is not None:
        parts.append(standardize_bronze(bronze, keep_raw_time))
    if field is not None:
        parts.append(standardize_field(field, keep_raw_time))
    if not parts:
        raise ValueError("no readings given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
