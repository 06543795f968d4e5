"""Exports, partitioned stores, keyed loads, compaction and the warehouse load, with their laws."""

import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sensorlake.operators.readings import daily_metrics
from sensorlake.sources.stores import read_store, rewrite_partitions, write_partitions

EXPORT_SCHEMA = "sensor_id string, Temperature double, Humidity double, Rainfall double"


@pytest.fixture()
def writes(monkeypatch):
    """The paths of the Parquet writes that a test makes, in order."""
    paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, to, *args, **kw: paths.append(to) or write(self, to, *args, **kw))
    return paths


def test_partition_overwrite_replaces_only_incoming_days(spark, tmp):
    path = os.path.join(tmp, "by_day")
    first = spark.createDataFrame([("a", 1.0, "20260501"), ("b", 2.0, "20260502"), ("c", 3.0, None)],
                                  "id string, v double, date_key string")
    write_partitions(first, path, "date_key")
    write_partitions(first, path, "date_key")
    schema = first.schema
    assert sorted(read_store(spark, path, schema).collect(), key=repr) == sorted(first.collect(), key=repr)
    second = spark.createDataFrame([("z", 9.0, "20260502")], schema)
    write_partitions(second, path, "date_key")
    got = sorted(map(tuple, read_store(spark, path, schema).collect()), key=repr)
    assert got == sorted([("a", 1.0, "20260501"), ("z", 9.0, "20260502"), ("c", 3.0, None)], key=repr)
    assert read_store(spark, path, schema).schema["date_key"].dataType.simpleString() == "string"


def test_partitions_are_rewritten_from_their_own_rows_in_one_write(spark, tmp, writes):
    path, schema = os.path.join(tmp, "by_day"), "id string, v double, day date"
    one, two = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    rows = [("a", 1.0, one), ("a", 1.0, one), (None, None, one), ("b", 2.0, two), ("c", 3.0, None)]
    write_partitions(spark.createDataFrame(rows, schema), path, "day")
    untouched = os.listdir(os.path.join(path, f"day={two}"))
    stored = read_store(spark, path, schema)
    failing = F.when(F.col("id") == "c", F.raise_error(F.lit("made to fail"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="made to fail"):
        rewrite_partitions(path, stored.withColumn("id", failing), "day")
    assert sorted(map(tuple, read_store(spark, path, schema).collect()), key=repr) == sorted(rows, key=repr)

    writes.clear()
    rewrite_partitions(path, stored.where(F.col("day").isNull() | (F.col("day") == one)).withColumn("v", F.col("v") + 1), "day")
    got = sorted(map(tuple, read_store(spark, path, schema).collect()), key=repr)
    assert got == sorted([("a", 2.0, one), ("a", 2.0, one), (None, None, one), ("b", 2.0, two), ("c", 4.0, None)], key=repr)
    assert os.listdir(os.path.join(path, f"day={two}")) == untouched and writes == [path]


def _reading(sid, ts, temp, loc="P", day=dt.date(2026, 6, 1)):
    return (sid, ts, temp, 50.0, 40.0, loc, day)


def test_silver_of_empty_or_wholly_rejected_tables_is_empty(spark, tmp):
    from sensorlake.plans.silver import build_silver
    from sensorlake.schemas import FIELD_SCHEMA, PING_SCHEMA

    spark.createDataFrame([], FIELD_SCHEMA).write.parquet(f"{tmp}/field")
    nameless = tuple(None for _ in PING_SCHEMA.fields)
    for name, rows in (("none", []), ("rejected", [nameless, nameless])):
        spark.createDataFrame(rows, PING_SCHEMA).write.parquet(f"{tmp}/{name}")
        report = build_silver(spark, f"{tmp}/{name}", f"{tmp}/field", f"{tmp}/{name}_silver", f"{tmp}/{name}_quarantine")
        assert report.counts == {"raw": len(rows), "silver": 0, "rejected": len(rows), "removed_copies": 0}


def test_silver_build_writes_each_store_once_and_accounts_for_every_row(spark, tmp, writes):
    from sensorlake.plans.silver import build_silver, read_silver
    from sensorlake.schemas import FIELD_SCHEMA, PING_SCHEMA

    nan, time = float("nan"), "2026-05-01 00:00:00"
    pings = [("a", time, 1.5, *[None] * 8), ("a ", time, 1.5, nan, *[None] * 7), ("a", time, 2.5, *[None] * 8),
             (None, time, *[None] * 9), ("b", "junk", *[None] * 9), ("b", None, *[None] * 9), ("b", time, 99.0, *[None] * 8)]
    same_as_ping = {"sensor_id": "a", "timestamp": time, "temperature": 1.5}
    nameless = {"sensor_id": " ", "timestamp": time}
    field = [tuple(row.get(c) for c in FIELD_SCHEMA.fieldNames()) for row in (same_as_ping, nameless, nameless)]
    spark.createDataFrame(pings, PING_SCHEMA).write.parquet(f"{tmp}/pings")
    spark.createDataFrame(field, FIELD_SCHEMA).write.parquet(f"{tmp}/field")
    for _ in range(2):  # a second build changes nothing
        writes.clear()
        report = build_silver(spark, f"{tmp}/pings", f"{tmp}/field", f"{tmp}/silver", f"{tmp}/quarantine")
        assert writes == [f"{tmp}/silver", f"{tmp}/quarantine"]
        assert report.counts == {"raw": 10, "silver": 2, "rejected": 6, "removed_copies": 2}
        assert sorted((r.sensor_id, r.temperature) for r in read_silver(spark, f"{tmp}/silver").collect()) == [("a", 1.5), ("a", 2.5)]
        assert spark.read.parquet(f"{tmp}/quarantine").count() == 6
