"""Time parsing, the fact and dimension, header handling, cleaning and keyed operations."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.times import arrival_time_from_name, parse_time
from sensorlake.operators.outliers import flag_range, iqr_outliers, zscore_outliers
from sensorlake.operators.readings import daily_trends, one_row_per_key
from sensorlake.operators.silver import silver_readings
from sensorlake.schemas import FIELD_SCHEMA, MEASURES, PING_SCHEMA


def ping(sensor="S1", time="2026-05-07 14:10:08", **measures):
    return tuple([sensor, time] + [measures.get(m) for m in MEASURES])


def test_time_parsing(spark):
    texts = ["2026-05-07 14:10:08", " 2026-05-07T14:10:08Z ", "2024-05-10T23:30:00-02:00", "2026-04-09",
             "2026-04-30 13:00:16.250", "junk", "2026-02-30 00:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_time("t").alias("p")).collect()]
    assert got[0] == got[1] == dt.datetime(2026, 5, 7, 14, 10, 8)
    assert got[2] == dt.datetime(2024, 5, 11, 1, 30)
    assert got[3] == dt.datetime(2026, 4, 9)
    assert got[4] == dt.datetime(2026, 4, 30, 13, 0, 16, 250000)
    assert got[5:] == [None] * 4


def test_arrival_time_from_file_name(spark):
    df = spark.createDataFrame([("sensor_ping_20260507_141008_632468.json",), ("other.json",),
                                ("sensor_ping_20260507_141008_632468_retry.json",)], "n string")
    got = [r.a for r in df.select(arrival_time_from_name("n").alias("a")).collect()]
    assert got == [dt.datetime(2026, 5, 7, 14, 10, 8, 632468), None, None]


def test_one_row_per_key_keeps_smallest_nulls_last(spark):
    rows = [("k", 3.0, "b"), ("k", None, "a"), ("k", 1.0, "z"), ("k", 1.0, "c"), ("k", 2.0, None)]
    df = spark.createDataFrame(rows, "key string, v double, w string")
    assert one_row_per_key(df, ["key"], ["v", "w"]).collect() == [("k", 1.0, "c")]
    assert df.distinct().count() == 5


def test_outlier_flags(spark):
    df = spark.createDataFrame([ping(Temperature=61.0, Humidity=float("nan"), pH=14.0), ping()], PING_SCHEMA)
    r = flag_range(df).collect()
    assert r[0].Temperature_out_of_range and not r[0].Humidity_out_of_range and not r[0].pH_out_of_range
    assert not any(r[1][f"{m}_out_of_range"] for m in MEASURES)
    vals = spark.createDataFrame([("s", float(v)) for v in [1, 2, 3, 4, 100]] + [("s", None), ("c", 5.0)],
                                 "sensor_id string, Rainfall double")
    out = iqr_outliers(vals, "Rainfall", "sensor_id").collect()
    assert [(r.Rainfall, r.q1, r.q3) for r in out] == [(100.0, 2.0, 4.0)]
    const = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0)], "location string, temperature double")
    assert zscore_outliers(const, "temperature", "location").count() == 0


def test_daily_trends_bound_is_inclusive(spark):
    m = spark.createDataFrame([("A", dt.date(2026, 6, 22), 1.0, 1.0), ("A", dt.date(2026, 6, 23), 1.0, 1.0),
                               ("A", dt.date(2026, 7, 5), 1.0, 1.0)],
                              "location string, metric_date date, avg_temperature double, avg_soil_moisture double")
    got = [r.metric_date for r in daily_trends(m, "2026-06-30", 7).collect()]
    assert got == [dt.date(2026, 6, 23), dt.date(2026, 7, 5)]


def test_silver_accounts_for_every_row(spark):
    bronze = spark.createDataFrame(
        [ping(Temperature=20.0), ping(Temperature=20.0), ping(Temperature=float("nan")),
         ping(sensor="  S2 ", Temperature=80.0), ping(time="not-a-time"), ping(sensor=" ")],
        PING_SCHEMA).withColumn("source_file", F.lit("f.json"))
    field = spark.createDataFrame([("F1", "2026-05-07T14:10:08+05:30", 20.0, 50.0, 101.0, "Plot_A "),
                                   ("F1", "2026-05-07T08:40:08Z", 20.0, 50.0, 40.0, " Plot_A")], FIELD_SCHEMA)
    clean, rejected = silver_readings(bronze, field)
    checks = {tuple(r.failed_checks) for r in rejected.collect()}
    assert checks == {("range_temperature",), ("bad_event_time",), ("missing_sensor_id",), ("range_soil_moisture",)}
    got = clean.collect()
    assert len(got) == 3
    assert {r.location for r in got} == {None, "Plot_A"}
    assert any(r.temperature is None for r in got)
    assert clean.distinct().count() == clean.count()


def test_a_row_in_both_raw_tables_is_one_silver_row(spark):
    bronze = spark.createDataFrame([ping(Temperature=20.0, Humidity=50.0)] * 2, PING_SCHEMA).withColumn("source_file", F.lit("f.json"))
    field = spark.createDataFrame([("S1", "2026-05-07T14:10:08Z", 20.0, 50.0, None, None)], FIELD_SCHEMA)
    clean, rejected = silver_readings(bronze, field)
    assert (clean.count(), rejected.count()) == (1, 0)
