"""Duplicate reports and the key repair on hand-made rows."""

import datetime as dt

from sensorlake.operators.quality import batch_shares, duplicate_summary

SCHEMA = "sensor_id string, reading_timestamp timestamp_ntz, temperature double, humidity double, soil_moisture double, location string, ingestion_date date"


def test_duplicate_summary_and_batch_shares(spark):
    df = spark.createDataFrame([("a", 1, "f"), ("a", 1, "f"), ("a", 2, "g"), ("b", None, "g"), (None, None, "g")], "k string, v int, file string")
    assert tuple(duplicate_summary(df.drop("file"), ["k"]).first()) == (5, 3 - 2, 2, 1)
    assert tuple(duplicate_summary(df.limit(0), ["k"]).first()) == (0, 0, 0, 0)
    assert sorted(map(tuple, batch_shares(df, "file").collect())) == [("f", 2, 40.0, 1), ("g", 3, 60.0, 0)]
