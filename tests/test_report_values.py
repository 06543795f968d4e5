"""Reports and keyed tables with results worked out by hand, on made-up rows."""

import datetime as dt

import pytest

from sensorlake.operators import quality as Q
from sensorlake.operators.readings import latest_readings
from sensorlake.operators.trends import daily_mean, historical_trend
from sensorlake.schemas import SENSOR_READINGS_SCHEMA

NAN = float("nan")


def test_null_percentages(spark):
    rows = spark.createDataFrame([("a", 1.0), (None, NAN), ("", None), (None, 2.0)], "sensor_id string, t double")
    assert [tuple(r) for r in Q.null_percentages(rows).orderBy("position").collect()] == [
        ("sensor_id", 1, 2, 4, 50.0), ("t", 2, 1, 4, 25.0)]
    assert [r.null_pct for r in Q.null_percentages(rows.limit(0)).collect()] == [None, None]


def test_duplicate_keys(spark):
    rows = [("a", 1, 1.0), ("a", 1, 1.0), ("a", 1, NAN), ("a", 1, NAN), (None, 1, None), (None, 1, None), ("b", 1, 1.0), ("A", 1, 1.0)]
    found = Q.duplicate_keys(spark.createDataFrame(rows, "id string, at int, t double"), ["id", "at"])
    assert {tuple(r) for r in found.collect()} == {("a", 1, 4, 3, 2), (None, 1, 2, 1, 1)}


def test_layer_row_counts(spark):
    layers = [("raw", spark.range(5)), ("silver", spark.range(3)), ("gold", spark.range(0))]
    assert [tuple(r) for r in Q.layer_row_counts(spark, layers).orderBy("position").collect()] == [
        ("raw", 1, 5, None), ("silver", 2, 3, -2), ("gold", 3, 0, -3)]


def test_historical_trend(spark):
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n)
    points = [("line", day(1), 5.0), ("line", day(3), 9.0), ("line", day(4), 11.0), ("line", day(9), None),
              ("bent", day(0), 0.0), ("bent", day(1), 3.0), ("bent", day(2), 0.0), ("once", day(7), 1.0)]
    found = {r.place: tuple(r)[1:] for r in historical_trend(
        spark.createDataFrame(points, "place string, day date, t double"), "place", "day", "t").collect()}
    assert found["line"] == pytest.approx((3, 2.0, 3.0, 1.0))
    assert found["bent"] == pytest.approx((3, 0.0, 1.0, 0.0))
    assert found["once"] == (1, None, None, None)


def test_daily_mean_is_by_utc_day(spark):
    rows = spark.sql("""SELECT 'a' AS id, timestamp'2026-05-01 23:59:59Z' AS at, 1.0D AS t UNION ALL
                        SELECT 'a', timestamp'2026-05-01 00:00:00Z', 3.0D UNION ALL
                        SELECT 'a', timestamp'2026-05-02 01:00:00+02:00', 5.0D UNION ALL SELECT 'a', timestamp'2026-05-03 00:00:00Z', NULL""")
    assert [tuple(r) for r in daily_mean(rows, "id", "t", "at").collect()] == [("a", dt.date(2026, 5, 1), 3.0)]


def test_latest_readings_break_ties_by_the_other_columns(spark):
    at, loaded = dt.datetime(2026, 5, 1), dt.date(2026, 5, 2)
    rows = [(s, t, v, None, None, None, loaded) for s, t, v in (
        ("old", at, 1.0), ("b", at.replace(hour=1), None), ("b", at.replace(hour=1), 7.0), ("a", at.replace(hour=1), 9.0), ("none", None, 1.0))]
    found = latest_readings(spark.createDataFrame(rows, SENSOR_READINGS_SCHEMA), 4)
    assert [(r.sensor_id, r.temperature) for r in found.collect()] == [("a", 9.0), ("b", 7.0), ("b", None), ("old", 1.0)]


FILES = [("sensor_ping_20260501_120000_000000.json", "a", "2026-05-01 11:00:00"), ("sensor_ping_20260501_120000_000000.json", "a", "2026-05-01 11:00:00"),
         ("sensor_ping_20260501_120000_000000.json", "b", "2026-05-01 11:55:00"), ("sensor_ping_20260501_120000_500000.json", "a", "2026-05-01 11:51:00"),
         ("sensor_ping_20260501_120000_500000.json", None, "no time")]


def test_file_audit_and_late_arrivals(spark):
    rows = spark.createDataFrame(FILES, "source_file string, sensor_id string, event_time string")
    audit = {r.source_file: (r.row_count, r.distinct_rows, r.sensor_ids) for r in Q.file_audit(rows).collect()}
    assert audit == {FILES[0][0]: (3, 2, 2), FILES[3][0]: (2, 2, 1)}
    (late,) = Q.late_arrivals(rows).collect()
    assert (late.source_file, late.lateness_seconds, late.late_rows) == (FILES[0][0], 3600.0, 2)
