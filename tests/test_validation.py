"""Generic validation, null strategies, outlier flags, de-duplication and the CSV scan."""

import os

import pytest

from sensorlake.operators.readings import incremental_upsert
from sensorlake.operators.validation import dedup_readings, flag_outliers, handle_nulls, validate_schema


def test_validate_schema_lists_failed_checks(spark):
    df = spark.createDataFrame([("a", "1.5"), ("bbbbbb", "hot"), (None, None)], "id string, v string")
    out = validate_schema(df, spark.createDataFrame([], "id string, v double, extra int").schema,
                          required=["id", "extra"], max_len={"id": 5})
    got = [(r.id, r.v, list(r.errors)) for r in out.collect()]
    assert got == [
        ("a", 1.5, ["missing:extra"]),
        ("bbbbbb", None, ["bad_cast:v", "missing:extra", "too_long:id"]),
        (None, None, ["missing:extra", "missing:id"]),
    ]


@pytest.fixture()
def series(spark):
    rows = [("s", 1, 1.0), ("s", 2, None), ("s", 3, float("nan")), ("s", 4, 7.0), (None, 5, 1.0), ("t", 1, None)]
    return spark.createDataFrame(rows, "sensor_id string, t int, v double")


@pytest.mark.parametrize("strategy,want", [
    ("keep", [("s", 1, 1.0), ("s", 2, None), ("s", 3, None), ("s", 4, 7.0), ("t", 1, None)]),
    ("drop", [("s", 1, 1.0), ("s", 4, 7.0)]),
    ("constant", [("s", 1, 1.0), ("s", 2, 0.0), ("s", 3, 0.0), ("s", 4, 7.0), ("t", 1, 0.0)]),
    ("sensor_mean", [("s", 1, 1.0), ("s", 2, 4.0), ("s", 3, 4.0), ("s", 4, 7.0), ("t", 1, None)]),
    ("forward_fill", [("s", 1, 1.0), ("s", 2, 1.0), ("s", 3, 1.0), ("s", 4, 7.0), ("t", 1, None)]),
])
def test_null_strategies(series, strategy, want):
    out = handle_nulls(series, ["sensor_id", "t"], ["v"], strategy)
    assert sorted(map(tuple, out.select("sensor_id", "t", "v").collect()), key=repr) == sorted(want, key=repr)


def test_outlier_flag_methods(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None, float("nan")]
    df = spark.createDataFrame([("s", v) for v in vals] + [("c", 1.0), ("c", 1.0)], "sensor_id string, Rainfall double")
    iqr = {(r.sensor_id, r.Rainfall): r.Rainfall_outlier for r in flag_outliers(df, ["Rainfall"], "iqr", "sensor_id").collect()}
    assert iqr[("s", 100.0)] and not iqr[("s", 4.0)] and not iqr[("c", 1.0)]
    rng = flag_outliers(df, ["Rainfall"], "range").where("Rainfall_outlier").count()
    assert rng == 0
    z = flag_outliers(df, ["Rainfall"], "zscore", "sensor_id", z=1.5).where("Rainfall_outlier").collect()
    assert [r.Rainfall for r in z] == [100.0]
    assert flag_outliers(df, ["Rainfall"], "zscore").count() == df.count()


def test_dedup_and_upsert(spark):
    df = spark.createDataFrame([("k", 1, 2.0), ("k", 1, 2.0), ("k", 2, None), ("j", 5, 1.0)], "key string, t int, v double")
    assert dedup_readings(df).count() == 3
    assert sorted(map(tuple, dedup_readings(df, ["key"], ["v"]).collect())) == [("j", 5, 1.0), ("k", 1, 2.0)]
    new = spark.createDataFrame([("k", 9, 9.0), ("z", 0, 0.0)], df.schema)
    assert incremental_upsert(df, new, ["key"], "keep").count() == 5
    assert sorted(map(tuple, incremental_upsert(df, new, ["key"], "replace").collect())) == [
        ("j", 5, 1.0), ("k", 9, 9.0), ("z", 0, 0.0)]
