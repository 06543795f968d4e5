"""Laws of the whole jobs: repeated runs, approximate bounds, batching and the yield model."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.batches import cut_into_batches
from sensorlake.plans import bronze_reports as B
from sensorlake.plans.inputs import fact as fact_of
from sensorlake.plans.simulate import source_csv_to_landing, yield_regression
from sensorlake.schemas import MEASURES
from tests.test_landing import write


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _exact_rank_ok(values, estimate, p):
    values = sorted(values)
    n = len(values)
    return any(v == estimate and abs((i + 1) / n - p) <= 0.01 + 1 / n for i, v in enumerate(values))


def test_approximate_jobs_stay_within_bounds(spark, sf):
    fact = fact_of(spark, sf)
    quart = {r.sensor_id: r for r in B.approx_rainfall_quartiles(spark, sf).collect()}
    rows = (fact.where("sensor_id IS NOT NULL AND Rainfall IS NOT NULL AND NOT isnan(Rainfall)")
            .select("sensor_id", "Rainfall").collect())
    by = {}
    for r in rows:
        by.setdefault(r.sensor_id, []).append(r.Rainfall)
    assert set(quart) == set(by)
    for sid, vals in by.items():
        q = quart[sid]
        assert q.n == len(vals)
        assert _exact_rank_ok(vals, q.q25, 0.25) and _exact_rank_ok(vals, q.q50, 0.5) and _exact_rank_ok(vals, q.q75, 0.75)
    distinct = {r.date_key: r for r in B.approx_daily_distinct_sensors(spark, sf).collect()}
    exact = fact.where("date_key IS NOT NULL").groupBy("date_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id").alias("d")).collect()
    for r in exact:
        got = distinct[r.date_key]
        assert got.readings == r.n and abs(got.approx_sensors - r.d) <= 0.05 * r.d


def test_source_to_landing_keeps_every_measure_tuple(spark, sf):
    out = source_csv_to_landing(spark, sf)
    source = spark.read.parquet(os.path.join(sf, "yield_source.parquet"))
    assert Counter(repr(tuple(r)) for r in out.select(*MEASURES).collect()) == Counter(
        repr(tuple(r)) for r in source.select(*MEASURES).collect())
    batches = cut_into_batches(source).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id", "event_time").alias("tags"))
    assert batches.where("n > 50 OR tags != 1").count() == 0


def test_missing_measures_are_named_together(spark):
    df = spark.createDataFrame([(1.0,)], "` Temperature ` double")
    with pytest.raises(ValueError, match="Humidity, Rainfall, pH"):
        cut_into_batches(df)


def test_yield_model_laws(spark, sf):
    first = yield_regression(spark, sf).first()
    again = yield_regression(spark, sf).first()
    assert (first.train_rows, first.holdout_rows) == (again.train_rows, again.holdout_rows)
    total = first.train_rows + first.holdout_rows
    src = spark.read.parquet(os.path.join(sf, "yield_source.parquet"))
    cond = F.col("Yield").isNotNull() & ~F.isnan("Yield") & F.col("Crop_Type").isNotNull()
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull() & ~F.isnan(m)
    assert total == src.where(cond).count()
    assert 0.15 <= first.holdout_rows / total <= 0.25
    assert first.rmse <= 0.6 * first.baseline_rmse
