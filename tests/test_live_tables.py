"""Streams that keep a status table or raise alerts: arrival order, batches and restarts must not matter."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.trends import anomaly_alerts
from sensorlake.schemas import CANONICAL_SCHEMA
from sensorlake.sources.versions import newest_version, version_path
from sensorlake.streaming.alerts import BATCH, alert_stream
from sensorlake.streaming.status import read_status, status_stream

START = dt.datetime(2026, 5, 1)
ORDER = ["event_time", "temperature", "humidity", "rainfall"]


def reading(sensor, minute, rain=None, temperature=None, location=None):
    return (sensor, START + dt.timedelta(minutes=minute), temperature, None, rain, *[None] * 7, location)


def arrive(spark, folder, rows, number):
    """Put readings into the stream's folder as one new file, later than the files before."""
    path = os.path.join(folder, str(number))
    spark.createDataFrame(rows, CANONICAL_SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_000_000 + number,) * 2)


def stream(spark, folder, files=None):
    reader = spark.readStream.schema(CANONICAL_SCHEMA).option("recursiveFileLookup", "true")
    return (reader.option("maxFilesPerTrigger", files) if files else reader).parquet(folder)


def test_status_holds_the_newest_reading_whatever_the_arrival(spark, tmp):
    rng = random.Random(4)
    rows = [reading(rng.choice("abcd"), rng.randrange(50), None, rng.choice([None, 1.0, 2.0, 3.0]), rng.choice(["P", "Q", None])) for _ in range(300)]
    rows += rows[:40]
    late = [reading("only late", 0, None, 5.0)]
    nulls_last = lambda v: (v is None, v)
    want = {}
    for r in rows + late:
        key = (-r[1].timestamp(), nulls_last(r[2]), nulls_last(r[12]))
        if r[0] not in want or key < want[r[0]][0]:
            want[r[0]] = (key, (r[0], r[1], r[2], None, None, r[12]))
    want = sorted(v for _, v in want.values())
    for order in (1, 2):
        source, status, mark = (f"{tmp}/{order}/{n}" for n in ("in", "status", "mark"))
        assert read_status(spark, status).count() == 0
        rng.shuffle(rows)
        for i in range(4):
            arrive(spark, source, rows[i::4], i)
            if i % 2:
                status_stream(spark, stream(spark, source, order), status, mark)  # each call is a restart
                assert read_status(spark, status).count() == 4
        arrive(spark, source, late, 9)
        status_stream(spark, stream(spark, source), status, mark)
        assert sorted(map(tuple, read_status(spark, status).collect())) == want


@pytest.fixture(scope="module")
def rain():
    rng = random.Random(11)
    rows = [reading(rng.choice(["hot", "hot", "b"]), m, rng.choice([None, *(rng.gauss(10, 1) for _ in range(6)), 40.0 * rng.random()]), rng.random())
            for m in range(0, 900, 2)]
    return rows + [reading("b", m, 10.0, 0.5) for m in (100, 100, 101)]


def test_alerts_do_not_depend_on_batches_or_restarts(spark, tmp, rain):
    df = spark.createDataFrame(rain, CANONICAL_SCHEMA)
    last = max(r[1] for r in rain)
    want = anomaly_alerts(df, "rainfall", ORDER).where(F.col("event_time") <= F.lit(last - dt.timedelta(minutes=10)))
    columns = ["sensor_id", "event_time", "rainfall", "hist_count", "z_score"]
    want = sorted(map(tuple, want.select(*columns).collect()))
    assert len(want) > 10
    in_time = sorted(rain, key=lambda r: r[1])
    for parts in (1, 5):
        source, alerts, state, mark = (f"{tmp}/{parts}/{n}" for n in ("in", "alerts", "state", "mark"))
        size = -(-len(in_time) // parts)
        for i in range(parts):
            arrive(spark, source, in_time[i * size : (i + 1) * size], i)
            if i != 1:  # the second and third file come in one run, as two batches
                alert_stream(spark, stream(spark, source, 1), alerts, state, mark, ORDER)
        got = spark.read.parquet(alerts)
        assert sorted(map(tuple, got.select(*columns).collect())) == want
        assert got.select(BATCH).distinct().count() >= min(parts, 3)


def test_alerts_drop_late_readings_and_survive_a_repeated_batch(spark, tmp):
    source, alerts, state, mark = (f"{tmp}/{n}" for n in ("in", "alerts", "state", "mark"))
    usual = [reading("a", m, 10.0 + m % 2) for m in range(30)]
    arrive(spark, source, usual, 0)
    alert_stream(spark, stream(spark, source), alerts, state, mark, ORDER)
    # The watermark stands at minute 19: a storm at 19 comes too late, one at 20 does not.
    arrive(spark, source, [reading("a", 19, 99.0), reading("a", 20, 77.0, 50.0), reading("b", 60, 1.0)], 1)
    alert_stream(spark, stream(spark, source), alerts, state, mark, ORDER)
    found = lambda: [(r.rainfall, r.hist_count) for r in spark.read.parquet(alerts).collect()]
    assert found() == [(77.0, 20)]
    # The same batch again, as after a failure before it was recorded: a new checkpoint replays from batch 0.
    before = newest_version(spark, state, "seen")
    alert_stream(spark, stream(spark, source, 1), alerts, state, f"{mark}2", ORDER)
    assert found() == [(77.0, 20)] and newest_version(spark, state, "seen") == before
    assert version_path(state, before).endswith(f"version={before}")
