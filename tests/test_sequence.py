"""Chunked, range-partitioned ordered operators against plain per-group windows.

The inputs hold one hot group with most rows, ties, NULLs and tiny groups;
small chunks and many partitions force every boundary case.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake.operators.nulls import forward_fill
from sensorlake.operators.outliers import group_percentiles
from sensorlake.operators.sequence import SEQ, sequence_within
from sensorlake.operators.trends import anomaly_alerts, reporting_gaps


@pytest.fixture(scope="module")
def readings(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1500):
        g = "hot" if i % 10 else rnd.choice(["a", "b", "c"])
        t = rnd.randint(0, 4000) * 60
        v = None if rnd.random() < 0.15 else rnd.choice([rnd.gauss(10, 2), rnd.gauss(10, 2), 80.0, 10.0])
        w = None if rnd.random() < 0.2 else float(rnd.randint(0, 3))
        rows.append((g, t, v, w))
    rows += [("solo", 0, 1.0, None), ("solo", 0, 1.0, None), ("nulls", 5, None, None)]
    return spark.createDataFrame(rows, "g string, t long, v double, w double")


def test_sequence_numbers_are_dense_and_groups_contiguous(readings):
    seq = sequence_within(readings, "g", [F.col("t").asc(), F.col("v").asc_nulls_last()], partitions=11)
    total = readings.count()
    assert seq.agg(F.min(SEQ), F.max(SEQ), F.count_distinct(SEQ)).first() == (1, total, total)
    got = seq.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min(SEQ).alias("lo"), F.max(SEQ).alias("hi")).collect()
    for r in got:
        assert r.hi - r.lo + 1 == r.n
    w = Window.partitionBy("g").orderBy("t", F.col("v").asc_nulls_last())
    lo = F.min(SEQ).over(Window.partitionBy("g"))
    ranked = seq.withColumn("rn", F.rank().over(w)).withColumn("lo", lo)
    check = ranked.where(F.col(SEQ) - F.col("lo") + 1 < F.col("rn")).count()
    assert check == 0


def test_anomaly_alerts_match_plain_window(readings):
    order = ["t", "v", "w"]
    got = anomaly_alerts(readings, "v", order, "g", lookback=6, min_history=3, z=1.5, chunk_rows=17, partitions=9)
    w = Window.partitionBy("g").orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(-6, -1)
    h = readings.select("*", F.count("v").over(w).alias("n"), F.avg("v").over(w).alias("m"),
                        F.stddev_samp("v").over(w).alias("s"))
    want = h.where(F.col("v").isNotNull() & (F.col("n") >= 3) & (F.col("s") > 0)
                   & (F.abs(F.col("v") - F.col("m")) > 1.5 * F.col("s")))
    def key(r):
        return repr((r.g, r.t, r.v, r.w))

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
    assert got.count() > 20


def test_forward_fill_matches_plain_window(readings):
    order = ["t", "v", "w"]
    rows = readings.distinct()
    got = forward_fill(rows, ["v", "w"], "g", order, chunk_rows=13, partitions=7)
    w = Window.partitionBy("g").orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    want = rows.select("g", "t", F.last("v", True).over(w).alias("v"), F.last("w", True).over(w).alias("w"))
    assert sorted(map(tuple, got.select("g", "t", "v", "w").collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr)


def test_reporting_gaps_match_plain_lag(readings):
    got = reporting_gaps(readings, "g", "t", 600, partitions=5, chunk_rows=11)
    times = readings.select("g", "t").distinct()
    w = Window.partitionBy("g").orderBy("t")
    want = times.select("g", F.lag("t").over(w).alias("a"), F.col("t").alias("b")).where(
        F.col("a").isNotNull() & (F.col("b") - F.col("a") > 600))
    assert sorted((r.g, r.gap_start, r.gap_end) for r in got.collect()) == sorted(
        (r.g, r.a, r.b) for r in want.collect())


def test_group_percentiles_match_exact_percentile(readings):
    got = group_percentiles(readings, "v", "g", [0.25, 0.5, 0.75], ["a", "b", "c"], partitions=13)
    want = readings.where(F.col("v").isNotNull()).groupBy("g").agg(
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("p"))
    w = {r.g: tuple(r.p) for r in want.collect()}
    for r in got.collect():
        assert r.a == pytest.approx(w[r.g][0]) and r.b == pytest.approx(w[r.g][1]) and r.c == pytest.approx(w[r.g][2])
    assert len(w) == got.count()


def test_sequence_is_consistent_over_shuffled_input(spark, readings):
    # aggregated input arrives in shuffle order, which varies between evaluations
    agg = readings.groupBy("g", "t").agg(F.max("v").alias("v")).repartition(13)
    seq = sequence_within(agg, "g", [F.col("t").asc()], partitions=9)
    w = Window.orderBy(F.col("g").asc_nulls_first(), "t")
    ranked = seq.withColumn("rn", F.row_number().over(w))
    for _ in range(3):
        assert ranked.where(F.col(SEQ) != F.col("rn")).count() == 0


def test_quartiles_of_mostly_equal_values_are_exact(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("g"),
        F.when(F.col("id") % 10 < 7, 0.0).otherwise((F.col("id") % 101).cast("double")).alias("v"))
    got = group_percentiles(rows, "v", "g", [0.25, 0.75, 0.9], ["q1", "q3", "p90"], partitions=5)
    want = rows.groupBy("g").agg(*(F.percentile("v", p) for p in (0.25, 0.75, 0.9)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
