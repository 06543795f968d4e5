"""Properties on generated readings: counts, accounting and invariance under repartitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sensorlake.operators.silver import row_accounting, silver_with_source, validated
from sensorlake.schemas import MEASURES, PING_SCHEMA

ids = st.sampled_from(["S1", " S1", "s1", "S2", "", None, "X" * 60])
times = st.sampled_from(["2026-05-01 00:00:00", "2026-05-01T00:00:00Z", "2026-05-01T02:00:00+02:00",
                         "2026-02-30 00:00:00", "junk", "", None, "2026-05-02"])
values = st.sampled_from([None, float("nan"), 0.0, 1.5, -1.0, 99.0, 250.0, 1e9])
pings = st.lists(st.tuples(ids, times, *([values] * len(MEASURES))), min_size=0, max_size=40)


def frame(spark, rows):
    return spark.createDataFrame(rows, PING_SCHEMA).withColumn("source_file", F.lit("f.json"))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=pings)
def test_results_survive_repartitioning(spark, rows):
    bronze = frame(spark, rows)
    one = silver_with_source(validated(bronze, None))
    many = silver_with_source(validated(bronze.repartition(7), None))
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))
