"""Jobs over bronze and its reading fact: cleaning variants, outliers and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import quality as Q
from sensorlake.operators.approx import approx_distinct_per_group, approx_quantiles
from sensorlake.operators.nulls import drop_incomplete, fill_constant, impute_group_mean
from sensorlake.operators.outliers import flag_range, iqr_outliers
from sensorlake.plans.inputs import bronze, fact, field_readings
from sensorlake.plans.sql_fragments import FACT_CTE, nan_null_sql, parse_time_sql
from sensorlake.schemas import BRONZE_BOUNDS, MEASURES

# Value that replaces a missing measure in the constant-fill job, per measure.
FILL_VALUES = {m: 0.0 for m in MEASURES}


def drop_incomplete_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows carrying an id, a valid time and all nine measures."""
    return drop_incomplete(fact(spark, tables))


def fill_constant_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows with an id and time; missing measures replaced by fixed values."""
    out = fill_constant(fact(spark, tables), FILL_VALUES)
    return out.select("sensor_id", "event_time", *MEASURES)


def impute_sensor_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows with an id and time; missing measures filled with the sensor's mean."""
    out = impute_group_mean(fact(spark, tables), MEASURES, "sensor_id")
    return out.select("sensor_id", "event_time", *MEASURES)


def range_outlier_flags(spark: SparkSession, tables: str) -> DataFrame:
    """The fact with one out-of-range flag per measure."""
    return flag_range(fact(spark, tables))


def iqr_outliers_by_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """Rainfall readings beyond 1.5 interquartile ranges from their sensor's quartiles."""
    out = iqr_outliers(fact(spark, tables), "Rainfall", "sensor_id", 1.5)
    return out.select("sensor_id", "event_time", "Rainfall", "q1", "q3")


def approx_rainfall_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate rainfall quartiles and median per sensor, with the exact value count."""
    rows = fact(spark, tables).where(F.col("sensor_id").isNotNull())
    return approx_quantiles(rows, ["sensor_id"], "Rainfall", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


def approx_daily_distinct_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: exact reading count and approximate count of distinct sensors."""
    rows = fact(spark, tables).where(F.col("date_key").isNotNull())
    return approx_distinct_per_group(rows, "date_key", "sensor_id")


def null_percentages(spark: SparkSession, tables: str) -> DataFrame:
    """Per bronze column: NULL count and percentage, in one scan."""
    return Q.null_percentages(bronze(spark, tables))


def duplicate_keys_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw reading keys occurring more than once in bronze, with counts."""
    return Q.duplicate_keys(bronze(spark, tables), ["sensor_id", "event_time"])


def ingest_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per ingested landing file: rows, copies, arrival time, time range and sensors."""
    return Q.file_audit(bronze(spark, tables))


def late_arrivals_report(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files with readings that arrived over ten minutes after their time."""
    return Q.late_arrivals(bronze(spark, tables), 600)




# Reference SQL (DuckDB) of the jobs above that SQL can state exactly.
_M = MEASURES
_NN = nan_null_sql

DROP_INCOMPLETE_READINGS_SQL = f"""WITH {FACT_CTE}
SELECT * FROM fact WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND
  {' AND '.join(f'{m} IS NOT NULL AND NOT isnan({m})' for m in _M)}"""

FILL_CONSTANT_MEASURES_SQL = f"""WITH {FACT_CTE}
SELECT sensor_id, event_time, {', '.join(f'coalesce({_NN(m)}, 0.0) AS {m}' for m in _M)}
FROM fact WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL"""

IMPUTE_SENSOR_MEAN_SQL = f"""WITH {FACT_CTE},
base AS (SELECT sensor_id, event_time, {', '.join(f'{_NN(m)} AS {m}' for m in _M)}
         FROM fact WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
means AS (SELECT sensor_id, {', '.join(f'avg({m}) AS mean_{m}' for m in _M)} FROM base GROUP BY sensor_id)
SELECT b.sensor_id, b.event_time, {', '.join(f'coalesce(b.{m}, m.mean_{m}) AS {m}' for m in _M)}
FROM base b JOIN means m ON b.sensor_id = m.sensor_id"""

RANGE_OUTLIER_FLAGS_SQL = f"""WITH {FACT_CTE}
SELECT *, {', '.join(
    f'coalesce({m} IS NOT NULL AND NOT isnan({m}) AND NOT ({m} BETWEEN {lo} AND {hi}), false) AS {m}_out_of_range'
    for m, (lo, hi) in BRONZE_BOUNDS.items())}
FROM fact"""

IQR_OUTLIERS_BY_SENSOR_SQL = f"""WITH {FACT_CTE},
v AS (SELECT sensor_id, event_time, {_NN('Rainfall')} AS Rainfall FROM fact WHERE sensor_id IS NOT NULL),
q AS (SELECT sensor_id, quantile_cont(Rainfall, 0.25) AS q1, quantile_cont(Rainfall, 0.75) AS q3
      FROM v WHERE Rainfall IS NOT NULL GROUP BY sensor_id)
SELECT v.sensor_id, v.event_time, v.Rainfall, q.q1, q.q3 FROM v JOIN q ON v.sensor_id = q.sensor_id
WHERE v.Rainfall < q.q1 - 1.5 * (q.q3 - q.q1) OR v.Rainfall > q.q3 + 1.5 * (q.q3 - q.q1)"""

NULL_PERCENTAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count_if({c} IS NULL) AS null_count, "
    f"count(*) AS row_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if({c} IS NULL) / count(*) END "
    f"AS null_pct FROM sensor_pings"
    for i, c in enumerate(["sensor_id", "event_time", *_M, "source_file"])
)

DUPLICATE_KEYS_REPORT_SQL = f"""WITH per_row AS (
  SELECT sensor_id, event_time, count(*) AS n FROM sensor_pings
  GROUP BY sensor_id, event_time, {', '.join(_M)}, source_file)
SELECT sensor_id, event_time, sum(n) AS occurrences, sum(n) - 1 AS surplus, count(*) AS distinct_rows
FROM per_row GROUP BY sensor_id, event_time HAVING sum(n) > 1"""

_ARRIVAL = ("CASE WHEN regexp_matches(source_file, '^sensor_ping_\\d{8}_\\d{6}_\\d{6}\\.json$') THEN "
            "try_strptime(regexp_extract(source_file, '(\\d{8}_\\d{6}_\\d{6})', 1), '%Y%m%d_%H%M%S_%f') END")

INGEST_FILE_AUDIT_SQL = f"""WITH per_row AS (
  SELECT source_file, sensor_id, event_time, count(*) AS n FROM sensor_pings
  GROUP BY sensor_id, event_time, {', '.join(_M)}, source_file)
SELECT source_file, sum(n) AS row_count, count(*) AS distinct_rows, {_ARRIVAL} AS arrival_time,
       min({parse_time_sql('event_time')}) AS min_event_time, max({parse_time_sql('event_time')}) AS max_event_time,
       count(DISTINCT sensor_id) AS sensor_ids
FROM per_row GROUP BY source_file"""

LATE_ARRIVALS_REPORT_SQL = f"""WITH r AS (
  SELECT source_file, {_ARRIVAL} AS arrival_time, {parse_time_sql('event_time')} AS event_time FROM sensor_pings)
SELECT source_file, arrival_time, min(event_time) AS min_event_time,
       epoch(arrival_time) - epoch(min(event_time)) AS lateness_seconds, count(*) AS late_rows
FROM r WHERE event_time < arrival_time - INTERVAL 10 MINUTE GROUP BY source_file, arrival_time"""


def sensor_row_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per raw sensor id and their share of each raw table, heaviest sources first."""
    ids = (bronze(spark, tables).select(F.lit("sensor_pings").alias("source"), "sensor_id")
           .unionByName(field_readings(spark, tables).select(F.lit("field_pings").alias("source"), "sensor_id")))
    return Q.row_shares(ids, "sensor_id", "source")


SENSOR_ROW_SHARES_SQL = """WITH ids AS (
  SELECT 'sensor_pings' AS source, sensor_id FROM sensor_pings
  UNION ALL SELECT 'field_pings', sensor_id FROM field_pings)
SELECT source, sensor_id, count(*) AS "rows",
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY source) AS share_pct
FROM ids GROUP BY source, sensor_id"""


def file_row_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per landing file and their share of bronze, to spot oversized or repeatedly ingested batches."""
    return Q.batch_shares(bronze(spark, tables), "source_file")
