"""Layer bookkeeping across the whole refinement: raw, silver and gold row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.quality import layer_row_counts as counts_of
from sensorlake.plans.inputs import bronze, field_readings
from sensorlake.plans.silver import clean_rows, silver_to_sensor_readings


def layer_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows at the raw, silver and gold layers, with the change from the layer before."""
    raw = bronze(spark, tables).select("sensor_id").unionByName(
        field_readings(spark, tables).select("sensor_id"))
    layers = [
        ("raw", raw),
        ("silver", clean_rows(spark, tables)),
        ("gold", silver_to_sensor_readings(spark, tables)),
    ]
    return counts_of(spark, layers)


def _layer_sql() -> str:
    from sensorlake.plans import sql_fragments as Q

    return f"""WITH {Q.READINGS_CTE},
c AS (SELECT 'raw' AS layer, 1 AS position, (SELECT count(*) FROM sensor_pings) + (SELECT count(*) FROM field_pings) AS row_count
      UNION ALL SELECT 'silver', 2, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source) FROM clean))
      UNION ALL SELECT 'gold', 3, (SELECT count(*) FROM incoming))
SELECT layer, position, row_count, row_count - lag(row_count) OVER (ORDER BY position) AS change FROM c"""


# Reference SQL (DuckDB): rows at each layer and the change from the one before.
LAYER_ROW_COUNTS_SQL = _layer_sql()
