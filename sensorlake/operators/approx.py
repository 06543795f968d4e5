"""Approximate aggregates with bounded error, for statistics over very large groups.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
merge map-side and keep a fixed-size state per group, so a sensor holding a
third of all rows costs the same memory as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.cleaning import nan_to_null

# Relative standard deviation of the distinct-count sketch; 1% keeps a 5% bound
# at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_quantiles(df: DataFrame, by: list[str], measure: str, fractions: list[float],
                     names: list[str]) -> DataFrame:
    """Per group: exact count of values and approximate quantiles at the fractions."""
    v = nan_to_null(measure)
    q = F.percentile_approx(v, fractions, QUANTILE_ACCURACY)
    return (
        df.where(v.isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )


def approx_distinct_per_group(df: DataFrame, by: str, counted: str) -> DataFrame:
    """Per group: exact row count and approximate distinct count of a column."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(counted, DISTINCT_RSD).alias("approx_sensors"),
    )


def approx_median(df: DataFrame, by: list[str], measure: str) -> DataFrame:
    """Per group: row count, count of values and approximate median."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(measure).alias("temperature_values"),
        F.percentile_approx(measure, 0.5, QUANTILE_ACCURACY).alias("median_temperature"),
    )
