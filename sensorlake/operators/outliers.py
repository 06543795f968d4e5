"""Outlier flags: fixed physical ranges, interquartile fences and z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.cleaning import nan_to_null
from sensorlake.operators.sequence import SEQ, running_total
from sensorlake.schemas import BRONZE_BOUNDS


def flag_range(df: DataFrame, bounds: dict[str, tuple[float, float]] = BRONZE_BOUNDS,
               suffix: str = "_out_of_range") -> DataFrame:
    """Add ``<measure><suffix>``: true when a present, non-NaN value is out of bounds."""
    flags = {}
    for m, (lo, hi) in bounds.items():
        v = F.col(m)
        flags[f"{m}{suffix}"] = F.coalesce(v.isNotNull() & ~F.isnan(v) & ~v.between(lo, hi), F.lit(False))
    return df.withColumns(flags)


def group_percentiles(df: DataFrame, measure: str, by: str, fractions: list[float],
                      names: list[str], partitions: int | None = None) -> DataFrame:
    """Exact percentiles per group, interpolating linearly between sorted values.

    On a group's ``n`` values sorted ascending and numbered from 0, the
    ``p``-th percentile sits at position ``p * (n - 1)``.  Equal values are counted
    first, so only distinct ones are ordered, and those without a per-group
    task (:func:`running_total`): neither many rows nor many equal values of one group meet in one task.
    """
    counts = df.where(F.col(measure).isNotNull()).groupBy(by, measure).agg(F.count(F.lit(1)).alias("_n"))
    seq = running_total(counts, by, [F.col(measure).asc()], "_n", partitions)
    first = F.col(SEQ) - F.col("_n")
    groups = seq.groupBy(by).agg(F.sum("_n").alias("_size"), F.min(first).alias("_before"))
    start, end = first - F.col("_before"), F.col(SEQ) - F.col("_before")
    percentiles = []
    for p, name in zip(fractions, names):
        place = F.lit(p) * (F.col("_size") - 1)
        low, high = (F.max(F.when((start <= at) & (at < end), F.col(measure))) for at in (F.floor(place), F.ceil(place)))
        percentiles.append((low + F.max(place - F.floor(place)) * (high - low)).alias(name))
    return seq.join(groups, by).groupBy(by).agg(*percentiles)


def group_quartiles(df: DataFrame, measure: str, by: str) -> DataFrame:
    """Exact 25th and 75th percentiles per group, interpolating linearly."""
    return group_percentiles(df, measure, by, [0.25, 0.75], ["q1", "q3"])


def iqr_outliers(df: DataFrame, measure: str, by: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies beyond ``k`` interquartile ranges from the group's quartiles.

    NaN counts as missing, and a missing value is never an outlier.
    """
    vals = df.where(F.col(by).isNotNull()).withColumn(measure, nan_to_null(measure)).where(
        F.col(measure).isNotNull())
    q = group_quartiles(vals, measure, by)
    iqr = F.col("q3") - F.col("q1")
    return vals.join(q, by).where(
        (F.col(measure) < F.col("q1") - k * iqr) | (F.col(measure) > F.col("q3") + k * iqr)
    )


def zscore_outliers(df: DataFrame, measure: str, by: str, z: float = 3.0) -> DataFrame:
    """Rows more than ``z`` sample standard deviations from their group's mean.

    Group statistics come from one grouped aggregate joined back; a group of
    one row or of constant values has no deviation and flags nothing.
    """
    vals = df.where(F.col(by).isNotNull() & F.col(measure).isNotNull())
    stats = vals.groupBy(by).agg(
        F.avg(measure).alias(f"mean_{measure}"), F.stddev_samp(measure).alias(f"stddev_{measure}")
    )
    mean, sd = F.col(f"mean_{measure}"), F.col(f"stddev_{measure}")
    return vals.join(stats, by).where(sd.isNotNull() & (sd > 0) & (F.abs(F.col(measure) - mean) > z * sd))
