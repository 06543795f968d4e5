"""Readings that are abnormal for their time of day and season, against a daily cycle fitted per sensor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

DAY_SECONDS = 86_400
#: Sensors whose times leave the fit less certain than this get none.
MAX_CONDITION = 1e12


def _terms(time_col: str) -> list[Column]:
    """Constant, trend, and sine and cosine of the time of day; the trend in the sensor's own scale."""
    seconds = F.unix_micros(time_col) / 1e6
    angle = (seconds % DAY_SECONDS) * (2 * np.pi / DAY_SECONDS)
    return [F.lit(1.0), (seconds - F.col("center")) / F.col("spread"), F.sin(angle), F.cos(angle)]


def _solve(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve each sensor's four normal equations."""
    for part in rows:
        if part.empty:
            continue
        upper = np.stack(part["products"].to_numpy())
        matrix = np.zeros((len(part), 4, 4))
        for k, (i, j) in enumerate(zip(*np.triu_indices(4))):
            matrix[:, i, j] = matrix[:, j, i] = upper[:, k]
        good = np.isfinite(upper).all(axis=1)
        good[good] = np.linalg.cond(matrix[good]) < MAX_CONDITION
        weights = np.linalg.solve(matrix[good], np.stack(part["sums"].to_numpy())[good][:, :, None])[:, :, 0]
        out = part.loc[good].drop(columns=["products", "sums"])
        yield out.assign(**{f"w{i}": weights[:, i] for i in range(4)})


def daily_cycle(readings: DataFrame, measure: str, by: str = "sensor_id", time_col: str = "event_time", min_times: int = 20) -> DataFrame:
    """The least-squares fit of a measure per sensor to a constant, a linear trend and a 24-hour wave.

    Readings are summed into four normal equations per sensor, so no task holds a sensor's
    series.  Sensors with fewer than ``min_times`` different times, or whose times don't
    determine all four terms, have none.
    """
    moments = readings.where(F.col(measure).isNotNull()).groupBy(by, time_col).agg(F.count("*").alias("n"), F.sum(measure).alias("total"))
    seconds = F.unix_micros(time_col) / 1e6
    scale = moments.groupBy(by).agg(
        F.count("*").alias("times"), F.avg(seconds).alias("center"), F.stddev_pop(seconds).alias("spread"),
        (F.sum("total") / F.sum("n")).alias("level")).where(F.col("times") >= min_times).drop("times")
    terms = _terms(time_col)
    pairs = [F.sum(F.col("n") * terms[i] * terms[j]) for i, j in zip(*np.triu_indices(4))]
    sums = [F.sum((F.col("total") - F.col("n") * F.col("level")) * t) for t in terms]
    keys = [by, "center", "spread", "level"]
    equations = moments.join(scale, by).groupBy(*keys).agg(F.array(*pairs).alias("products"), F.array(*sums).alias("sums"))
    kind = readings.schema[by].dataType.simpleString()
    numbers = ", ".join(f"{c} double" for c in ("center", "spread", "level", "w0", "w1", "w2", "w3"))
    return equations.mapInPandas(_solve, f"{by} {kind}, {numbers}")


def daily_cycle_anomalies(readings: DataFrame, measure: str = "temperature", by: str = "sensor_id", time_col: str = "event_time",
                          z: float = 3.0, min_times: int = 20, least_stddev: float = 1e-9) -> DataFrame:
    """Readings farther from their sensor's daily cycle than ``z`` times the usual distance.

    The usual distance is the root of the mean squared residual of all the sensor's readings.
    """
    checkpoint_root(readings.sparkSession)
    # Read several times; written once to the shared checkpoint folder.
    rows = readings.where(F.col(measure).isNotNull()).select(by, time_col, measure).checkpoint()
    cycle = daily_cycle(rows, measure, by, time_col, min_times).checkpoint()
    expected = f"expected_{measure}"
    fit = F.col("level") + sum(F.col(f"w{i}") * t for i, t in enumerate(_terms(time_col)))
    judged = rows.join(cycle, by).withColumn(expected, fit).select(
        by, time_col, measure, expected, (F.col(measure) - F.col(expected)).alias("residual"))
    usual = judged.groupBy(by).agg(F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("residual_stddev"))
    return judged.join(usual, by).where(
        (F.col("residual_stddev") >= least_stddev) & (F.abs("residual") > z * F.col("residual_stddev")))
