"""Long-run trends, early-warning anomalies and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import days_since_epoch
from sensorlake.operators.sequence import CHUNK, CHUNK_ROWS, SEQ, sequence_within, with_chunks


def historical_trend(daily: DataFrame, by: str, date_col: str, measure: str) -> DataFrame:
    """Ordinary least-squares line of a daily measure against days since 1970-01-01.

    Per group: ``days`` (points with a value), ``slope_per_day``,
    ``intercept`` (value at day 0) and ``r2``.  Fewer than two distinct days
    give NULL slope, intercept and r2.
    """
    pts = daily.where(F.col(measure).isNotNull()).select(
        by, days_since_epoch(date_col).alias("x"), F.col(measure).alias("y"))
    enough = F.count_distinct("x") >= 2
    return pts.groupBy(by).agg(
        F.count(F.lit(1)).alias("days"),
        F.when(enough, F.regr_slope("y", "x")).alias("slope_per_day"),
        F.when(enough, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(enough, F.regr_r2("y", "x")).alias("r2"),
    )


def daily_mean(df: DataFrame, by: str, measure: str, time_col: str = "event_time") -> DataFrame:
    """Mean of a measure per group and UTC day; days without a value are skipped."""
    return (
        df.where(F.col(measure).isNotNull())
        .groupBy(by, F.to_date(time_col).alias("day"))
        .agg(F.avg(measure).alias(measure))
    )


def anomaly_alerts(df: DataFrame, measure: str, order: list[str], by: str = "sensor_id",
                   lookback: int = 20, min_history: int = 5, z: float = 3.0,
                   chunk_rows: int = CHUNK_ROWS, partitions: int | None = None) -> DataFrame:
    """Readings departing more than ``z`` sample deviations from the preceding readings.

    A row's history is the up to ``lookback`` rows of its group right before
    it (ordered by ``order`` ascending, NULLs last); later rows never count.
    Short (< ``min_history`` values) or constant history gives no alert.

    Rows are numbered within their group without a per-group task
    (:func:`sequence_within`), cut into chunks that also carry the previous
    chunk's last ``lookback`` rows, and the preceding-rows window runs per
    chunk.
    """
    seq = sequence_within(df, by, [F.col(c).asc_nulls_last() for c in order], partitions)
    return alerts_in_order(seq, measure, by, lookback, min_history, z, chunk_rows)


def alerts_in_order(seq: DataFrame, measure: str, by: str, lookback: int, min_history: int, z: float,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The alerts among rows that :func:`sequence_within` has numbered."""
    chunks = with_chunks(seq, lookback, chunk_rows)
    w = Window.partitionBy(by, CHUNK).orderBy(SEQ).rowsBetween(-lookback, -1)
    v = F.col(measure)
    hist = chunks.select(
        "*",
        F.count(v).over(w).alias("hist_count"),
        F.avg(v).over(w).alias("hist_mean"),
        F.stddev_samp(v).over(w).alias("hist_stddev"),
    ).where(~F.col("_context"))
    dev = v - F.col("hist_mean")
    return hist.where(
        v.isNotNull() & (F.col("hist_count") >= min_history) & (F.col("hist_stddev") > 0)
        & (F.abs(dev) > z * F.col("hist_stddev"))
    ).withColumn("z_score", dev / F.col("hist_stddev")).drop(SEQ, CHUNK, "_context")


def reporting_gaps(df: DataFrame, by: str = "sensor_id", time_col: str = "event_time",
                   min_gap_seconds: float = 6 * 3600, partitions: int | None = None,
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Consecutive distinct reading times of a group further apart than the threshold.

    Reading times are numbered in one order (no per-group task); each time's
    predecessor comes from a window over chunks that also repeat the
    previous chunk's last time.
    """
    # Repeated times need no de-duplication: equal neighbours are 0 s apart, and each pair of
    # consecutive distinct times meets exactly once as neighbours.
    times = df.where(F.col(by).isNotNull() & F.col(time_col).isNotNull()).select(by, time_col)
    seq = sequence_within(times, by, [F.col(time_col).asc()], partitions)
    w = Window.partitionBy(by, CHUNK).orderBy(SEQ)
    pairs = (with_chunks(seq, 1, chunk_rows)
             .select(by, F.lag(time_col).over(w).alias("gap_start"), F.col(time_col).alias("gap_end"), "_context")
             .where(~F.col("_context") & F.col("gap_start").isNotNull()))
    secs = F.col("gap_end").cast("double") - F.col("gap_start").cast("double")
    return pairs.withColumn("gap_seconds", secs).where(F.col("gap_seconds") > min_gap_seconds).drop("_context")
