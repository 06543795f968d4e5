"""Missing-value handling for readings: drop, fill with constants, impute, carry forward.

NaN counts as missing everywhere.  Rows without an id or a time are dropped
first by the filling strategies, since they cannot be attributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.cleaning import nan_to_null
from sensorlake.operators.sequence import CHUNK, CHUNK_ROWS, SEQ, sequence_within
from sensorlake.schemas import MEASURES


def drop_incomplete(df: DataFrame, keys: list[str] = ["sensor_id", "event_time"],
                    measures: list[str] = MEASURES) -> DataFrame:
    """Keep rows with every key and measure present and no NaN measure."""
    cond = F.lit(True)
    for c in keys:
        cond = cond & F.col(c).isNotNull()
    for m in measures:
        cond = cond & F.col(m).isNotNull() & ~F.isnan(m)
    return df.where(cond)


def drop_missing_keys(df: DataFrame, keys: list[str] = ["sensor_id", "event_time"]) -> DataFrame:
    return df.na.drop(how="any", subset=keys)


def fill_constant(df: DataFrame, values: dict[str, float],
                  keys: list[str] = ["sensor_id", "event_time"]) -> DataFrame:
    """Drop rows missing a key; every NULL or NaN measure becomes its constant."""
    filled = {m: F.coalesce(nan_to_null(m), F.lit(float(v))) for m, v in values.items()}
    return drop_missing_keys(df, keys).withColumns(filled)


def impute_group_mean(df: DataFrame, measures: list[str] = MEASURES, by: str = "sensor_id",
                      keys: list[str] = ["sensor_id", "event_time"]) -> DataFrame:
    """Drop rows missing a key; fill each missing measure with its group's mean.

    Means come from one grouped aggregate (partial aggregation before the
    shuffle, so a hot sensor costs no more than any other) joined back on the
    group key; the join side holds one row per sensor.
    """
    base = drop_missing_keys(df, keys).withColumns({m: nan_to_null(m) for m in measures})
    means = base.groupBy(by).agg(*[F.avg(m).alias(f"__mean_{m}") for m in measures])
    joined = base.join(means, by, "left")
    return joined.select(
        *[F.coalesce(F.col(m), F.col(f"__mean_{m}")).alias(m) if m in measures else F.col(m)
          for m in base.columns]
    )


def forward_fill(df: DataFrame, measures: list[str], by: str = "sensor_id",
                 order: list[str] | None = None, chunk_rows: int = CHUNK_ROWS,
                 partitions: int | None = None) -> DataFrame:
    """Fill each missing measure with the last earlier known value of its group.

    Rows are ordered within the group by ``order`` ascending, NULLs last.  A
    value stays NULL when no earlier row of the group knows it.

    Rows are numbered within their group without a per-group task and cut
    into chunks; values are carried forward inside each chunk, and the last
    known value of earlier chunks (one row per chunk) fills what remains.
    """
    order = order or ["event_time"]
    seq = sequence_within(df, by, [F.col(c).asc_nulls_last() for c in order], partitions)
    chunked = seq.withColumn(CHUNK, F.floor((F.col(SEQ) - 1) / chunk_rows))
    inside = Window.partitionBy(by, CHUNK).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = chunked.withColumns({m: F.last(m, ignorenulls=True).over(inside) for m in measures})
    lasts = chunked.groupBy(F.col(by).alias("_g"), F.col(CHUNK).alias("_c")).agg(
        *[F.max(F.when(F.col(m).isNotNull(), F.struct(F.col(SEQ).alias("s"), F.col(m).alias("v")))).alias(f"_l_{m}")
          for m in measures])
    earlier = Window.partitionBy("_g").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select("_g", "_c", *[F.max(f"_l_{m}").over(earlier)["v"].alias(f"_carry_{m}") for m in measures])
    joined = filled.join(carry, F.col(by).eqNullSafe(F.col("_g")) & (F.col(CHUNK) == F.col("_c")), "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in measures else F.col(c) for c in df.columns])
