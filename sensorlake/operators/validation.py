"""Generic schema validation and the cleaning dispatchers of the silver layer.

``validate_schema`` casts columns to declared types and lists, per row, the
checks it fails, keeping every row so that rejects can be quarantined.
``handle_nulls``, ``flag_outliers`` and ``dedup_readings`` choose among the
strategies implemented in the other operator modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sensorlake.functions.cleaning import nan_to_null
from sensorlake.operators.nulls import drop_incomplete, fill_constant, forward_fill, impute_group_mean
from sensorlake.operators.outliers import group_percentiles
from sensorlake.operators.readings import one_row_per_key
from sensorlake.schemas import BRONZE_BOUNDS

ERRORS = "errors"


def validate_schema(df: DataFrame, schema: StructType, required: list[str] = (),
                    max_len: dict[str, int] | None = None) -> DataFrame:
    """Cast each column of ``schema`` to its type and add ``errors``.

    Checks: ``bad_cast:<col>`` (a present value that does not cast),
    ``missing:<col>`` (a required column NULL or absent), ``too_long:<col>``
    (a string longer than its limit).  Columns absent from ``df`` are NULL.
    """
    max_len = max_len or {}
    cols, checks = [], []
    for f in schema.fields:
        raw = F.col(f.name) if f.name in df.columns else F.lit(None)
        cast = raw.cast(f.dataType) if isinstance(f.dataType, StringType) else raw.try_cast(f.dataType)
        cols.append(cast.alias(f.name))
        checks.append(F.when(raw.isNotNull() & cast.isNull(), F.lit(f"bad_cast:{f.name}")))
        if f.name in required:
            checks.append(F.when(cast.isNull(), F.lit(f"missing:{f.name}")))
        if f.name in max_len:
            checks.append(F.when(F.length(cast.cast("string")) > max_len[f.name], F.lit(f"too_long:{f.name}")))
    errors = F.array_sort(F.array_compact(F.array(*checks)))
    return df.select(*cols, errors.alias(ERRORS))


def handle_nulls(df: DataFrame, keys: list[str], measures: list[str], strategy: str = "keep",
                 value: float = 0.0, by: str = "sensor_id", order: list[str] | None = None) -> DataFrame:
    """Treat NaN as NULL, drop rows missing a key, then apply the measure strategy.

    ``keep`` leaves missing measures NULL; ``drop`` removes rows missing any
    measure; ``constant`` fills ``value``; ``sensor_mean`` fills the group's
    mean; ``forward_fill`` carries the group's last earlier value.
    """
    base = df.na.drop(how="any", subset=keys).withColumns({m: nan_to_null(m) for m in measures})
    if strategy == "keep":
        return base
    if strategy == "drop":
        return drop_incomplete(base, keys, measures)
    if strategy == "constant":
        return fill_constant(base, {m: value for m in measures}, keys)
    if strategy == "sensor_mean":
        return impute_group_mean(base, measures, by, keys)
    if strategy == "forward_fill":
        return forward_fill(base, measures, by, order or keys[1:])
    raise ValueError(f"unknown strategy {strategy!r}")


def flag_outliers(df: DataFrame, measures: list[str], method: str = "range", by: str | None = None,
                  bounds: dict[str, tuple[float, float]] = BRONZE_BOUNDS, k: float = 1.5,
                  z: float = 3.0) -> DataFrame:
    """Add ``<measure>_outlier`` per measure; a missing or NaN value is never an outlier.

    ``range``: outside the inclusive bounds.  ``iqr``: beyond ``k``
    interquartile ranges from the group's exact quartiles.  ``zscore``: more
    than ``z`` sample deviations from the group's mean.  Group statistics are
    aggregated once per group and joined back.
    """
    out = df
    for m in measures:
        v = nan_to_null(m)
        if method == "range":
            lo, hi = bounds[m]
            flag = v.isNotNull() & ~v.between(lo, hi)
        else:
            key = by or "_all"
            base = out if by else out.withColumn("_all", F.lit(0))
            if method == "iqr":
                stats = group_percentiles(base.withColumn(f"_v_{m}", v), f"_v_{m}", key, [0.25, 0.75],
                                          [f"_q1_{m}", f"_q3_{m}"])
                out = base.join(stats, key, "left")
                q1, q3 = F.col(f"_q1_{m}"), F.col(f"_q3_{m}")
                flag = v.isNotNull() & ((v < q1 - k * (q3 - q1)) | (v > q3 + k * (q3 - q1)))
                drop = [f"_q1_{m}", f"_q3_{m}"]
            elif method == "zscore":
                stats = base.groupBy(key).agg(F.avg(v).alias(f"_mu_{m}"), F.stddev_samp(v).alias(f"_sd_{m}"))
                out = base.join(stats, key, "left")
                mu, sd = F.col(f"_mu_{m}"), F.col(f"_sd_{m}")
                flag = v.isNotNull() & (sd > 0) & (F.abs(v - mu) > z * sd)
                drop = [f"_mu_{m}", f"_sd_{m}"]
            else:
                raise ValueError(f"unknown method {method!r}")
            out = out.withColumn(f"{m}_outlier", F.coalesce(flag, F.lit(False))).drop(*drop)
            if not by:
                out = out.drop("_all")
            continue
        out = out.withColumn(f"{m}_outlier", F.coalesce(flag, F.lit(False)))
    return out


def dedup_readings(df: DataFrame, keys: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Without keys remove exact copies; with keys keep one row per key.

    The kept row is the smallest by ``order_by`` then the remaining columns,
    ascending with NULLs last.
    """
    if not keys:
        return df.distinct()
    order = list(order_by or []) + [c for c in df.columns if c not in keys and c not in (order_by or [])]
    return one_row_per_key(df, keys, order)
