"""How strongly each field measure goes with harvested yield."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.cleaning import nan_to_null
from sensorlake.operators.columns import normalize_headers
from sensorlake.schemas import MEASURES


def yield_drivers(source: DataFrame, category: str = "Crop_Type", label: str = "Yield") -> DataFrame:
    """Correlation and slope of yield against each measure, per crop, from one pass of summed products.

    Repeated rows count once and NaN counts as NULL; rows without a crop are left out.  Only
    observations with both values count.  A constant measure, or fewer than two observations,
    gives NULL for both; a constant yield gives slope 0 and no correlation.
    """
    rows = normalize_headers(source)
    rows = rows.withColumns({c: nan_to_null(c) for c in [*MEASURES, label]}).where(F.col(category).isNotNull()).distinct()
    aggregates = []
    for m in MEASURES:
        both = F.col(m).isNotNull() & F.col(label).isNotNull()
        x, y = F.when(both, F.col(m)), F.when(both, F.col(label))
        x_varies, y_varies = F.min(x) < F.max(x), F.min(y) < F.max(y)
        correlation = F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
        aggregates.append(F.struct(
            F.lit(m).alias("measure"), F.count(x).alias("observations"),
            F.when(x_varies & y_varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
            F.when(x_varies, F.when(y_varies, F.regr_slope(y, x)).otherwise(0.0)).alias("slope"),
        ).alias(m))
    return rows.groupBy(category).agg(*aggregates).select(category, F.inline(F.array(*MEASURES)))
