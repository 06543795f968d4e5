"""Small mergeable profiles of a table's columns: exact counts, and sketches for distinct values and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Sizes of the sketches: about 0.7 % error of distinct counts and 0.3 % of ranks.
DISTINCT_SIZE, QUANTILE_SIZE = 14, 1_000

QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}

PROFILE = "column_name string, row_count bigint, null_count bigint, distinct_sketch binary, value_sketch binary"


def column_profiles(rows: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """One row per group and column, all from one pass over the rows.  NaN counts as NULL."""
    aggregates, profiles = [F.count("*").alias("_rows")], []
    for i, c in enumerate(columns):
        number = isinstance(rows.schema[c].dataType, DoubleType)
        value = F.when(~F.isnan(c), F.col(c)) if number else F.col(c)
        aggregates += [
            F.count(value).alias(f"_n{i}"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SIZE).alias(f"_d{i}"),
            (F.kll_sketch_agg_double(value, QUANTILE_SIZE) if number else F.first(F.lit(None).cast("binary"))).alias(f"_q{i}"),
        ]
        profiles.append(F.struct(
            F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
            F.col(f"_d{i}").alias("distinct_sketch"), F.col(f"_q{i}").alias("value_sketch")))
    return rows.groupBy(by).agg(*aggregates).select(by, F.inline(F.array(*profiles)))


def merged_profiles(profiles: DataFrame, by: str | Column) -> DataFrame:
    """Profiles of larger groups from those of smaller ones, without their rows."""
    return profiles.groupBy(by, "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.kll_merge_agg_double("value_sketch", QUANTILE_SIZE).alias("value_sketch"))


def profile_report(profiles: DataFrame) -> DataFrame:
    """Profiles with their sketches read: the number of distinct values, and quantiles of numbers.

    Quantiles are NULL for text and for columns without a value.
    """
    known = (F.col("row_count") > F.col("null_count")) & F.col("value_sketch").isNotNull() & (F.kll_sketch_get_n_double("value_sketch") > 0)
    return profiles.select(
        *(c for c in profiles.columns if not c.endswith("_sketch")), F.hll_sketch_estimate("distinct_sketch").alias("distinct_count"),
        *(F.when(known, F.kll_sketch_get_quantile_double("value_sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()))
