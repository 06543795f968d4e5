"""Data-quality reports: NULL shares, duplicate keys, layer counts, file audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import arrival_time_from_name, parse_time
from sensorlake.operators.gold import record_count


def null_percentages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: NULL count, row count and NULL percentage, in one scan.

    Only SQL NULL counts (NaN and empty text do not).  The percentage is
    NULL for an empty table.
    """
    columns = columns or df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    stack = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(columns)
    ]))
    return counts.select("__rows", stack).select(
        "column_name", "position", "null_count",
        F.col("__rows").alias("row_count"),
        F.try_divide(F.col("null_count") * 100.0, F.col("__rows")).alias("null_pct"),
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key occurring more than once: occurrences, surplus and distinct rows.

    Keys compare exactly with NULL equal to NULL; rows are told apart over all
    columns with NULL equal to NULL and NaN equal to NaN.
    """
    rest = [c for c in df.columns if c not in keys]
    per_row = df.groupBy(*keys, *rest).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("occurrences") > 1)
        .select(*keys, F.col("occurrences").cast("bigint"),
                (F.col("occurrences") - 1).cast("bigint").alias("surplus"),
                F.col("distinct_rows").cast("bigint"))
    )


def layer_row_counts(spark: SparkSession, layers: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per layer in order: its row count and the change from the layer before."""
    rows = None
    for i, (name, df) in enumerate(layers, start=1):
        part = record_count(df).select(
            F.lit(name).alias("layer"), F.lit(i).alias("position"), "row_count")
        rows = part if rows is None else rows.unionByName(part)
    w = Window.orderBy("position")
    return rows.withColumn("change", F.col("row_count") - F.lag("row_count").over(w))


def file_audit(bronze: DataFrame) -> DataFrame:
    """Per ingested file: rows, distinct rows, arrival time, event-time range, sensors."""
    per_row = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))
    t = parse_time("event_time")
    return per_row.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(t).alias("min_event_time"),
        F.max(t).alias("max_event_time"),
        F.count_distinct("sensor_id").alias("sensor_ids"),
    ).select(
        "source_file", "row_count", "distinct_rows",
        arrival_time_from_name("source_file").alias("arrival_time"),
        "min_event_time", "max_event_time", "sensor_ids",
    )


def late_arrivals(bronze: DataFrame, tolerance_seconds: int = 600) -> DataFrame:
    """Files holding readings that arrived more than the tolerance after their time."""
    arrival = arrival_time_from_name("source_file")
    t = parse_time("event_time")
    rows = bronze.select("source_file", arrival.alias("arrival_time"), t.alias("event_time"))
    late = rows.where(F.col("event_time") < F.col("arrival_time") - F.expr(
        f"make_dt_interval(0, 0, 0, {tolerance_seconds})"))
    return late.groupBy("source_file", "arrival_time").agg(
        F.min("event_time").alias("min_event_time"), F.count(F.lit(1)).alias("late_rows")
    ).select(
        "source_file", "arrival_time", "min_event_time",
        (F.col("arrival_time").cast("double") - F.col("min_event_time").cast("double")).alias("lateness_seconds"),
        "late_rows",
    )


def unparseable_times(bronze: DataFrame) -> DataFrame:
    """Each distinct non-NULL time text that does not parse: rows and files holding it."""
    bad = bronze.where(F.col("event_time").isNotNull() & parse_time("event_time").isNull())
    return bad.groupBy("event_time").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source_file").alias("files"))


def row_shares(df: DataFrame, by: str, within: str) -> DataFrame:
    """Per ``within`` value and ``by`` value: rows and their percentage of the ``within`` total.

    Shows how heavily the largest sources weigh, to size salting and
    partitioning.  Totals come from a grouped count with one row per
    ``within`` value, broadcast onto the per-key counts.
    """
    counts = df.groupBy(within, by).agg(F.count(F.lit(1)).alias("rows"))
    totals = df.groupBy(within).agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(F.broadcast(totals), within).select(
        within, by, "rows", (F.col("rows") * 100.0 / F.col("_total")).alias("share_pct"))


def duplicate_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows, keys on more than one row, rows beyond the first of each key, and exact copies among them."""
    rest = [c for c in df.columns if c not in keys]
    per_row = df.groupBy(*keys, *rest).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    return per_key.agg(
        total(F.col("_rows"), "row_count"), F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        total(F.col("_rows") - 1, "surplus_rows"), total(F.col("_rows") - F.col("_distinct"), "exact_copies"))


def batch_shares(df: DataFrame, batch: str) -> DataFrame:
    """Per batch: its rows, their share of all rows in percent, and its repeated rows."""
    rest = [c for c in df.columns if c != batch]
    total = df.count()
    per_row = df.groupBy(batch, *rest).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(batch).agg(F.sum("_n").alias("row_count"), F.sum(F.col("_n") - 1).alias("repeated_rows")).select(
        batch, "row_count", (F.col("row_count") * 100.0 / max(total, 1)).alias("share_percent"), "repeated_rows")
