"""The silver layer: validated, cleaned and de-copied readings.

Order of work: standardize both shapes, trim ids and locations (empty
becomes NULL) and turn NaN into NULL, validate each row, quarantine the rows
failing any check, then collapse exact copies.  Every input row ends up as
exactly one of: clean, rejected, or a removed copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.cleaning import nan_to_null, trimmed_or_null
from sensorlake.operators.standardize import RAW_TIME, standardize_bronze, standardize_readings
from sensorlake.schemas import (
    BOUNDS,
    CANONICAL_COLUMNS,
    CANONICAL_MEASURES,
    MAX_LOCATION_LENGTH,
    MAX_SENSOR_ID_LENGTH,
)

CHECKS = "failed_checks"


def prepare(std: DataFrame) -> DataFrame:
    """Trim ids and locations (empty becomes NULL) and turn NaN measures into NULL."""
    return std.withColumns(
        {
            "sensor_id": trimmed_or_null("sensor_id"),
            "location": trimmed_or_null("location"),
            **{m: nan_to_null(m) for m in CANONICAL_MEASURES},
        }
    )


def check_columns(bounds: dict[str, tuple[float, float]] = BOUNDS) -> list[tuple[str, Column]]:
    """Named row checks; each condition is true when the row fails the check.

    Needs the prepared canonical columns plus the raw time text.
    """
    raw = F.col(RAW_TIME)
    blank = raw.isNull() | raw.rlike(r"^\s*$")
    checks = [
        ("missing_sensor_id", F.col("sensor_id").isNull()),
        ("missing_event_time", blank),
        ("bad_event_time", ~blank & F.col("event_time").isNull()),
        ("sensor_id_too_long", F.length("sensor_id") > MAX_SENSOR_ID_LENGTH),
        ("location_too_long", F.length("location") > MAX_LOCATION_LENGTH),
    ]
    for m, (lo, hi) in bounds.items():
        checks.append((f"range_{m}", F.col(m).isNotNull() & ~F.col(m).between(lo, hi)))
    return checks


def with_failed_checks(prepared: DataFrame, bounds: dict[str, tuple[float, float]] = BOUNDS) -> DataFrame:
    """Add ``failed_checks``: the names of the failed checks, sorted ascending."""
    flags = [F.when(cond, F.lit(name)) for name, cond in check_columns(bounds)]
    return prepared.withColumn(CHECKS, F.array_sort(F.array_compact(F.array(*flags))))


def validated(bronze: DataFrame | None, field: DataFrame | None) -> DataFrame:
    """Prepared canonical rows of both shapes with ``source`` and ``failed_checks``."""
    std = standardize_readings(bronze, field, keep_raw_time=True)
    return with_failed_checks(prepare(std)).drop(RAW_TIME)


def validated_bronze_with_file(bronze: DataFrame) -> DataFrame:
    """Prepared canonical bronze rows with ``source_file`` and ``failed_checks``."""
    std = standardize_bronze(bronze, keep_raw_time=True, carry=["source_file"])
    return with_failed_checks(prepare(std)).drop(RAW_TIME)


def is_rejected() -> Column:
    return F.size(CHECKS) > 0


def silver_rows(checked: DataFrame) -> DataFrame:
    """The silver layer: rows that passed every check, exact copies collapsed, also those of a row in both raw tables."""
    return checked.where(~is_rejected()).select(*CANONICAL_COLUMNS).distinct()


def silver_with_source(checked: DataFrame) -> DataFrame:
    """Clean rows of each raw table with their ``source``, copies collapsed within it, for reports on one table."""
    return checked.where(~is_rejected()).select(*CANONICAL_COLUMNS, "source").distinct()


def silver_readings(bronze: DataFrame | None, field: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Build silver: ``(clean, rejected)``.

    ``clean`` has the canonical columns; ``rejected`` the prepared canonical
    columns, ``source`` and ``failed_checks`` of every failing row, copies kept.
    """
    checked = validated(bronze, field)
    return silver_rows(checked), rejected_rows(checked)


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(is_rejected()).select(*CANONICAL_COLUMNS, "source", CHECKS)


def error_summary(checked: DataFrame) -> DataFrame:
    """Rows failing each check, per source table; only checks that fail appear."""
    return (
        checked.where(is_rejected())
        .select("source", F.explode(CHECKS).alias("check"))
        .groupBy("source", "check")
        .agg(F.count(F.lit(1)).alias("failing_rows"))
    )


def row_accounting(checked: DataFrame, sources: list[str]) -> DataFrame:
    """Reconcile the build per source: input = clean + rejected + removed copies."""
    spark = checked.sparkSession
    totals = checked.groupBy("source").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(is_rejected()).alias("rejected_rows"),
    )
    groups = (
        checked.where(~is_rejected())
        .groupBy("source", *CANONICAL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("clean_rows"), F.sum("n").alias("kept_rows"))
    )
    base = spark.createDataFrame([(s,) for s in sources], "source string")
    out = base.join(totals, "source", "left").join(groups, "source", "left").na.fill(0)
    return out.select(
        "source",
        F.col("input_rows").cast("bigint"),
        F.col("clean_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
        (F.col("kept_rows") - F.col("clean_rows")).cast("bigint").alias("removed_copies"),
    )


def sensor_health(checked: DataFrame) -> DataFrame:
    """Per source, sensor and UTC day: rows received, rejected and out of range.

    ``rejected_rows`` fail any check; ``out_of_range_rows`` fail at least one
    range check.  Rows without an id or a parseable time are grouped under
    NULL, so every input row is counted once.
    """
    range_failed = F.exists(CHECKS, lambda c: c.startswith("range_"))
    return (
        checked.groupBy("source", "sensor_id", F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_rejected()).alias("rejected_rows"),
            F.count_if(range_failed).alias("out_of_range_rows"),
        )
        .withColumn("rejected_share", F.col("rejected_rows") / F.col("rows"))
    )
