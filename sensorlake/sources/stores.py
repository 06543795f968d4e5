"""Partitioned Parquet stores that replace only the partitions a write touches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.session import scratch_path
from sensorlake.sources.files import delete_own, path_exists


@contextmanager
def staged(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows, computed once into a shared folder of their own for several readers; removed at the end."""
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        delete_own(spark, path)


def dealt_by(df: DataFrame, by: str, written: Observation | None = None) -> DataFrame:
    """The rows dealt to the tasks that write them partitioned by ``by``; ``written`` observes their number, ``rows``.

    They are counted where they are written: a step before that may run again after a failure and count twice.
    """
    dealt = df.hint("rebalance", by)
    return dealt if written is None else dealt.observe(written, F.count(F.lit(1)).alias("rows"))


def write_partitions(df: DataFrame, path: str, by: str, written: Observation | None = None) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    Uses dynamic partition overwrite: a partition value absent from ``df``
    keeps its files.  Writing the same rows twice gives the same store.
    ``written`` observes the number of ``rows`` written.
    """
    (dealt_by(df, by, written).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def read_store(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a partitioned store under a declared schema (partition column included).

    Declaring the schema keeps partition values typed as written, e.g. a
    ``yyyyMMdd`` day key stays a string.  A missing store reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def rewrite_partitions(path: str, rows: DataFrame, by: str) -> None:
    """Replace the partitions of ``rows`` with ``rows`` when ``rows`` reads the store itself.

    A dynamic partition overwrite keeps the old files until every new one is written, so they can
    be read meanwhile, and rows that fail to be computed leave the store as it was.
    """
    write_partitions(rows, path, by)
