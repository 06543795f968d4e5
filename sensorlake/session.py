"""Session settings and job-owned scratch locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sensorlake.sources.files import qualified

CHECKPOINT_KEY = "spark.checkpoint.dir"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
# Bytes that could be read in the time a small file takes to open.
SMALL_FILE_OPEN_COST = "65536"
INGESTED_LOG_KEY = "spark.sql.streaming.fileSource.log.compactInterval"
# Batches between two rewrites of the whole list of ingested files.
INGESTED_LOG_BATCHES = "200"
CHECKPOINT_WRITER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_CHECKPOINT_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Reading times without a zone are UTC by definition, and day keys are UTC
    dates, so every job parses and formats times in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS, S3,
    a shared mount).  Only when neither the setting nor a checkpoint folder of
    the context exists, as in a local session, a private folder is created
    and made the context's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/sensorlake/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables.rstrip('/')}/{name}.parquet"


@contextmanager
def session_settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a while; those that had no value have none afterwards."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Suit the session to reading very many small files, as landing folders hold them.

    Single files, such as those of a stream's micro-batch, are looked up with one task per core instead of one
    per file.  A task reads some thousand small files instead of some thirty, so that a store
    written from them does not get a file for every thirty either; all cores still share the files.
    """
    with session_settings(spark, {LISTING_TASKS_KEY: str(spark.sparkContext.defaultParallelism),
                                  OPEN_COST_KEY: SMALL_FILE_OPEN_COST}):
        yield


@contextmanager
def many_small_batches(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Suit the session to streams that take very many small files in very many micro-batches.

    A checkpoint lists every file ever ingested, and Spark rewrites the whole list every ten batches, which in the end
    takes longer than the batches themselves; here it does so far more rarely.  On a local or mounted disk Spark's usual
    checkpoint writer starts several processes for each file it moves into place; the plain one moves it just as safely.
    """
    wanted = {INGESTED_LOG_KEY: INGESTED_LOG_BATCHES}
    if qualified(spark, checkpoint).startswith("file:") and spark.conf.get(CHECKPOINT_WRITER_KEY, None) is None:
        wanted[CHECKPOINT_WRITER_KEY] = LOCAL_CHECKPOINT_WRITER
    with many_small_files(spark), session_settings(spark, wanted):
        yield
