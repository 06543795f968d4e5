"""Position of each row in one global order, computed without one task per group.

Ordered per-sensor work (preceding-row windows, consecutive gaps, carrying
values forward, exact quantiles) normally needs ``Window.partitionBy(sensor)``,
which sorts every sensor's rows in a single task: a sensor holding a third of
all rows would hold a third of the job in one task.  Instead:

1. rows are range-partitioned on ``(group, order...)``, so Spark's sampled
   boundaries split even a hot group across many partitions, and sorted
   within each partition;
2. each row gets its partition's running id, and the tagged rows are
   checkpointed (sampled boundaries depend on input order, so both reads
   below must see one materialized copy); per partition a count and the
   first id are aggregated, and a running sum of the counts gives each
   partition's offset.  That table has one row per partition, a proven
   bound, so it is broadcast;
3. ``offset + position`` is the row's global position.  Rows of a group are
   consecutive, so a group's rows are numbered without gaps.

Rows are then cut into chunks of ``CHUNK_ROWS`` consecutive positions; the
ordered windows run per ``(group, chunk)`` with a few rows of overlap, so no
task sorts more than a chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

SEQ = "_seq"
CHUNK = "_chunk"
CHUNK_ROWS = 100_000


def _parallelism(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def sequence_within(df: DataFrame, by: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_seq``: each row's 1-based position in the order ``(by, order...)``.

    Positions are global; the rows of one ``by`` group take consecutive
    positions.  ``order`` should make rows of a group distinct or identical in
    every column that matters downstream; rows equal in all of ``order`` get
    consecutive positions in an unspecified order.
    """
    tagged = _ranged(df, by, order, partitions)
    parts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first"))
    # one row per partition: a proven bound, so the offsets are broadcast
    joined = tagged.join(F.broadcast(_offsets(parts)), "_pid")
    return joined.withColumn(SEQ, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).drop(
        "_pid", "_mid", "_offset", "_first")


def running_total(df: DataFrame, by: str, order: list[Column], amount: str, partitions: int | None = None) -> DataFrame:
    """Add ``_seq``: the sum of ``amount`` over all rows up to this one in the order ``(by, order...)``.

    For rows that stand for ``amount`` equal rows each, this is the position of the last of them.
    """
    tagged = _ranged(df, by, order, partitions)
    parts = tagged.groupBy("_pid").agg(F.sum(amount).alias("_size"), F.min("_mid").alias("_first"))
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.withColumn("_within", F.sum(amount).over(within))
    return summed.join(F.broadcast(_offsets(parts)), "_pid").withColumn(SEQ, F.col("_offset") + F.col("_within")).drop(
        "_pid", "_mid", "_offset", "_first", "_within")


def _ranged(df: DataFrame, by: str, order: list[Column], partitions: int | None) -> DataFrame:
    """The rows in sorted ranges, with their partition (``_pid``) and place in it (``_mid``)."""
    keys = [F.col(by).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(partitions or _parallelism(df), *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # The range boundaries come from a sample that depends on input row order, so two
    # evaluations may partition differently.  The tagged rows are read twice (sizes and
    # positions), so they are written once to the shared checkpoint folder and read from there.
    checkpoint_root(df.sparkSession)
    return tagged.checkpoint(eager=True)


def _offsets(parts: DataFrame) -> DataFrame:
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("_pid", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def with_chunks(seq: DataFrame, overlap: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Assign ``_chunk`` and repeat each chunk's last ``overlap`` rows in the next chunk.

    Repeats carry ``_context = true``: they give the next chunk's first rows
    their preceding rows and must not be reported themselves.  Rows are
    repeated by a generator in the same pass, so the numbered rows are read
    once.
    """
    chunk = F.floor((F.col(SEQ) - 1) / chunk_rows)
    own = F.struct(chunk.alias("c"), F.lit(False).alias("x"))
    if overlap <= 0:
        return seq.withColumn(CHUNK, chunk).withColumn("_context", F.lit(False))
    tail = (F.col(SEQ) - 1) % chunk_rows >= chunk_rows - overlap
    copies = F.when(tail, F.array(own, F.struct((chunk + 1).alias("c"), F.lit(True).alias("x")))).otherwise(
        F.array(own))
    return (seq.withColumn("_copy", F.explode(copies))
            .withColumn(CHUNK, F.col("_copy.c")).withColumn("_context", F.col("_copy.x")).drop("_copy"))
