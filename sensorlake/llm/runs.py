"""Groups of equal keys in sorted Arrow batches, handed on whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: Most keys of large groups that are sent to every task.
BROADCAST_KEYS = 1_000_000


def grouped_in_parts(rows: DataFrame, key: str, member: str, max_rows: int, large: DataFrame | None = None) -> DataFrame:
    """``rows`` sorted by ``key`` and ``part``, so that members of a key meet in bounded groups.

    Keys with one row are dropped.  The rows of a key with more than ``max_rows``
    are dealt to blocks by a hash of ``member``; every pair of blocks is a part, and a part of two
    blocks has ``low_block`` and ``high_block`` apart.  Any two rows meet in some part.

    ``large`` has the keys with more than ``max_rows`` rows and their number ``n``, if the caller
    knows them.  Then no key is gathered to be counted, and keys with one row stay.
    """
    if large is None:
        rows_n = rows.withColumn("n", F.count("*").over(Window.partitionBy(key))).where("n > 1")
    else:
        large = F.broadcast(large) if large.count() <= BROADCAST_KEYS else large
        rows_n = rows.join(large, key, "left").withColumn("n", F.coalesce("n", F.lit(1)))
    blocks, block, other = F.col("blocks"), F.col("block"), F.col("other")
    return (
        rows_n.withColumn("blocks", F.ceil(F.col("n") / max_rows).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low_block", F.least(block, other)).withColumn("high_block", F.greatest(block, other))
        .withColumn("part", F.col("low_block") * blocks + F.col("high_block"))
        .select(key, "part", *(c for c in rows.columns if c != key), "block", "low_block", "high_block")
        .repartition(key, "part").sortWithinPartitions(key, "part")
    )


class Run:
    """Rows of one or more whole groups; ``bounds`` has each group's first row, then the end."""

    def __init__(self, table: pa.Table, bounds: np.ndarray) -> None:
        self.table, self.bounds = table, bounds

    def column(self, i: int) -> pa.Array:
        return self.table.column(i).combine_chunks()


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[Run]:
    """The sorted rows again, cut only between groups of equal ``keys`` (integers, not null)."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is not None and last != tuple(c[0] for c in columns)
        last = tuple(c[-1] for c in columns)
        starts = np.flatnonzero(new)
        if len(starts):
            cut = int(starts[-1])
            held.append(batch.slice(0, cut))
            yield _run(held, keys)
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield _run(held, keys)


def _run(held: list[pa.RecordBatch], keys: list[str]) -> Run:
    table = pa.Table.from_batches(held)
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        c = table.column(k).to_numpy()
        new[1:] |= c[1:] != c[:-1]
    return Run(table, np.append(np.flatnonzero(new), table.num_rows))
