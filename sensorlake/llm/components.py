"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder.

    Later readers survive lost executors and do not repeat the work.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Most rows of a narrow table that are sent to every task, some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def beside_texts(narrow: DataFrame) -> DataFrame:
    """A saved table of keys for a join with whole texts: sent to them while it is small, so the texts stay where they are."""
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow


def row_key(id_: Column, text: Column) -> Column:
    """What tells rows apart when different texts share an id; ordered by id, null ids last."""
    return F.struct(id_.isNull().alias("no_id"), id_.alias("id"), F.xxhash64(text.cast("string")).alias("digest"))


def _pointed_to_least(edges: DataFrame, keep_center: bool) -> DataFrame:
    """Point all neighbours ``b`` of each node ``a`` at the least of them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = edges.join(least, "a")
    if keep_center:
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its least node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours the least node it knows, then its smaller ones.  Every step
    is an aggregation and a join whose one side holds a node once, so nodes with very
    many neighbours can be split.  Loops and edges with a null end are ignored.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _pointed_to_least(both, keep_center=False).distinct()
        edges = saved(_pointed_to_least(larger, keep_center=True).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def least_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for each of ``nodes(node, first_id)``: the least id of all nodes it is connected to."""
    groups = connected_components(edges)
    joined = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return joined.select("node", "component").join(least, "component").select("node", "component_id")
