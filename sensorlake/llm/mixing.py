"""Mix document sources to target weights by hash thresholds.

Every row draws a fixed 36-bit number from a hash of its id and text.  A
source takes each of its rows a whole number of times and those below a
threshold once more.  The threshold is found from sums alone: words by source
and the draw's leading 12 bits, then by the next 12 bits within the bucket
that the budget ends in, then by the last 12.  Rows are never sorted, and
the same rows give the same mix again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.components import beside_texts, saved

LEVELS, LEVEL_BITS = 3, 12

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def draw(id_col: str, text_col: str) -> Column:
    """The row's number, from 0 to 2^36 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - LEVELS * LEVEL_BITS)


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, source, size, draw)`` per row; the size is the number of words, 0 for a null text."""
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw(id_col, text_col).alias("draw"),
    )


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Adds ``target`` to ``sources(source, weight, source_size)``.

    The sources share ``share`` times all words by weight.  A target stops at
    ``max_repeats`` times the source's size, and what it leaves goes to the
    others by weight.  With sources ordered by the level at which they are
    full, the level of the rest is the highest of those found by filling
    the sources before each one.
    """
    full = sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = full.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return full.withColumn("target", F.least("cap", F.col("level") * F.col("weight"))).drop("cap", "level")


def mixing_plan(rows: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = 1.0) -> DataFrame:
    """How often each source takes its rows: ``(source, source_size, target, repeats, threshold)``.

    ``rows`` comes from ``sized`` and ``weights`` has ``(source, weight)``, one
    row per source, null included; a source without a weight takes nothing.  A
    row is taken ``repeats`` times, and once more if its draw is below the
    threshold.  The words taken differ from the target by at most half
    of the row at the threshold (or of the equal rows there, as those share a draw).
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    sources = source_targets(sources.select("s.source", "source_size", F.col("weight").cast("double").alias("weight")), share, max_repeats)
    plan = saved(
        sources.withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long"))
    )
    for level in range(LEVELS):
        rest = (LEVELS - 1 - level) * LEVEL_BITS
        in_reach = rows.alias("r").join(
            plan.select("source", "threshold").alias("p"),
            F.col("r.source").eqNullSafe(F.col("p.source"))
            & (F.shiftright("draw", rest + LEVEL_BITS) == F.col("threshold")),
        )
        buckets = in_reach.groupBy("r.source", F.shiftright("draw", rest).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        buckets = buckets.withColumn("before", upto - F.col("words")).alias("b")
        joined = plan.alias("p").join(
            buckets, F.col("p.source").eqNullSafe(F.col("b.source")) & (F.col("before") <= F.col("budget")), "left"
        )
        last = F.max(F.struct("bucket", "before", "words")).alias("last")
        kept = [c for c in plan.columns if c not in ("budget", "threshold")]
        plan = joined.groupBy(*(F.col(f"p.{c}").alias(c) for c in kept), F.col("budget"), F.col("threshold")).agg(last)
        plan = saved(plan.select(
            *kept,
            (F.col("budget") - F.coalesce("last.before", F.lit(0))).alias("budget"),
            F.coalesce("last.bucket", F.shiftleft("threshold", LEVEL_BITS)).alias("threshold"),
            F.coalesce("last.words", F.lit(0)).alias("words"),
        )).drop(*["words"] * (level < LEVELS - 1))
    at_end = (F.col("words") > 0) & (F.col("budget") * 2 >= F.col("words"))
    return plan.select("source", "source_size", "target", F.col("repeats").cast("int").alias("repeats"),
                       (F.col("threshold") + at_end.cast("long")).alias("threshold"))


def times_taken(rows: DataFrame, plan: DataFrame, source: str = "source", number: str = "draw") -> DataFrame:
    """Adds the source's ``source_size`` and ``target``, and ``times``, how often the mix takes the row."""
    plan = plan.withColumnRenamed("source", "planned_source")
    joined = rows.join(plan, F.col(source).eqNullSafe(F.col("planned_source")), "left")
    times = F.coalesce(F.col("repeats") + (F.col(number) < F.col("threshold")).cast("int"), F.lit(0))
    return joined.withColumn("times", times).drop("planned_source", "repeats", "threshold")


def cycled_weights(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weights dealt to the sources in code-point order, null last, starting again after the last weight."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_place = F.array(*map(F.lit, map(float, weights)))
    return rows.select("source").distinct().withColumn("weight", F.get(by_place, place % len(weights)))


def mixed(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed rows: each row of ``docs`` as often as the plan takes it, numbered from 1 in ``repeat``.

    A column of that name is replaced.
    """
    columns = [c for c in docs.columns if c != "repeat"]
    whole = docs.select(F.struct(*columns).alias("row"), F.col(source_col).alias("source"), draw(id_col, text_col).alias("draw"))
    taken = times_taken(whole, beside_texts(plan)).where("times > 0")
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), "times")).alias("repeat"))
