"""From raw documents to a training mix.

Five stages, each written as Parquet and read again by the next: drop documents of
low quality, keep one of each group of near duplicates, drop documents with benchmark passages,
replace personal data with pseudonyms, and mix the sources to target weights.

``run(spark, tables)`` applies them to the ``documents`` of a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import decontamination, jobs, mixing, pseudonyms, quality, simhash
from sensorlake.llm.samples import with_labels
from sensorlake.session import scratch_path, table_path


def keep_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model, learned from all labels, rates one half or better."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    model = quality.fit_quality(with_labels(docs.select("doc_id", "text"), labels, "quality", quality.FIT_ROWS))
    return quality.score_quality(docs, model, score_col="_quality").where("_quality >= 0.5").drop("_quality")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the least id, of each group of near duplicates."""
    return simhash.keep_one(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(table_path(tables, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; the length follows the new text."""
    named = pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark))
    return named.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else named


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mix itself: a row for each time a document is taken, numbered from 1 in ``repeat``."""
    rows = mixing.saved(mixing.sized(docs))
    plan = mixing.mixing_plan(rows, mixing.cycled_weights(rows, jobs.MIX_WEIGHTS), jobs.MIX_SHARE, jobs.MIX_REPEATS)
    return mixing.mixed(docs, plan)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` in ``tables``; returns the mix."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
