"""Corpus jobs: each takes ``(spark, tables)``, a folder of Parquet tables, and returns its result."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    decontamination,
    host_reputation,
    infilling,
    language,
    mixing,
    periodic,
    pseudonyms,
    quality,
    quality_rules,
    repeats,
    simhash,
    toxicity,
    vectors,
)
from sensorlake.llm.samples import with_labels
from sensorlake.session import table_path

#: Curated url rules: verdict, and host with path.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: The key of the pseudonyms; a real run sets its own secret here.
PSEUDONYM_KEY_SETTING, EXAMPLE_KEY = "spark.sensorlake.pseudonymKey", "example key, not a secret"

#: Weights of the sources in code-point order, share of all words to take, most repeats of a source.
MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS = (3, 1, 2), 1.5, 2


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the session; without one a key that anyone can read, with a warning."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, EXAMPLE_KEY)
    if key == EXAMPLE_KEY:
        warnings.warn(f"{PSEUDONYM_KEY_SETTING} is not set: anyone can reverse pseudonyms made with the example key", stacklevel=2)
    return key


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _split(column: str, parts: int, held_out: int) -> Column:
    """Whether a row is held out of learning: one of ``parts`` equal parts by its id."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % parts == held_out


def _learned_from(spark: SparkSession, tables: str, label: str, held_out: Column, max_rows: int) -> DataFrame:
    labels = _table(spark, tables, "labels").where(~held_out)
    return with_labels(_table(spark, tables, "documents").select("doc_id", "text"), labels, label, max_rows)


def _scored(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by the url rules and its host's reputation."""
    judged = host_reputation.judge_urls(_table(spark, tables, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_rate", "block_rate_low")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    rows = mixing.saved(mixing.sized(_table(spark, tables, "documents")))
    plan = mixing.mixing_plan(rows, mixing.cycled_weights(rows, MIX_WEIGHTS), MIX_SHARE, MIX_REPEATS)
    taken = mixing.times_taken(rows, plan)
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """The words of each document that lie in passages of benchmark items, and the items."""
    hits = decontamination.benchmark_hits(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labelled ones."""
    held_out = _split("doc_id", 5, 0)
    docs = _table(spark, tables, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    model = toxicity.fit_toxicity(_learned_from(spark, tables, "toxic", held_out, toxicity.FIT_ROWS))
    return _scored(toxicity.score_toxicity(docs, model))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality, learned from two thirds of the labelled ones."""
    held_out = _split("doc_id", 3, 1)
    docs = _table(spark, tables, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    model = quality.fit_quality(_learned_from(spark, tables, "quality", held_out, quality.FIT_ROWS))
    return _scored(quality.score_quality(docs, model))


def pseudonymized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with pseudonyms for personal data, and how many values of each kind were replaced."""
    docs = _table(spark, tables, "documents")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark), count_col="replaced")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn("held_out", _split("doc_id", 4, 2))
    model = language.fit_languages(docs.where("not held_out").select("text", "lang"))
    return language.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score", "reliable")


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's near duplicates: how many, their group, and whether it is the one to keep."""
    found = vectors.near_vectors(_table(spark, tables, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    found = repeats.without_repeats(_table(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's rule counts, and whether it passes the fixed limits and the learned one."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    labels = _table(spark, tables, "labels").select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)").distinct()
    # Labels meet the statistics of the texts, not the texts, so that all of them can be learned from.
    model = quality_rules.fit_statistics(quality_rules.text_statistics(docs, "doc_id").join(labels, "doc_id"))
    judged = quality_rules.judge(docs, model)
    return judged.select(F.col("id").alias("doc_id"), *quality_rules.COUNTS, "base_failed", "kept", "anomaly")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each of ``docs(doc_id, text)`` has and the longest, with digests of all runs and of the collapsed text.

    Of equally long runs that with the least start counts, then that with the least period.
    The longest run's columns are null where there is none; ``exponent_milli`` says how often its period fits, in thousandths.
    """
    longest = F.array_max(F.transform(
        "runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("below"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic.collapse_runs(docs).withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.below")).alias("period"), F.expr("1000 * longest.length div -longest.below").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def infilling_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    rearranged = infilling.restore(infilling.fill_in_middle(_table(spark, tables, "documents")))
    return rearranged.select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        "output_sha256", F.sha2("restored", 256).alias("restored_sha256"))
