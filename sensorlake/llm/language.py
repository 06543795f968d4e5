"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter groups (each letter byte with its neighbours),
weighted by how rare a group is and scaled to length one.  The sampled texts of a language are
clustered into a few centroids, as one language may be written in more than one way.  A text gets
the language of the centroid with the highest cosine, and is marked unreliable if it is farther from it than almost
all texts that were learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import saved
from sensorlake.llm.words import LETTERS, mix, text_slices

SIZE_BITS = 12
CENTROIDS = 3

#: Most texts of a language that are learned.
FIT_ROWS = 1_000

#: Texts turned into vectors at once.
_ROWS = 500

UNKNOWN = "und"


def letter_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, counts by text and hashed letter group), a few hundred rows at a time."""
    for at in range(0, len(column), _ROWS):
        for row, offsets, data in text_slices(column.slice(at, _ROWS)):
            letters = np.frombuffer(LETTERS, np.uint8)[data].astype(np.uint64)
            before, after = np.append(np.uint64(0x20), letters[:-1]), np.append(letters[1:], np.uint64(0x20))
            cuts = offsets[:-1][np.diff(offsets) > 0]
            before[cuts] = 0x20
            after[offsets[1:][np.diff(offsets) > 0] - 1] = 0x20
            here = letters != 0x20
            pair = letters[here] << np.uint64(8) | after[here]
            triple = pair << np.uint64(8) | before[here] | np.uint64(1 << 32)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[here] << SIZE_BITS
            counts = sum(
                np.bincount(text + (mix(g) >> np.uint64(64 - SIZE_BITS)).astype(np.int64), minlength=(len(offsets) - 1) << SIZE_BITS)
                for g in (pair, triple))
            yield at + row, counts.reshape(-1, 1 << SIZE_BITS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Weights of the letter groups; per centroid its language, its vector and the least usual cosine."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    usual: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def nearest(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, cosine) of every text."""
        near, cosine = [], []
        for _, counts in letter_groups(column):
            likeness = self.vectors(counts) @ self.centroids.T
            near.append(likeness.argmax(axis=1))
            cosine.append(likeness.max(axis=1))
        return np.concatenate(near or [np.zeros(0, int)]), np.clip(np.concatenate(cosine or [np.zeros(0)]), 0, 1)


def _cluster(x: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of unit vectors, started far apart, and the cosine that 99 of 100 members exceed."""
    centers = _unit(x.mean(axis=0, keepdims=True))
    while len(centers) < min(k, len(x)):
        centers = np.vstack([centers, x[(x @ centers.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        member = (x @ centers.T).argmax(axis=1)
        centers = _unit(np.stack([x[member == i].mean(axis=0) if (member == i).any() else centers[i] for i in range(len(centers))]))
    likeness = x @ centers.T
    member = likeness.argmax(axis=1)
    kept = [i for i in range(len(centers)) if (member == i).any()]
    return centers[kept], np.array([np.quantile(likeness[member == i, i], 0.01) for i in kept])


def fit_languages(texts: DataFrame, text_col: str = "text", language_col: str = "lang", max_rows: int = FIT_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from labelled texts; rows without a language or a letter are left out.

    About ``max_rows`` texts of each language are used at most, chosen by a hash of the
    text.  Each language is clustered in a task of its own.
    """
    rows = texts.select(F.col(language_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    places = 1 << 30
    shares = saved(rows.groupBy("lang").agg(F.least(F.lit(1.0), max_rows / F.count("*")).alias("share")))
    # Without a broadcast, whole languages of texts would move to a task each.
    sample = rows.join(F.broadcast(shares) if shares.count() <= 100_000 else shares, "lang")
    sample = sample.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(places)) < F.col("share") * places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in letter_groups(batch.column(1)):
                packed = [c.astype("<f4").tobytes() for c in np.log1p(counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(packed)), pa.array(packed, pa.binary())], ["lang", "vector"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, having = 0, np.zeros(1 << SIZE_BITS, np.int64)
        for batch in batches:
            for v in batch.column(0).to_pylist():
                having += np.frombuffer(v, "<f4") > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([having.tolist()])], ["n", "having"])

    vectors = saved(sample.select("lang", "text").mapInArrow(count, "lang string, vector binary"))
    sums = vectors.select("vector").mapInArrow(add_up, "n long, having array<long>").select(
        "n", F.posexplode("having").alias("group", "having")).groupBy("group").agg(F.sum("n").alias("n"), F.sum("having").alias("having")).toPandas()
    weights = np.ones(1 << SIZE_BITS)
    weights[sums["group"]] = np.log((1 + sums["n"]) / (1 + sums["having"])) + 1

    def cluster(part):
        import pandas as pd

        x = _unit(np.stack([np.frombuffer(v, "<f4") for v in sorted(part["vector"])]).astype(np.float64) * weights)
        centers, usual = _cluster(x, centroids)
        return pd.DataFrame({"lang": part["lang"].iloc[0], "center": list(centers), "usual": usual})

    found = vectors.groupBy("lang").applyInPandas(cluster, "lang string, center array<double>, usual double").collect()
    found.sort(key=lambda r: (r.lang, r.center))
    return LanguageModel(weights, [r.lang for r in found], np.array([r.center for r in found]).reshape(-1, 1 << SIZE_BITS), np.array([r.usual for r in found]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``reliable`` to every row.

    Columns of these names are replaced.  A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, reliable boolean")
    def identify(texts):
        import pandas as pd

        model = shared.value
        near, cosine = model.nearest(pa.array(texts, pa.string(), from_pandas=True))
        return pd.DataFrame({"lang_pred": np.array(model.languages, object)[near], "score": cosine, "reliable": cosine >= model.usual[near]})

    text = F.col(text_col).cast("string")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("reliable"))
    known = text.rlike(r"\p{L}") if model.languages else F.lit(False)
    found = F.when(known, identify(text)).otherwise(unknown) if model.languages else unknown
    added = ("lang_pred", "score", "reliable")
    rows = docs.withColumn("_found", found).select(*(c for c in docs.columns if c not in added), "_found")
    return rows.select("*", *(F.col(f"_found.{c}").alias(c) for c in added)).drop("_found")
