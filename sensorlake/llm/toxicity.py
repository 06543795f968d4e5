"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words (letters only, A-Z folded) and their first 4, 5 and 7 bytes, so
inflected forms share terms.  Each term counts once however often it occurs.  The machine weighs terms and pairs of
terms, so words that are harmful only together are learned as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.factorization import FactorizationMachine, fit_selected
from sensorlake.llm.samples import bounded_sample
from sensorlake.llm.words import LETTERS, text_slices, word_hashes

TERM_BITS = 20
STEMS = (4, 5, 7)

#: Most labelled texts that are fitted, and the fewest of them that a term must occur in to be learned.
FIT_ROWS = 10_000
MIN_TEXTS = 10


def _terms(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, terms, starts) of row ranges: each row's distinct terms in order, only those that are ``wanted``."""
    for row, offsets, data in text_slices(column):
        *hashes, counts = word_hashes(offsets, data, LETTERS, *STEMS)
        text = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
        terms = np.stack(hashes) >> np.uint64(64 - TERM_BITS)
        both = (text.astype(np.uint64) << np.uint64(TERM_BITS)) | terms
        both = np.unique(both if wanted is None else both[wanted[terms]])
        starts = np.searchsorted(both, np.arange(len(offsets), dtype=np.uint64) << np.uint64(TERM_BITS))
        yield row, (both & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64), starts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << TERM_BITS, np.int64)
    for batch in batches:
        for _, terms, _ in _terms(batch.column(0)):
            counts += np.bincount(terms, minlength=1 << TERM_BITS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["term", "n"])


@dataclass
class ToxicityModel:
    """The terms that matter, in order, and the machine over their places."""

    terms: np.ndarray
    machine: FactorizationMachine

    def wanted(self) -> np.ndarray:
        out = np.zeros(1 << TERM_BITS, bool)
        out[self.terms] = True
        return out

    def scores(self, column: pa.Array, wanted: np.ndarray) -> np.ndarray:
        out = [self.machine.probability(np.searchsorted(self.terms, terms), starts) for _, terms, starts in _terms(column, wanted)]
        return np.concatenate(out) if out else np.zeros(0)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 max_rows: int = FIT_ROWS, min_texts: int = MIN_TEXTS) -> ToxicityModel:
    """Learn from 0/1 labels; rows with another label or none are left out.

    At most about ``max_rows`` rows are used, chosen by a hash of the text, with every hashed term that
    ``min_texts`` of them have.  Without any usable row every text scores one half.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    rows, _, _ = bounded_sample(rows, max_rows)
    counts = rows.select("text").mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    terms = np.sort(counts.where(F.col("n") >= min_texts).select("term").toArrow().column(0).to_numpy())  # at most 2 ** TERM_BITS
    wanted = np.zeros(1 << TERM_BITS, bool)
    wanted[terms] = True

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, starts in _terms(batch.column(0), wanted):
                places = pa.array(np.searchsorted(terms, found), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), places)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(row, len(lists)) for i in (1, 2)), lists], ["label", "digest", "terms"])

    table = rows.select("text", "label", F.xxhash64("text").alias("digest")).mapInArrow(keep, "label int, digest long, terms array<int>").toArrow()
    labels = table.column("label").to_numpy()
    if not len(labels):
        return ToxicityModel(terms, FactorizationMachine(0.0, np.zeros(0), np.zeros((0, 1))))
    # The same rows in whatever order they arrive give the same model.
    order = np.lexsort((labels, table.column("digest").to_numpy()))
    lists = table.column("terms").combine_chunks().take(pa.array(order))
    starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    machine = fit_selected(lists.flatten().to_numpy(), starts, labels[order], len(terms))
    matters = (machine.w != 0) | machine.v.any(axis=1)
    return ToxicityModel(terms[matters], FactorizationMachine(machine.bias, machine.w[matters], machine.v[matters]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds ``score_col``, from 0 to 1, to every row; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        model = shared.value
        return pd.Series(model.scores(pa.array(texts, pa.string(), from_pandas=True), model.wanted()))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
