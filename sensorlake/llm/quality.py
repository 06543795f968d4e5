"""Quality scores from an additive model over simple measures of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.additive_model import AdditiveModel, fit
from sensorlake.llm.samples import bounded_sample
from sensorlake.llm.words import SPACED, gram_hashes, owners, text_slices, word_hashes

#: Most labelled texts that are fitted.
FIT_ROWS = 50_000

#: Kinds of bytes whose share of the text is a measure.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digits": b"0123456789",
    "space": b" \t\r\f\v", "breaks": b"\n", "stops": b".?", "commas": b",;:", "shouts": b"!", "bars": b"|",
    "symbols": b"#$%&*+<=>@\\^_`{}~/[]", "not_ascii": bytes(range(128, 256)),
}
MEASURES = (*KINDS, "log_words", "word_length", "distinct_words", "repeated_next", "distinct_pairs")


def measures(column: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; all zero for a text that is null or empty."""
    kind = np.full(256, len(KINDS), np.uint8)
    for i, found in enumerate(KINDS.values()):
        kind[list(found)] = i
    out = []
    for _, offsets, data in text_slices(column):
        n = len(offsets) - 1
        text = np.repeat(np.arange(n), np.diff(offsets))
        width = len(KINDS) + 1
        counts = np.bincount(text * width + kind[data], minlength=n * width).reshape(n, width)
        size = np.maximum(np.diff(offsets), 1)
        words, before = word_hashes(offsets, data, SPACED)
        n_words = np.diff(before)
        some = np.maximum(n_words, 1)

        def distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
            hashes, owner = hashes[owner >= 0], owner[owner >= 0]
            order = np.lexsort((hashes, owner))
            h, o = hashes[order], owner[order]
            new = np.append(True, (h[1:] != h[:-1]) | (o[1:] != o[:-1]))[: len(h)]
            return np.bincount(o[new], minlength=n)

        pair_owner = owners(before, 2)
        same = (words[1:] == words[:-1]) & (pair_owner >= 0) if len(words) else np.zeros(0, bool)
        inside = size - counts[:, 3] - counts[:, 4]
        out.append(np.column_stack([
            counts[:, : len(KINDS)] / size[:, None], np.log1p(n_words), np.where(n_words > 0, inside / some, 0),
            distinct(words, owners(before)) / some, np.bincount(pair_owner[same], minlength=n) / some,
            distinct(gram_hashes(words, 2), pair_owner) / some,
        ]))
    return np.concatenate(out) if out else np.zeros((0, len(MEASURES)))


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", max_rows: int = FIT_ROWS) -> AdditiveModel:
    """Learn from 0/1 labels; rows with another label or none are left out.

    At most about ``max_rows`` rows are used, chosen by a hash of the text, and only
    their measures leave the executors.  Without any usable row every text scores one half.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    rows, _, _ = bounded_sample(rows, max_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measures(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T)], ["label", *MEASURES])

    table = rows.mapInArrow(measure, "label int, " + ", ".join(f"{m} double" for m in MEASURES)).toArrow()
    x = np.column_stack([c.to_numpy() for c in table.columns])
    x = x[np.lexsort(x.T)]  # the same rows in any order give the same model
    return fit(x[:, 1:], x[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds ``score_col``, from 0 to 1, to every row; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(shared.value.probability(measures(pa.array(texts, pa.string(), from_pandas=True))))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
