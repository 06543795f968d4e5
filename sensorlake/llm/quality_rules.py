"""Quality rules on whole texts: counts with fixed limits, and an isolation forest for the rest.

The rules count words, symbols, repeated lines and repeated word groups.  Fixed limits
catch plain cases (too short, mostly repetition).  Other texts are judged by how their rule statistics
compare with those of others: an isolation forest gives unusual texts short paths, and the
limit on that is set so that it misjudges the fewest labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import saved
from sensorlake.llm.isolation_forest import TREE_ROWS, TREES, IsolationForest, grow
from sensorlake.llm.words import SPACED, text_slices

#: Fixed limits: least number of words, greatest percentage of words in repeated groups of three.
MIN_WORDS, MAX_REPEATED = 50, 50

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What the forest looks at: code points in a word, and the shares of symbols and of words in repeated
#: groups.  Long texts are not unusual as such, and repeated lines show as repeated groups.
STATISTICS = ("word_length", "symbols", "repeated")

#: Bytes that begin a code point of a word, and those of ``SYMBOLS``.
_BEGINS = np.array([b & 0xC0 != 0x80 and SPACED[b] != 0x20 for b in range(256)])
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _in_repeated_groups(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Per text, its words that lie in a group of three which the text has twice or more.

    ``words`` has a number for each word, equal for equal words; text ``i`` owns those from ``before[i]`` on.
    """
    n = len(before) - 1
    text = np.repeat(np.arange(n), np.diff(before))
    if len(words) < 3:
        return np.zeros(n, np.int64)
    at = np.flatnonzero(text[2:] == text[:-2])
    group = pd.factorize(words[at] << 32 | words[at + 1])[0]
    group = pd.factorize(group << 32 | words[at + 2])[0]
    group = pd.factorize(group << 32 | text[at])[0]
    found = at[np.bincount(group)[group] > 1]
    inside = np.zeros(len(words), bool)
    inside[found] = inside[found + 1] = inside[found + 2] = True
    return np.bincount(text[inside], minlength=n)


def rule_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``STATISTICS`` of each text, a row per text; a null counts as an empty text.

    Words are runs of anything but ASCII white space, ``word_chars`` their code points.
    ``n_dup_lines`` counts the lines that have a word and equal an earlier line of the text.
    """
    counts, statistics = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros((0, len(STATISTICS)))]
    for _, offsets, data in text_slices(column):
        n = len(offsets) - 1
        text = np.repeat(np.arange(n), np.diff(offsets))
        chars = np.bincount(text[_BEGINS[data]], minlength=n)
        symbols = np.bincount(text[_IS_SYMBOL[data]], minlength=n)
        raw = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        words = [t.split() for t in raw]
        n_words = np.array([len(w) for w in words], np.int64)
        numbers = pa.array([w for t in words for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        lines = [[line for line in t.split(b"\n") if line.strip()] if b"\n" in t else [] for t in raw]
        dup_lines = np.array([len(x) - len(set(x)) for x in lines], np.int64)
        repeated = _in_repeated_groups(numbers, np.append(0, np.cumsum(n_words)))
        counts.append(np.column_stack([n_words, chars, symbols, dup_lines, repeated]))
        some = np.maximum(n_words, 1)
        statistics.append(np.column_stack([chars / some, symbols / np.maximum(chars, 1), repeated / some]))
    return np.concatenate(counts), np.concatenate(statistics)


@dataclass
class RuleModel:
    """The forest and the greatest anomaly that passes; without a forest every text passes."""

    forest: IsolationForest | None
    limit: float

    def anomaly(self, statistics: np.ndarray) -> np.ndarray:
        return self.forest.anomaly(statistics) if self.forest else np.zeros(len(statistics))


def fails_limits(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED * counts[:, 0])


def _limit(judged: DataFrame) -> float:
    """The limit that misjudges the fewest texts, of ``judged(anomaly, net)``; ``net`` is the number of good texts less that of bad ones.

    Each task sums up its own range of anomalies, and only one row a range is gathered.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("anomaly", pa.float64()), ("net", pa.int64())]))
        if table.num_rows:
            anomaly, right = table["anomaly"].to_numpy(), np.cumsum(table["net"].to_numpy())
            best = right.argmax()
            after = anomaly[best + 1] if best + 1 < len(anomaly) else None
            yield pa.RecordBatch.from_pylist(
                [{"first": anomaly[0], "total": right[-1], "most": right[best], "at": anomaly[best], "after": after}],
                pa.schema([("first", pa.float64()), ("total", pa.int64()), ("most", pa.int64()), ("at", pa.float64()), ("after", pa.float64())]))

    judged = judged.groupBy("anomaly").agg(F.sum("net").alias("net"))  # equal texts pass or fail together
    ordered = judged.repartitionByRange("anomaly").sortWithinPartitions("anomaly")
    ranges = sorted(ordered.mapInArrow(summed, "first double, total long, most long, at double, after double").collect())
    before = np.cumsum([0] + [r.total for r in ranges[:-1]])
    i = int(np.argmax(before + [r.most for r in ranges]))
    best = ranges[i]
    after = best.after if best.after is not None else ranges[i + 1].first if i + 1 < len(ranges) else best.at
    return (best.at + after) / 2


def text_statistics(texts: DataFrame, beside: str, text_col: str = "text") -> DataFrame:
    """``STATISTICS`` of the texts within the fixed limits, each with its row's value of column ``beside``."""
    kind = texts.schema[beside].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, statistics = rule_counts(batch.column(1))
            passed = ~fails_limits(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(passed)), *map(pa.array, statistics[passed].T)], [beside, *STATISTICS])

    rows = texts.select(beside, F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(measure, f"`{beside}` {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


def fit_rules(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> RuleModel:
    """Learn from texts labelled 1 (good) or 0; other rows are left out, as are texts that fail the fixed limits."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    return fit_statistics(text_statistics(rows, "label"))


def fit_statistics(measured: DataFrame) -> RuleModel:
    """Learn from ``measured(label, *STATISTICS)``, one row per text labelled 1 (good) or 0.

    The limit is set by every text.  The trees' rows, a few for each tree as isolation forests
    have it, are drawn evenly from all of them.  Without a good text every text passes; without a bad one
    those do that are no more unusual than the good ones.
    """
    measured = saved(measured.groupBy("label", *STATISTICS).agg(F.count("*").alias("n")))
    total, good = measured.agg(F.sum("n"), F.sum(F.col("n") * F.col("label"))).first()
    if not good:
        return RuleModel(None, 0.0)
    # Equal rows are drawn as often as their number asks for, and a hash decides about what is left of it.
    due = F.col("n") * min(1.0, TREES * TREE_ROWS / total)
    places = 1 << 30
    more = F.pmod(F.xxhash64("label", *STATISTICS), F.lit(places)) < (due - F.floor(due)) * places
    drawn = measured.withColumn("times", F.floor(due) + more.cast("int")).where("times > 0").select("times", "label", *STATISTICS).toArrow()
    x = np.column_stack([c.to_numpy() for c in drawn.columns[1:]]).repeat(drawn["times"].to_numpy(), axis=0)
    forest = grow(x[np.lexsort(x.T)][:, 1:])  # the same rows in any order give the same model

    shared = measured.sparkSession.sparkContext.broadcast(forest)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anomaly = shared.value.anomaly(np.column_stack([c.to_numpy() for c in batch.columns[1:]]))
            yield pa.RecordBatch.from_arrays([pa.array(anomaly), batch.column(0)], ["anomaly", "net"])

    net = F.when(F.col("label") == 1, F.col("n")).otherwise(-F.col("n")).alias("net")
    return RuleModel(forest, _limit(measured.select(net, *STATISTICS).mapInArrow(judged, "anomaly double, net long")))


def judge(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, anomaly, base_failed, kept)`` for every row.

    ``base_failed`` marks texts beyond a fixed limit, which are never kept; of the others
    those within the model's limit are.  A null text counts as an empty one; repeated rows come out alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, statistics = rule_counts(batch.column(1))
            failed = fails_limits(counts)
            anomaly = shared.value.anomaly(statistics)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T), pa.array(anomaly), pa.array(failed),
                 pa.array(~failed & (anomaly <= shared.value.limit))],
                ["id", *COUNTS, "anomaly", "base_failed", "kept"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        judged, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", anomaly double, base_failed boolean, kept boolean")
