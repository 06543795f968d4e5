"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import saved


def bounded_sample(rows: DataFrame, max_rows: int) -> tuple[DataFrame, int, int]:
    """About ``max_rows`` of ``rows(text, label)`` at most, with their number and the sum of their labels.

    A hash of the text decides, so a rerun picks the same rows.
    """
    total = rows.count()
    if total > max_rows:
        places = 1 << 30
        rows = rows.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(places)) < int(places * max_rows / total))
    rows = saved(rows)
    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    return rows, n, positive


def with_labels(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that have a 0/1 label, about ``max_rows`` of them at most, with ``label_col``.

    Labels are chosen by a hash of the id before the join, so the texts stay where
    they are: the chosen labels are broadcast once their number is known to be within twice the bound.
    """
    labels = labels.select(id_col, label_col).where(F.col(label_col).isin(0, 1)).distinct()
    total = labels.count()
    if total > max_rows:
        places = 1 << 30
        labels = labels.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(places)) < int(places * max_rows / total))
    labels = saved(labels)
    docs = docs.drop(label_col)
    return docs.join(F.broadcast(labels) if labels.count() <= 2 * max_rows else labels, id_col)
