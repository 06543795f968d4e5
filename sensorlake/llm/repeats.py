"""Remove passages that also occur in an earlier document, by seed and extend.

Seeds are winnowed anchors: of every few consecutive word groups the one with the least
hash, so two documents that share a passage of the minimum length share an anchor in it.  Documents
are joined on their anchors.  Where an anchor is shared, the match is extended both ways word by word:
each window of the minimum length around the anchor is looked up among all documents that share it, and
windows that begin in an earlier document are repeats.  Overlapping windows add up to the
maximal repeated passages.  Passages are compared through 64-bit hashes and aggregation, never pair by
pair, so a passage that a third of all documents hold costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.components import saved
from sensorlake.llm.words import SPACED, gram_hashes, owners, text_slices, word_hashes

MIN_WORDS = 13
ANCHOR_WORDS = 5


def _anchors(words: np.ndarray, counts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, anchor hash, window hash) of every window of ``min_words`` words.

    A window's anchor is its group of ``ANCHOR_WORDS`` words with the least hash.
    """
    size = min(ANCHOR_WORDS, min_words)
    text = owners(counts, min_words)
    if not len(text):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    groups = gram_hashes(words, size)
    least = groups[: len(text)].copy()
    for i in range(1, min_words - size + 1):
        np.minimum(least, groups[i : i + len(text)], out=least)
    at = np.flatnonzero(text >= 0)
    return text[at], at - counts[text[at]], least[at], gram_hashes(words, min_words)[at]


def _seeds(min_words: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                text, _, anchor, _ = _anchors(*word_hashes(offsets, data, SPACED), min_words)
                # Consecutive windows mostly share their anchor.
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(text)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).take(pa.array(text[new] + row)) for i in (0, 2)), pa.array(anchor[new].view(np.int64))],
                    ["id", "hash", "anchor"])

    return seeds


def _windows(min_words: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column(2)
            for row, offsets, data in text_slices(batch.column(1)):
                text, start, anchor, window = _anchors(*word_hashes(offsets, data, SPACED), min_words)
                part = shared.slice(row, len(offsets) - 1)
                wanted = part.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                owner = np.repeat(np.arange(len(part)), part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                # Anchors are looked up together with their text.
                salt = np.uint64(0x9E3779B97F4A7C15)
                hit = np.isin(anchor + text.astype(np.uint64) * salt, wanted + owner.astype(np.uint64) * salt)
                at = pa.array(text[hit] + row)
                which = batch.column(3).take(at).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), pa.array(which << 32 | start[hit]), pa.array(window[hit].view(np.int64))],
                    ["id", "place", "window"])

    return windows


def _cut(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, starts, copy in zip(batch.column(1), batch.column(2), batch.column(3).to_pylist()):
                words = text.as_buffer().to_pybytes().split()
                n_words.append(len(words))
                if copy and len(words) >= min_words:
                    words = []
                elif starts.is_valid:
                    starts = starts.values.to_numpy()
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + min_words, -1)
                    keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    words = [words[i] for i in keep]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    return cut


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, n_words, n_removed, kept)`` for every row: the text without repeated passages, words joined by one space.

    Words are runs of anything but ASCII white space.  A word goes if it lies in a run
    of ``min_words`` words that also begins in a row with a smaller id.  Null texts have no
    words.  Rows with the same id do not remove each other's passages; rows with a null id lose nothing and remove nothing.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    # A later copy of a whole text goes whole, so only the first of equal texts is searched,
    # and an anchor counts as shared only if different texts have it.
    firsts = saved(texts.where("id is not null").groupBy("hash").agg(F.min("id").alias("first_id")))
    # Different texts under one id are numbered to tell them apart; ``which`` is zero for all others.
    several = firsts.groupBy("first_id").count().where("count > 1").select("first_id")
    numbered = firsts.join(several, "first_id").select(
        "hash", (F.row_number().over(Window.partitionBy("first_id").orderBy("hash")) - 1).alias("which"))
    firsts = firsts.join(numbered, "hash", "left").select("hash", "first_id", F.coalesce("which", F.lit(0)).alias("which"))
    seeds = texts.where("id is not null").mapInArrow(_seeds(min_words), f"id {kind}, hash long, anchor long")
    shared = seeds.groupBy("anchor").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least < most")
    by_text = seeds.select("id", "anchor").join(shared.select("anchor"), "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    # Saved, as the search for windows reads it twice.
    seeded = saved(firsts.join(by_text, F.col("first_id") == F.col("id")).select("hash", "first_id", "which", "anchors"))
    # The joins with the texts below are on their hash and share one exchange of them.
    windows = _with_first(texts, seeded).where("id = first_id").select("id", "text", "anchors", "which").mapInArrow(
        _windows(min_words), f"id {kind}, place long, window long")
    lead = windows.groupBy("window").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    repeats = windows.join(lead, "window").where("lead < id").groupBy(
        F.col("id").alias("first_id"), F.shiftright("place", 32).cast("int").alias("which"),
    ).agg(F.collect_set(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("starts"))
    found = firsts.join(repeats, ["first_id", "which"], "left").select("hash", "first_id", "starts")
    return _with_first(texts, found, "left").select(
        "id", "text", F.when(F.col("id") == F.col("first_id"), F.col("starts")).alias("starts"),
        F.coalesce(F.col("id") > F.col("first_id"), F.lit(False)).alias("copy"),
    ).mapInArrow(_cut(min_words), f"id {kind}, n_words long, n_removed long, kept string")


def _with_first(texts: DataFrame, firsts: DataFrame, how: str = "inner") -> DataFrame:
    """Texts with what ``firsts`` says about their hash; the narrow side is hashed, so texts need no sorting."""
    return texts.join(firsts.hint("shuffle_hash"), "hash", how)
