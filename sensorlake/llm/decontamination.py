"""Find benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words, and a window is
the set of its two-word shingles (a one-word window is its word).  A document that holds the
whole window holds every shingle, so it is enough to look for the one that is
rarest in all documents.  Where that shingle turns up, the window's length
and the shingle's place in it say where the window would begin and end; if that lies within
the document, the words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import beside_texts, row_key, saved
from sensorlake.llm.words import ALPHANUMERIC, gram_hashes, mix, owners, text_slices, word_hashes

WINDOW_WORDS = 10

#: Size of the bitmap that spares most shingles the join.  It is fixed: a very
#: large benchmark fills it and more shingles go to the join, with the same result.
FILTER_BITS = 24

_ONE_WORD = np.uint64(0xA5A5A5A5A5A5A5A5)


def _words(text: bytes) -> list[bytes]:
    return text.translate(ALPHANUMERIC).split()


def _shingles(offsets: np.ndarray, data: np.ndarray, singles: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text number, place) of all shingles, and the word counts of the texts."""
    words, counts = word_hashes(offsets, data, ALPHANUMERIC)
    text = owners(counts, 2)
    at = np.flatnonzero(text >= 0)
    found = [(gram_hashes(words, 2)[at], text[at], at - counts[text[at]])]
    if singles:
        text = owners(counts)
        found.append((mix(words ^ _ONE_WORD), text, np.arange(len(words)) - counts[text]))
    return *map(np.concatenate, zip(*found)), np.diff(counts)


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(item, words, start, shingle)``: every window of every item with each of its shingles by place.

    An item of fewer words is one window; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = _words((text or "").encode())
                if not words:
                    continue
                n = min(window_words, len(words))
                joined = np.frombuffer(b" ".join(words), np.uint8)
                hashes, _, place, _ = _shingles(np.array([0, len(joined)]), joined, singles=n == 1)
                order = np.argsort(place, kind="stable")
                hashes = (hashes[-len(words) :] if n == 1 else hashes[order]).view(np.int64)
                each = max(1, n - 1)
                starts = np.arange(len(words) - n + 1)
                texts = [b" ".join(words[s : s + n]).decode() for s in starts]
                for i in range(0, len(starts), 1000):
                    part = starts[i : i + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([item] * (len(part) * each), pa.string()),
                        pa.array(texts[i : i + 1000]).take(pa.array(np.repeat(np.arange(len(part)), each))),
                        pa.array(np.tile(np.arange(each, dtype=np.int32), len(part))),
                        pa.array(hashes[(part[:, None] + np.arange(each)).ravel()]),
                    ], ["item", "words", "place", "shingle"])

    return items.mapInArrow(cut, "item string, words string, place int, shingle long")


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """One bit for each value of the leading ``FILTER_BITS`` bits that a shingle has."""
    places = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    words = shingles.select(places.alias("at")).groupBy(F.shiftright("at", 5).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(at & 31 as int)))").alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    found = words.toArrow()
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def _shingle_counts(texts: DataFrame, wanted, singles: bool) -> DataFrame:
    """``(shingle, n)`` over all texts for the shingles in the broadcast bitmap, summed by task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                hashes = _shingles(offsets, data, singles)[0]
                found, n = np.unique(hashes[_has(wanted.value, hashes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _places(texts: DataFrame, wanted, singles: bool, reach: int, id_type: str) -> DataFrame:
    """One row per text: id, number of words, and the places of wanted shingles with the words around them."""
    found_type = pa.struct([("place", pa.int32()), ("shingle", pa.int64()), ("left", pa.int32()), ("around", pa.string())])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                hashes, text, place, n_words = _shingles(offsets, data, singles)
                hit = np.flatnonzero(_has(wanted.value, hashes))
                found: list[list] = [[] for _ in n_words]
                last, words = -1, []
                for t, p, h in sorted(zip(text[hit].tolist(), place[hit].tolist(), hashes[hit].view(np.int64).tolist())):
                    if t != last:
                        last, words = t, _words(data[offsets[t] : offsets[t + 1]].tobytes())
                    left = min(p, reach)
                    around = b" ".join(words[p - left : p + reach + 1]).decode()
                    found[t].append({"place": p, "shingle": h, "left": left, "around": around})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n_words)), pa.array(n_words.astype(np.int64)), pa.array(found, pa.list_(found_type))],
                    ["id", "n_words", "found"])

    return texts.mapInArrow(
        look, f"id {id_type}, n_words long, found array<struct<place int, shingle long, left int, around string>>")


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """``(id, n_words, n_hit, items)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of an item's window,
    ``items`` lists the ids (as strings, sorted) of the items with such windows.
    Texts that are null or have no words hit nothing; repeated rows come back
    as often as they came; a null item id counts as an item with an empty id.
    """
    context = docs.sparkSession.sparkContext
    windows = saved(item_windows(
        items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).cast("string").alias("text")),
        window_words))
    singles = not windows.where(~F.contains("words", F.lit(" "))).isEmpty()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    counts = _shingle_counts(texts.select("text"), context.broadcast(_bitmap(windows.select("shingle"))), singles)
    rarest = saved(
        windows.select("words", "place", "shingle").distinct().join(counts, "shingle")
        .groupBy("words").agg(F.min(F.struct("n", "shingle", "place")).alias("rarest"), F.count("*").alias("known"))
        .select("words", F.size(F.split("words", " ")).alias("length"), "known", "rarest.shingle", F.col("rarest.place").alias("offset"))
        .where(F.col("known") >= F.greatest(F.col("length") - 1, F.lit(1)))  # a shingle that no document has rules the window out
    )
    wanted = context.broadcast(_bitmap(rarest.select("shingle")))
    rows = saved(_places(texts, wanted, singles, window_words, docs.schema[id_col].dataType.simpleString()))
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    found = rows.select("row", F.explode("found").alias("f")).select("row", "f.*")
    starts = F.col("left") - F.col("offset")
    there = F.slice(F.split("around", " "), starts + 1, F.col("length"))
    hits = saved(
        found.join(rarest, "shingle").where(starts >= 0)
        .where(F.array_join(there, " ") == F.col("words"))
        .select("row", (F.col("place") - F.col("offset")).alias("start"), "length", "words")
    )
    covered = (
        hits.select("row", "start", "length").distinct()
        .select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")).distinct()
        .groupBy("row").agg(F.count("*").alias("n_hit"))
    )
    named = (
        hits.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words")
        .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return rows.select("row", "id", "n_words").join(covered.join(named, "row"), "row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text has no benchmark window, whatever other texts share their id."""
    keyed = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    hit = saved(benchmark_hits(keyed, items, "key", "text", window_words=window_words).where("n_hit > 0").select("id").distinct())
    same = row_key(F.col(f"d.{id_col}"), F.col(f"d.{text_col}")) == F.col("h.id")
    return docs.alias("d").join(beside_texts(hit).alias("h"), same, "left_anti")
