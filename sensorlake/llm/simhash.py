"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most four bits are found by fuzzy hashing with
the binary Golay code.  Cut the 64 bits into six blocks: four errors leave at
least two blocks untouched, and of the rest some pair of blocks holds at most
two errors.  Two 23-bit words at most two bits apart always have a Golay
codeword in common among those near each of them (one or six per word), so a
key made of two exact blocks and one nearby codeword index is shared by every
pair within the distance.  Fifteen choices of blocks cover every way in which
four errors can fall.  Keys only propose pairs; the bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import beside_texts, least_ids, row_key, saved
from sensorlake.llm.runs import grouped_in_parts, whole_runs

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: First bit and width of the six blocks.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Pairs of blocks compared exactly, each with the pair that is matched through the Golay code.
CHOICES = {
    (0, 1): (2, 3), (0, 2): (3, 4), (0, 3): (1, 2), (0, 4): (2, 3), (0, 5): (1, 3),
    (1, 2): (0, 4), (1, 3): (0, 5), (1, 4): (0, 2), (1, 5): (2, 4), (2, 3): (1, 5),
    (2, 4): (1, 3), (2, 5): (0, 1), (3, 4): (1, 5), (3, 5): (1, 4), (4, 5): (0, 2),
}
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0xC75

#: Fingerprints of one key that are compared in one go; larger groups are cut into blocks.
GROUP_ROWS = 20_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text; zero if it has no words.

    Repeated shingles count each time.  A text with fewer words than a
    shingle is a single shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[len(words) - n :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 15):
        part = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts[i : i + (1 << 15)], ends[i : i + (1 << 15)])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY << (bit - 11)
    return word


def _near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, what to flip to reach the codewords within four bits, and how many there are."""
    bits = [_syndrome(1 << i) for i in range(23)]
    flips: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = flip = 0
            for i in places:
                syndrome ^= bits[i]
                flip |= 1 << i
            flips[syndrome].append(flip)
    return np.array([f + [0] * (6 - len(f)) for f in flips], np.uint64), np.array([len(f) for f in flips])


class _Keys:
    """The keys of fingerprints, made a column at a time."""

    def __init__(self) -> None:
        self.flips, self.known = _near_codewords()
        self.low = np.array([_syndrome(i) for i in range(1 << 12)], np.int64)
        self.high = np.array([_syndrome(i << 12) for i in range(1 << 11)], np.int64)

    def of(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(key, index into ``prints``), several for each fingerprint."""
        cut = [(prints >> np.uint64(s)) & np.uint64((1 << w) - 1) for s, w in BLOCKS]
        keys, rows = [], []
        for k, ((a, b), (c, d)) in enumerate(CHOICES.items()):
            exact = cut[a] | cut[b] << np.uint64(11) | np.uint64(k << 22)
            word = cut[c] | cut[d] << np.uint64(11)
            syndrome = self.low[word & np.uint64(0xFFF)] ^ self.high[word >> np.uint64(12)]
            for i in range(6):
                has = np.flatnonzero(self.known[syndrome] > i)
                codeword = (word[has] ^ self.flips[syndrome[has], i]) >> np.uint64(11)
                keys.append(exact[has] << np.uint64(12) | codeword)
                rows.append(has)
        return np.concatenate(keys), np.concatenate(rows)


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = _Keys()
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        key, row = keys.of(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(prints[row])], ["key", "fp"])


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the distance that connect all fingerprints such links can connect."""
    left = prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            found = left[near]
            if len(found):
                yield np.full(len(found), at), found
                queue.extend(found)
                left = left[~near]


def _link(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in whole_runs(batches, ["key", "part"]):
            prints = run.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            bounds = run.bounds
            sizes = np.diff(bounds)
            a, b = [], []
            pairs = bounds[:-1][sizes == 2]  # by far the most
            near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits
            a.append(prints[pairs[near]])
            b.append(prints[pairs[near] + 1])
            for s, n in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
                for x, y in _forest(prints[s : s + n], max_bits):
                    a.append(x)
                    b.append(y)
            links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    return links


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(a, b)`` links of at most ``max_bits`` differing bits that connect what all such links connect.

    ``prints`` has each fingerprint once, in ``fp`` (a signed 64-bit integer).
    Keys with a single fingerprint are dropped at once.  A key shared by more
    than ``group_rows`` fingerprints is cut into blocks, and each pair of blocks
    is a group of its own, so no task holds an unbounded group.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find pairs of at most four differing bits")
    keyed = prints.select("fp").mapInArrow(_add_keys, "key long, fp long")
    grouped = grouped_in_parts(keyed, "key", "fp", group_rows).select("key", "part", "fp")
    return grouped.mapInArrow(_link(max_bits), "a long, b long").distinct()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` for every row, the fingerprint as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(compute, f"id {kind}, fp long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id, fp, component_id)``: each row's fingerprint and the least id of its group.

    Groups are all rows reachable over links of at most ``max_bits`` bits.  A
    null or wordless text has fingerprint zero and is linked like any other;
    repeated rows come back as often as they came.  The least id of a group
    ignores null ids and is null only if the group has no other.
    """
    rows = saved(fingerprints(docs, id_col, text_col, shingle_words))
    first = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = least_ids(first.withColumnRenamed("fp", "node"), linked_fingerprints(first, max_bits))
    return rows.join(groups.withColumnRenamed("node", "fp"), "fp").select("id", "fp", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the least id stays.

    Null ids come last.  Different texts under one id are different rows; of
    rows that repeat both id and text, one stays.
    """
    keyed = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    found = near_duplicates(keyed, "key", "text", shingle_words, max_bits)
    dropped = found.where("id != component_id").select("id").distinct()
    repeated = saved(found.where("id = component_id").groupBy("id").count().where("count > 1").select("id"))
    same = row_key(F.col(f"d.{id_col}"), F.col(f"d.{text_col}")) == F.col("gone.id")
    rest = docs.alias("d").join(beside_texts(saved(dropped.union(repeated))).alias("gone"), same, "left_anti")
    again = docs.alias("d").join(beside_texts(repeated).alias("gone"), same, "left_semi").dropDuplicates([id_col, text_col])
    return rest.unionByName(again)
