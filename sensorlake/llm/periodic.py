"""Find and collapse runs of periodically repeated words, by multi-scale minimizers.

A run is a stretch of words that repeats with a period, at least twice.  For each scale, a
doubling window slides over the text and picks its least word block.  Inside a run whose
period exceeds the window, the window a period later holds the same words and picks the
same block, so equal picked blocks at a distance of the scale are seeds: a place and a period.
Each seed is extended both ways as long as words one period apart are equal.  Periods too
short for the least window are found by comparing the text with itself at each such lag.

Words and blocks are compared by exact numbers, not by hashes.  Picked blocks that overlap
themselves by half lie in a stretch of a shorter period; they form one chain, and
chains are paired as a whole, so a text that repeats one word costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import text_slices

MIN_LENGTH = 12
#: Periods below the least window, a power of two, are found by direct comparison.
LEAST_WINDOW = 16


class Blocks:
    """Numbers for the blocks of 1, 2, 4, ... words of some texts; equal numbers are equal blocks.

    ``words`` are the word numbers of all texts, each text followed by a number that
    occurs once.  ``room`` has the number of words of the text around each place.
    """

    def __init__(self, words: np.ndarray, room: np.ndarray) -> None:
        self.room = room
        self.levels = [words.astype(np.int32)]
        while 1 << len(self.levels) <= room.max(initial=0):
            self.levels.append(self._doubled(len(self.levels) - 1))

    def _doubled(self, level: int) -> np.ndarray:
        half, size = self.levels[level], 1 << level
        out = -1 - np.arange(len(half), dtype=np.int32)  # blocks that fit nowhere equal no other
        at = np.flatnonzero(self.room[: len(half) - size] >= 2 * size)
        pairs = half[at].astype(np.int64) << 32 | (half[at + size].astype(np.int64) & 0xFFFFFFFF)
        out[at] = pd.factorize(pairs)[0]
        return out

    def extend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before and from ``a`` on equal those at ``b``, which lies behind it."""
        forth, back = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            block, size = self.levels[level], 1 << level
            # The separator behind a text ends every match, so places stay within the array.
            inside = np.flatnonzero(b + forth < len(block))
            same = inside[block[(a + forth)[inside]] == block[(b + forth)[inside]]]
            forth[same] += size
            inside = np.flatnonzero(a - back >= size)
            same = inside[block[(a - back)[inside] - size] == block[(b - back)[inside] - size]]
            back[same] += size
        return back, forth


def _lag_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Runs ``(start, end, period)`` of one period, found by comparing all words with those a period later."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:] if len(words) > period else 0
    edges = np.flatnonzero(np.diff(same))
    start, stop = edges[::2], edges[1::2]
    found = stop - start >= max(MIN_LENGTH - period, period)
    return np.column_stack([start[found], stop[found] + period, np.full(found.sum(), period)])


def _picked(block: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The places among ``at`` that hold the first least block of some ``width`` neighbouring places.

    Blocks are ordered by a shuffled number, so that few places are picked in varied text.
    """
    order = block[at].astype(np.int64) * 0x9E3779B1 & 0x7FFFFFFF
    least = order << 32 | np.arange(len(at))
    size = 1
    while size < width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return at[np.unique(least & 0xFFFFFFFF)]


def _seeds(blocks: Blocks, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, from ``window`` to twice as much, that each such run is among."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = window // 2
    block = blocks.levels[size.bit_length() - 1]
    at = np.flatnonzero(blocks.room >= 2 * window)
    if len(at) < size:
        return none
    at = _picked(block, at, size)
    at = at[np.lexsort((at, block[at]))]
    kind = block[at]
    gap = np.diff(at)
    # A block that overlaps itself by half or more repeats a shorter period: one chain.
    new = np.append(True, (kind[1:] != kind[:-1]) | (gap > size // 2))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    step = np.gcd.reduceat(np.append(0, np.where(new[1:], 0, gap)), first)
    start, end, kind = at[first], at[last], kind[first]
    places, periods = [], []
    for ahead in range(1, len(first)):
        a = np.flatnonzero((kind[ahead:] == kind[:-ahead]) & (start[ahead:] - end[:-ahead] < 2 * window))
        if not len(a):
            break
        b = a + ahead
        each = np.gcd(step[a], step[b])
        each[each == 0] = 2 * window  # two single places: one distance
        low = start[b] - end[a]
        low += np.maximum(0, -(-(window - low) // each)) * each
        n = np.maximum(0, (np.minimum(end[b] - start[a], 2 * window - 1) - low) // each + 1)
        pair = np.repeat(np.arange(len(a)), n)
        period = low[pair] + (np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)) * each[pair]
        places.append(np.maximum(start[a][pair], start[b][pair] - period))
        periods.append(period)
    return (np.concatenate(places), np.concatenate(periods)) if places else none


def runs(words: np.ndarray, room: np.ndarray) -> np.ndarray:
    """All runs ``(start, end, period)`` of ``Blocks`` input, by start and period.

    Each has its least period, spans it twice and at least ``MIN_LENGTH`` words, and cannot be extended.
    """
    longest = int(room.max(initial=0))
    found = [_lag_runs(words, q) for q in range(1, min(LEAST_WINDOW, longest // 2 + 1))]
    if longest >= 2 * LEAST_WINDOW:
        blocks = Blocks(words, room)
        window = LEAST_WINDOW
        while 2 * window <= longest:
            place, period = _seeds(blocks, window)
            back, forth = blocks.extend(place, place + period)
            long = back + forth >= period
            found.append(np.column_stack([place - back, place + forth + period, period])[long])
            window *= 2
    found = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A run found again at a multiple of its period has the same bounds; the least period stays.
    found = found[np.lexsort(found.T[[2, 1, 0]])]
    new = np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[: len(found)]
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
            sizes = np.array([len(t) for t in texts])
            flat = [w for t in texts for w in (*t, b"")]
            words = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            first = np.cumsum(sizes + 1) - sizes - 1
            words[first + sizes] = len(flat) + np.arange(len(texts))
            found = runs(words, np.repeat(sizes, sizes + 1))
            start, end, period = found.T
            change = np.zeros(len(flat) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            keep = np.cumsum(change[:-1]) == 0
            owner = np.searchsorted(first, start, "right") - 1
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            changed = set(owner.tolist())
            collapsed = [
                b" ".join([t[j] for j in np.flatnonzero(keep[a : a + len(t)])] if i in changed else t)
                for i, (t, a) in enumerate(zip(texts, first.tolist()))]
            each = pa.StructArray.from_arrays(
                [pa.array(start - first[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(texts)), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), each), pa.array(collapsed, pa.string())],
                ["id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for every row.

    Words are runs of anything but ASCII white space.  ``runs`` lists each run's first word
    (from 0), length and least period, by start and period; ``collapsed`` is the text with one period of each
    run left, words joined by one space.  A null text has no words and no runs; repeated rows come out alike.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        _collapse, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
