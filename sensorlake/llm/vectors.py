"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by random directions, at about the median, until
leaves are small.  Vectors close to a split go to both sides, and several trees are grown, so two similar
vectors almost surely share a leaf somewhere.  Only vectors of a leaf are compared.

A split that would send many vectors to both sides is moved, and if it cuts through a dense group
wherever it lies, the group stays one leaf: it is compared in blocks, not copied down the tree.
Trees are grown from a bounded sample.  Vectors of each length have a forest of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import least_ids, saved
from sensorlake.llm.runs import grouped_in_parts, whole_runs

TREES = 6
LEAF_ROWS = 256

#: Sampled vectors that trees are grown from, and the fewest of them that a split is judged by.
SAMPLE_ROWS = 20_000
JUDGED_BY = 16

#: Most leaves of a tree; beyond ``LEAF_ROWS`` times as many vectors, leaves get larger.
MAX_LEAVES = 1 << 14

#: Random directions of a tree, those tried for a split, and the greatest share of vectors on both sides of it.
DIRECTIONS, TRIED, MAX_SHARED = 24, 3, 0.25

#: Most vectors of a leaf that are compared in one go.
GROUP_ROWS = 2_000


@dataclass
class Tree:
    """Node ``i`` splits along direction ``axis[i]`` at ``split[i]`` into ``left[i]`` and the node after it; a leaf has no ``left``."""

    directions: np.ndarray
    axis: np.ndarray
    split: np.ndarray
    left: np.ndarray

    def leaves(self, x: np.ndarray, overlap: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for unit vectors ``x``; a row near a split has several leaves."""
        along = x @ self.directions.T
        row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        rows, leaves = [], []
        while len(row):
            inner = self.left[node] > 0
            rows.append(row[~inner])
            leaves.append(node[~inner])
            row, node = row[inner], node[inner]
            side = along[row, self.axis[node]] - self.split[node]
            low, high = side <= overlap, side > -overlap
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([self.left[node[low]], self.left[node[high]] + 1])
        return np.concatenate(rows), np.concatenate(leaves)


def _best_split(along: np.ndarray, overlap: float) -> tuple[float, int, float]:
    """(share of rows on both sides, column, place) of the most even split that few rows are near, else of the least bad one."""
    places = np.quantile(along, (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9), axis=0)
    shared = (np.abs(along[None] - places[:, None]) <= overlap).mean(axis=1)
    good = np.argwhere(shared <= MAX_SHARED)
    q, column = good[0] if len(good) else np.unravel_index(shared.argmin(), shared.shape)
    return float(shared[q, column]), int(column), float(places[q, column])


def grow_tree(sample: np.ndarray, n: int, overlap: float, leaf_rows: int, rng: np.random.Generator) -> Tree:
    """A tree for ``n`` unit vectors like those of ``sample``."""
    directions = rng.normal(size=(DIRECTIONS, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    every = sample @ directions.T
    leaf_rows = max(leaf_rows, n / MAX_LEAVES)
    axis, split, left = [0], [0.0], [0]
    waiting = [(0, np.arange(len(sample)), 0, float(n))]
    while waiting:
        node, rows, level, size = waiting.pop()
        if size <= leaf_rows or not len(rows) or level > 2 * DIRECTIONS:
            continue
        tried = np.arange(level, level + TRIED) % DIRECTIONS
        along = every[np.ix_(rows, tried)]
        shared, column, place = _best_split(along, overlap)
        if shared > MAX_SHARED:
            continue
        axis[node], split[node], left[node] = tried[column], place, len(left)
        for part in (along[:, column] <= place + overlap, along[:, column] > place - overlap):
            # Too few sampled rows say nothing about the next split; the node's own stand in for them.
            inside = rows[part] if part.sum() >= JUDGED_BY else rows
            waiting.append((len(left), inside, level + 1, size * part.mean()))
            axis.append(0)
            split.append(0.0)
            left.append(0)
    return Tree(directions, np.array(axis), np.array(split), np.array(left))


@dataclass
class Forest:
    """Trees by vector length, and how near to a split a vector goes to both sides."""

    trees: dict[int, list[Tree]]
    min_cosine: float

    def leaves(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every vector, by row and leaf; a leaf's number also names its tree and its vectors' length."""
        sizes = vectors.value_lengths().to_numpy()
        rows, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            trees = self.trees.get(size, [])
            x = _unit(_matrix(vectors.take(pa.array(at)))) if trees else None
            for i, tree in enumerate(trees):
                row, leaf = tree.leaves(x, overlap(self.min_cosine, size))
                rows.append(at[row])
                leaves.append((leaf * len(trees) + i + 1) << 20 | size)
            if not trees:
                rows.append(at)
                leaves.append(np.full(len(at), size))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def overlap(min_cosine: float, size: int) -> float:
    """Half of what two vectors at the least cosine usually differ by along a random direction."""
    return sqrt(max(0.0, 2 - 2 * min_cosine) / size) / 2


def grow_forest(sample: DataFrame, sizes: dict[int, int], min_cosine: float, trees: int, leaf_rows: int, seed: int = 11) -> Forest:
    """Trees for each vector length with more than ``leaf_rows`` vectors, as counted in ``sizes``."""
    found = sample.select("vector").toArrow().column(0).combine_chunks()
    lengths = found.value_lengths().to_numpy()
    grown = {}
    for size, n in sizes.items():
        at = np.flatnonzero(lengths == size)
        if n > leaf_rows and len(at):
            x = _matrix(found.take(pa.array(at)))
            x = _unit(x[np.lexsort(x.T)])  # the same sample in any order gives the same trees
            rng = np.random.default_rng(seed)
            grown[size] = [grow_tree(x, n, overlap(min_cosine, size), leaf_rows, rng) for _ in range(trees)]
    return Forest(grown, min_cosine)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, as squares of very large or small numbers leave the number range."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _plant(shared, with_vectors: bool) -> callable:
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, leaf = shared.value.leaves(part.column(2))
                if not with_vectors:
                    yield pa.RecordBatch.from_arrays([pa.array(leaf)], ["leaf"])
                    continue
                every = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32()), pa.array(leaf))
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *(c.take(take) for c in part.columns), every.take(take)],
                                                 ["leaf", "node", "copies", "vector", "leaves"])

    return plant


def _groups(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the least row number that each row is connected to."""
    label = np.full(len(near), -1)
    for i in range(len(near)):
        new = np.array([i]) if label[i] < 0 else np.zeros(0, np.int64)
        while len(new):
            label[new] = i
            new = np.flatnonzero(near[new].any(axis=0) & (label < 0))
    return label


def _earlier(every: pa.Array, leaf: int) -> list[np.ndarray]:
    """The rows that share each leaf numbered below ``leaf``, most rows first."""
    leaves, owner = every.flatten().to_numpy(), np.repeat(np.arange(len(every)), every.value_lengths().to_numpy())
    before = leaves < leaf
    leaves, owner = leaves[before], owner[before]
    order = np.argsort(leaves, kind="stable")
    parts = np.split(owner[order], np.flatnonzero(np.diff(leaves[order])) + 1)
    return sorted((p for p in parts if len(p) > 1), key=len, reverse=True)


def _compare(min_cosine: float) -> callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in whole_runs(batches, ["leaf", "part"]):
            t = run.table
            leaf, node, copies, block, low, high = (t.column(c).to_numpy() for c in ("leaf", "node", "copies", "block", "low_block", "high_block"))
            vectors, every = t.column("vector").combine_chunks(), t.column("leaves").combine_chunks()
            for s, e in zip(run.bounds, run.bounds[1:]):
                if e - s < 2:
                    continue
                x = _unit(_matrix(vectors.slice(s, e - s)))
                # Rows that also share an earlier leaf were compared there; the largest such group is left out at once.
                known = _earlier(every.slice(s, e - s), leaf[s])
                new = np.ones(e - s, bool)
                if known:
                    new[known[0]] = False
                near = np.zeros((e - s, e - s), bool)
                near[new] = x[new] @ x.T >= min_cosine
                near[:, new] = near[new].T
                np.fill_diagonal(near, False)
                linked = near.any(axis=1)
                if not linked.any():
                    continue
                at = np.flatnonzero(linked)
                near = near[np.ix_(at, at)]
                group = _groups(near)
                # A pair counts in the first leaf it shares, and within a block only in the block's own part.
                place = np.cumsum(linked) - 1
                for rows in known:
                    rows = place[rows[linked[rows]]]
                    near[np.ix_(rows, rows)] = False
                if low[s] != high[s]:
                    near &= block[s + at][:, None] != block[s + at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[s + at]), pa.array(node[s + at[group]]), pa.array(near @ copies[s + at])], ["a", "b", "links"])

    return compare


def near_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95,
    trees: int = TREES, leaf_rows: int = LEAF_ROWS, group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """``(id, n_links, component_id)`` for every row.

    ``n_links`` counts the other rows found with at least that cosine, and the
    component is the least id reachable over such links.  Vectors that are null, zero or hold
    a null or non-finite number link with nothing, as do vectors of different lengths.  Equal vectors are compared
    once and counted as often as they occur, so large groups of copies cost nothing more.
    """
    numbers = F.col(vector_col).cast("array<double>")
    good = F.exists(numbers, lambda v: v != 0) & F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = saved(rows.select(F.col(id_col).alias("id"), F.when(good, F.xxhash64(numbers)).alias("node"), F.when(good, numbers).alias("vector")))
    distinct = saved(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("vector").alias("vector")))
    sizes = dict(distinct.groupBy(F.size("vector")).count().collect())  # a row per vector length
    share = min(1, SAMPLE_ROWS / max(sum(sizes.values()), 1))
    sample = distinct.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int((1 << 30) * share))
    forest = rows.sparkSession.sparkContext.broadcast(grow_forest(sample, sizes, min_cosine, trees, leaf_rows))
    vectors = distinct.select("node", "copies", "vector")
    large = saved(vectors.mapInArrow(_plant(forest, False), "leaf long").groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > group_rows))
    planted = vectors.mapInArrow(_plant(forest, True), "leaf long, node long, copies long, vector array<double>, leaves array<long>")
    found = saved(grouped_in_parts(planted, "leaf", "node", group_rows, large).mapInArrow(_compare(min_cosine), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = least_ids(distinct.select("node", "first_id"), found.select("a", "b"))
    by_node = distinct.select("node", "copies").join(links, "node", "left").join(groups, "node")
    own = F.when(F.col("node").isNotNull(), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    return rows.select("id", "node").join(by_node, "node", "left").select(
        "id", own.alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
