"""Product quantisation of embeddings with a dual-tree version of Lloyd's algorithm.

Vectors become whole numbers and are cut into equal parts; each part position
has a codebook of its own, and a vector's code names the nearest entry of every
part.  Vectors are kept in blocks, each with a tree over its parts, written once
and read in every round.  A tree over the codebook's entries is walked together
with each of them: bounds on the distance between a node of parts and a node of
entries rule out most combinations.  Where one entry is left, the whole node is
assigned to it and counts with its cached sum; parts in leaves with several
entries left are compared with each of these in whole numbers.

Blocks are added up within a task, so that each task sends one sum for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmap.sources.storage import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
BLOCK = 2048  # vectors in a tree
LEAF = 16  # parts in a leaf, at least
MOST = 1 << 23  # components have to stay below this once scaled, so that distances fit 64 bits


def _edges(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin in a row of n items halved again and again, and the end."""
    return (np.arange((1 << level) + 1) * n) >> level


@dataclass
class Tree:
    """One balanced tree for each part position, over points (positions, n, width) in the order of the leaves."""

    order: np.ndarray
    points: np.ndarray
    levels: int

    @staticmethod
    def build(points: np.ndarray, leaf: int) -> Tree:
        """Halve every node at the median of its widest side until nodes hold fewer than 2 * `leaf` points."""
        positions, n, _ = points.shape
        levels = max(n // leaf, 1).bit_length() - 1
        tree = Tree(np.tile(np.arange(n), (positions, 1)), points, levels)
        for level in range(levels):
            low, high = tree.boxes(level)
            node = np.repeat(np.arange(1 << level), np.diff(_edges(n, level)))
            widest = (high - low).reshape(positions, 1 << level, -1).argmax(axis=2)[:, node]
            along = np.take_along_axis(tree.points, widest[:, :, None], axis=2)[:, :, 0]
            moved = np.argsort((node << 32) + along, axis=1, kind="stable")
            tree.order = np.take_along_axis(tree.order, moved, axis=1)
            tree.points = np.take_along_axis(tree.points, moved[:, :, None], axis=1)
        return tree

    def boxes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest coordinates of a level's nodes, position by position."""
        starts = _edges(self.points.shape[1], level)[:-1]
        return tuple(f.reduceat(self.points, starts, axis=1).reshape(-1, self.points.shape[2]) for f in (np.minimum, np.maximum))


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, end to end, and the range of each."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which], which


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, ...]:
    """Assign every part to the nearest of `entries` (positions, n, width), ties to the lower index.

    Returns runs of parts that share an entry, as (position, start, end, entry)
    in the order of the tree's leaves.
    """
    positions, n, _ = tree.points.shape
    index = Tree.build(entries, 1)
    size = entries.shape[1]
    level = entry_level = 0
    node = group = np.arange(positions)
    runs = []
    while True:
        low, high = tree.boxes(level)
        entry_low, entry_high = index.boxes(entry_level)
        gap = np.maximum(np.maximum(entry_low[group] - high[node], low[node] - entry_high[group]), 0)
        reach = np.maximum(entry_high[group] - low[node], high[node] - entry_low[group])
        nearest, farthest = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        limit = np.full(positions << level, np.iinfo(np.int64).max)
        np.minimum.at(limit, node, farthest)
        left = nearest <= limit[node]
        node, group = node[left], group[left]
        edges, entry_edges = _edges(n, level), _edges(size, entry_level)
        local, entry_local = node & ((1 << level) - 1), group & ((1 << entry_level) - 1)
        single = (np.bincount(node, minlength=positions << level)[node] == 1) & (np.diff(entry_edges)[entry_local] == 1)
        done = np.flatnonzero(single)
        position = node[done] >> level
        runs.append((position, edges[local[done]], edges[local[done] + 1], index.order[position, entry_edges[entry_local[done]]]))
        node, group, local, entry_local = (a[~single] for a in (node, group, local, entry_local))
        if level == tree.levels and entry_level == index.levels or not len(node):
            break
        if level < tree.levels:
            node, group, level = np.concatenate([2 * node, 2 * node + 1]), np.tile(group, 2), level + 1
        if entry_level < index.levels:
            node, group, entry_level = np.tile(node, 2), np.concatenate([2 * group, 2 * group + 1]), entry_level + 1
    if len(node):
        place, pair = _spread(edges[local], edges[local + 1])
        best = np.full(positions * n, np.iinfo(np.int64).max)
        position = node[pair] >> level
        at = position * n + place
        for extra in range(int(np.diff(entry_edges).max())):
            slot = entry_edges[entry_local[pair]] + extra
            real = slot < entry_edges[entry_local[pair] + 1]
            entry = index.order[position[real], slot[real]]
            apart = tree.points[position[real], place[real]] - entries[position[real], entry]
            np.minimum.at(best, at[real], (apart * apart).sum(axis=1) * size + entry)
        at = np.unique(at)
        runs.append((at // n, at % n, at % n + 1, best[at] % size))
    return tuple(np.concatenate(c) for c in zip(*runs, strict=True))


def _parts(vectors: np.ndarray, positions: int) -> np.ndarray:
    """Scaled whole-number parts (positions, rows, width) of vectors (rows, length)."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if np.abs(scaled).max() >= MOST:
        raise ValueError(f"a component is not below {MOST // SCALE}")
    return np.ascontiguousarray(scaled.astype(np.int64).reshape(len(vectors), positions, -1).swapaxes(0, 1))


def _blocks(vectors: DataFrame, positions: int) -> DataFrame:
    """(vec_id, label, order, points): one row for each block of vectors with its trees."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(low, BLOCK)
                components = batch.column(2).flatten().to_numpy(zero_copy_only=False)
                tree = Tree.build(_parts(components.reshape(batch.num_rows, -1), positions), LEAF)
                ends = pa.array([0, batch.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(ends, batch.column(i)) for i in (0, 1)), pa.array([tree.order.astype("u2").tobytes()]),
                     pa.array([tree.points.astype("i4").tobytes()])], ["vec_id", "label", "order", "points"])

    types = [vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    return stored(vectors.mapInArrow(
        build, f"vec_id array<{types[0]}>, label array<{types[1]}>, order binary, points binary"), "vector-trees")


def _trees(batch: pa.RecordBatch, positions: int) -> Iterator[tuple[int, Tree]]:
    for row, (order, points) in enumerate(zip(batch.column("order"), batch.column("points"), strict=True)):
        order = np.frombuffer(order.as_buffer(), dtype="u2").reshape(positions, -1).astype(np.int64)
        points = np.frombuffer(points.as_buffer(), dtype="i4").astype(np.int64).reshape(*order.shape, -1)
        yield row, Tree(order, points, max(order.shape[1] // LEAF, 1).bit_length() - 1)


def _means(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The entries moved to the mean of their parts, rounded down; those without parts stay."""
    codebook = blocks.sparkSession.sparkContext.broadcast(entries)
    positions, size, width = entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions, size, width + 1), dtype=np.int64)
        for batch in batches:
            for _, tree in _trees(batch, positions):
                cached = np.zeros((positions, tree.points.shape[1] + 1, width), dtype=np.int64)
                np.cumsum(tree.points, axis=1, out=cached[:, 1:])
                position, start, end, entry = nearest_entries(tree, codebook.value)
                sums = cached[position, end] - cached[position, start]
                np.add.at(total, (position, entry), np.concatenate([sums, (end - start)[:, None]], axis=1))
        used = np.flatnonzero(total[:, :, -1].reshape(-1))
        sums = total.reshape(-1, width + 1)[used]
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(np.ascontiguousarray(c)) for c in sums.T)], names)

    names = ["entry", *(f"sum{i}" for i in range(width)), "n"]
    sums = blocks.select("order", "points").mapInArrow(add, ", ".join(f"{n} long" for n in names)).groupBy("entry").agg(
        *(F.sum(n).alias(n) for n in names[1:])).toArrow()
    moved = entries.copy().reshape(-1, width)
    numbers = np.stack([c.to_numpy() for c in sums.columns], axis=1) if sums.num_rows else np.zeros((0, len(names)), np.int64)
    moved[numbers[:, 0]] = numbers[:, 1:-1] // numbers[:, -1:]
    return moved.reshape(entries.shape)


def _codes(blocks: DataFrame, entries: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) of every vector."""
    codebook = blocks.sparkSession.sparkContext.broadcast(entries)
    positions = len(entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tree in _trees(batch, positions):
                position, start, end, entry = nearest_entries(tree, codebook.value)
                place, run = _spread(start, end)
                position, entry = position[run], entry[run]
                vector = tree.order[position, place]
                codes = np.zeros((tree.order.shape[1], positions), dtype="u1")
                codes[vector, position] = entry
                apart = tree.points[position, place] - codebook.value[position, entry]
                error = np.zeros(len(codes), dtype=np.int64)
                np.add.at(error, vector, (apart * apart).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[row].values, batch.column("label")[row].values,
                     pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["vec_id", "label", "code", "error"])

    types = [blocks.schema[c].dataType.elementType.simpleString() for c in ("vec_id", "label")]
    return blocks.mapInArrow(encode, f"vec_id {types[0]}, label {types[1]}, code string, error long")


def compress(vectors: DataFrame, positions: int = PARTS, size: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) of every row with a usable `embedding`.

    A code has two hexadecimal digits for each part; `error` is the vector's
    squared distance to what its code stands for, in steps of 1/256.  The
    codebooks start with the vectors of the smallest ids (null ids don't
    count); `codebooks_sha256` identifies the final ones.  Rows are left out if
    their vector is null, has a null, infinite or undefined component, or
    another length than the vector with the smallest id.  Null and repeated ids
    give a row each.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    ordered = usable.where("vec_id is not null").orderBy("vec_id", "embedding")
    length = (ordered.select(F.size("embedding")).first() or [0])[0]
    if length % positions:
        raise ValueError(f"vectors of {length} components can't be cut into {positions} equal parts")
    usable = usable.where(F.size("embedding") == length)
    if not length:
        return usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit("").alias("codebooks_sha256"))
    start = ordered.where(F.size("embedding") == length).limit(size).collect()
    entries = _parts(np.array([r["embedding"] for r in start]), positions)
    blocks = _blocks(usable, positions)
    for _ in range(rounds):
        entries = _means(blocks, entries)
    digest = hashlib.sha256(",".join(map(str, entries.reshape(-1).tolist())).encode()).hexdigest()
    return _codes(blocks, entries).withColumn("codebooks_sha256", F.lit(digest))


def label_errors(codes: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` over all rows with the same label; null labels belong together."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, codes["label"].eqNullSafe(sums["_label"])).drop("_label")
