"""Sparse-row x dense-centre arithmetic as Arrow-batched vectorised functions.

Corpus rows carry TF-IDF vectors as two arrays, bucket `indices` and
`values`, with zero weights dropped.  Centres are dense and model-sized
(k x buckets); they are shipped once per executor as a broadcast variable, the
way MLlib ships its own centres.  Each function receives whole Arrow batches:
the list columns are flattened to one index array and one value array
(zero-copy), the centre columns at those indices are gathered with numpy, and
per-row sums are segment reductions over the list offsets.  There is no
per-row Python, no join and no shuffle, and the work is O(k x nnz):

    |x - c|^2 = |c|^2 + sum over non-zeros i of ((x_i - c_i)^2 - c_i^2)
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The batch kernels below travel to the executors by value, so Python workers
# need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Non-zeros handled per numpy step; bounds temporary memory to k x this.
CHUNK_NNZ = 20_000

# Tasks that merge the cluster sums of all others before these reach the Spark driver.
MERGES = 8
SUMS = "part int, cluster int, n long, sumsq double, sums binary"


def sparse_parts(vector: Column | str) -> Column:
    """struct(indices array<int>, values array<double>) of an ML vector, zeros dropped.

    Dense vectors are turned into (position, value) pairs first.
    """
    v = F.unwrap_udt(F.col(vector) if isinstance(vector, str) else vector)
    dense_idx = F.sequence(F.lit(0), F.size(v["values"]) - 1)
    idx = F.when(v["type"] == 1, dense_idx).otherwise(v["indices"])
    pairs = F.filter(F.arrays_zip(idx.alias("i"), v["values"].alias("x")), lambda p: p["x"] != 0.0)
    return F.struct(
        F.transform(pairs, lambda p: p["i"]).alias("indices"),
        F.transform(pairs, lambda p: p["x"]).alias("values"),
    )


def squared_norm(values: Column | str) -> Column:
    """Sum of squared entries of an array of doubles."""
    v = F.col(values) if isinstance(values, str) else values
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def centre_matrix(centres: Sequence[Sequence[float]]) -> np.ndarray:
    """Dense (k, buckets) float64 matrix."""
    m = np.asarray([list(map(float, c)) for c in centres], dtype=np.float64)
    return m.reshape(len(centres), -1) if len(centres) else np.zeros((0, 0))


def _flat(indices: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets from 0, flat indices, flat values) of two aligned list arrays."""
    if isinstance(indices, pa.ChunkedArray):
        indices = indices.combine_chunks()
        values = values.combine_chunks()
    off = indices.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    off = off - off[0]
    idx = indices.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    val = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return off, idx, val


def _row_chunks(off: np.ndarray):
    """Row ranges whose non-zeros stay under CHUNK_NNZ (at least one row each)."""
    n = len(off) - 1
    start = 0
    while start < n:
        end = int(np.searchsorted(off, off[start] + CHUNK_NNZ, side="right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def _segment_sums(contrib: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Per-row sums of the columns of `contrib` (k, nnz) along the row offsets."""
    k = contrib.shape[0]
    n = len(off) - 1
    out = np.zeros((k, n))
    lengths = np.diff(off)
    rows = np.nonzero(lengths > 0)[0]
    if len(rows):
        out[:, rows] = np.add.reduceat(contrib, off[:-1][rows], axis=1)
    return out


def _sq_distances_batch(centres: np.ndarray, norms: np.ndarray, off, idx, val) -> np.ndarray:
    """(k, rows) squared distances for one batch, computed chunk by chunk."""
    n = len(off) - 1
    out = np.zeros((centres.shape[0], n))
    for a, b in _row_chunks(off):
        lo, hi = off[a], off[b]
        g = centres[:, idx[lo:hi]]
        x = val[lo:hi]
        contrib = (x - g) ** 2 - g * g
        out[:, a:b] = _segment_sums(contrib, off[a:b + 1] - lo)
    return np.maximum(out + norms[:, None], 0.0)


def _broadcast(spark: SparkSession, value):
    return spark.sparkContext.broadcast(value)


def nearest_centre(spark: SparkSession, indices: Column, values: Column,
                   centres: Sequence[Sequence[float]], digits: int | None = None) -> Column:
    """struct(cluster int, d double): the nearest centre and the squared distance.

    Ties go to the lower centre number; with `digits`, distances are rounded
    before comparison (and returned rounded).
    """
    mat = centre_matrix(centres)
    bc = _broadcast(spark, (mat, (mat * mat).sum(axis=1)))

    @F.arrow_udf("struct<cluster:int,d:double>")
    def _nearest(ind: pa.Array, vals: pa.Array) -> pa.Array:
        cm, norms = bc.value
        off, idx, val = _flat(ind, vals)
        d = _sq_distances_batch(cm, norms, off, idx, val)
        if digits is not None:
            d = np.round(d, digits)
        best = np.argmin(d, axis=0) if d.shape[1] else np.zeros(0, dtype=np.int64)
        dist = d[best, np.arange(d.shape[1])] if d.shape[1] else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(best.astype(np.int32)), pa.array(dist)], names=["cluster", "d"]
        )

    return _nearest(indices, values)


def own_sq_distance(spark: SparkSession, cluster: Column, indices: Column, values: Column,
                    centres: Mapping[int, Sequence[float]]) -> Column:
    """Squared distance from each row to the centre of its own cluster (null if none)."""
    ids = sorted(centres)
    mat = centre_matrix([centres[i] for i in ids])
    bc = _broadcast(spark, (ids, mat, (mat * mat).sum(axis=1) if len(ids) else np.zeros(0)))

    @F.arrow_udf("double")
    def _own(cl: pa.Array, ind: pa.Array, vals: pa.Array) -> pa.Array:
        keys, cm, norms = bc.value
        off, idx, val = _flat(ind, vals)
        n = len(off) - 1
        cl_np = cl.to_numpy(zero_copy_only=False)
        slot = np.full(n, -1, dtype=np.int64)
        valid = np.zeros(n, dtype=bool)
        for s, key in enumerate(keys):
            hit = cl_np == key
            slot[hit] = s
            valid |= hit
        out = np.zeros(n)
        safe = np.where(valid, slot, 0)
        if len(keys):
            for a, b in _row_chunks(off):
                lo, hi = off[a], off[b]
                g = cm[np.repeat(safe[a:b], np.diff(off[a:b + 1])), idx[lo:hi]]
                contrib = (val[lo:hi] - g) ** 2 - g * g
                out[a:b] = _segment_sums(contrib[None, :], off[a:b + 1] - lo)[0]
            out = np.maximum(norms[safe] + out, 0.0)
        return pa.array(out, mask=~valid)

    return _own(cluster, indices, values)


def dots(spark: SparkSession, indices: Column, values: Column, vectors: Sequence[Sequence[float]]) -> Column:
    """array<double>: dot product of each sparse row with each dense vector."""
    mat = centre_matrix(vectors)
    bc = _broadcast(spark, mat)
    m = mat.shape[0]

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def _dots(ind: pa.Array, vals: pa.Array) -> pa.Array:
        vm = bc.value
        off, idx, val = _flat(ind, vals)
        n = len(off) - 1
        out = np.zeros((m, n))
        for a, b in _row_chunks(off):
            lo, hi = off[a], off[b]
            out[:, a:b] = _segment_sums(vm[:, idx[lo:hi]] * val[lo:hi], off[a:b + 1] - lo)
        offsets = pa.array(np.arange(0, (n + 1) * m, m, dtype=np.int32)[: n + 1])
        return pa.ListArray.from_arrays(offsets, pa.array(out.T.reshape(-1)))

    return _dots(indices, values)


def cluster_sums(rows: DataFrame, buckets: int, cluster: Column | None = None, centres: Sequence[Sequence[float]] | None = None,
                 digits: int | None = None) -> dict[int, tuple[int, np.ndarray, float]]:
    """{cluster: (rows, vector sum, sum of squared norms)} of rows with `indices` and `values`.

    Rows belong to the cluster that `cluster` gives (none if null) or else to
    the nearest of `centres`, as in `nearest_centre`.  Each task adds up its
    rows and sends one dense vector for each cluster; a few other tasks merge
    these before they reach the driver.
    """
    if centres is None:
        labelled, nearest = rows.where(cluster.isNotNull()).select("indices", "values", cluster.cast("int").alias("cluster")), None
    else:
        mat = centre_matrix(centres)
        labelled, nearest = rows.select("indices", "values"), _broadcast(rows.sparkSession, (mat, (mat * mat).sum(axis=1)))

    def labels(batch: pa.RecordBatch, off: np.ndarray, idx: np.ndarray, val: np.ndarray) -> np.ndarray:
        if nearest is None:
            return batch.column(2).to_numpy().astype(np.int64)
        d = _sq_distances_batch(*nearest.value, off, idx, val)
        return np.argmin(d if digits is None else np.round(d, digits), axis=0)

    blocks = labelled.mapInArrow(_adder(buckets, labels), SUMS).repartition(MERGES, "part")
    blocks = blocks.sortWithinPartitions("part", "cluster").mapInArrow(_merge, SUMS)
    found: dict[int, tuple[int, np.ndarray, float]] = {}
    for _, c, n, sumsq, sums in sorted(map(tuple, blocks.collect()), key=lambda r: r[:2]):
        before = found.get(c, (0, np.zeros(buckets), 0.0))
        found[c] = (before[0] + n, before[1] + np.frombuffer(sums), before[2] + sumsq)
    return found


def _adder(buckets: int, labels: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        totals: dict[int, tuple[int, float, np.ndarray]] = {}
        for batch in batches:
            off, idx, val = _flat(batch.column(0), batch.column(1))
            known, place = np.unique(labels(batch, off, idx, val), return_inverse=True)
            each = np.repeat(place, np.diff(off))
            rows = np.bincount(place, minlength=len(known))
            squares = np.bincount(each, weights=val * val, minlength=len(known))
            sums = np.bincount(each * buckets + idx, weights=val, minlength=len(known) * buckets).reshape(-1, buckets)
            for i, c in enumerate(known.tolist()):
                n, sumsq, total = totals.get(c, (0, 0.0, 0.0))
                totals[c] = (n + int(rows[i]), sumsq + float(squares[i]), total + sums[i])
        yield _sums_batch(TaskContext.get().partitionId(), totals)

    return add


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, totals = 0, {}
    for batch in batches:
        for row in zip(*batch.columns, strict=True):  # one at a time, as every row holds a dense vector
            part, cluster, rows, squares, sums = (v.as_py() for v in row)
            n, sumsq, total = totals.get(cluster, (0, 0.0, 0.0))
            totals[cluster] = (n + rows, sumsq + squares, total + np.frombuffer(sums))
    yield _sums_batch(part, totals)


def _sums_batch(part: int, totals: Mapping[int, tuple[int, float, np.ndarray]]) -> pa.RecordBatch:
    n, sumsq, sums = zip(*totals.values(), strict=True) if totals else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(totals), pa.int32()), pa.array(list(totals), pa.int32()), pa.array(n, pa.int64()),
         pa.array(sumsq, pa.float64()), pa.array([v.tobytes() for v in sums], pa.binary())],
        ["part", "cluster", "n", "sumsq", "sums"])
