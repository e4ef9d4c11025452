"""k-means, distances, silhouette and cost against brute-force numpy on made-up points."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillmap.functions import vectors
from quillmap.functions.vectors import sparse_parts
from quillmap.operators import kmeans

DIM = 12

ROW = T.StructType([T.StructField("title", T.StringType()), T.StructField("features", VectorUDT())])
ROW_C = T.StructType([*ROW.fields, T.StructField("cluster", T.IntegerType())])


def points(spark, seed=7, n=60):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(0, 5, size=(3, DIM)) * (rng.uniform(size=(3, DIM)) > 0.5)
    rows, dense = [], []
    for i in range(n):
        x = centres[i % 3] + rng.normal(0, 0.3, size=DIM) * (rng.uniform(size=DIM) > 0.6)
        x[rng.uniform(size=DIM) > 0.7] = 0.0
        if i == 5:
            x[:] = 0.0
        dense.append(x)
        nz = np.nonzero(x)[0]
        rows.append((f"r{i:03d}", SparseVector(DIM, nz.tolist(), x[nz].tolist())))
    df = spark.createDataFrame(rows, ROW).withColumn("_sp", sparse_parts("features"))
    df = df.withColumns({"indices": F.col("_sp.indices"), "values": F.col("_sp.values")}).drop("_sp")
    return df, np.array(dense)


def test_fixed_start_matches_numpy(spark):
    df, x = points(spark)
    out = {r.title: (r.cluster, r.sq_distance) for r in
           kmeans.kmeans_fixed_start(df, 3, 3, [F.col("title")], DIM).collect()}
    c = x[:3].copy()
    for _ in range(3):
        d = np.round(((x[:, None, :] - c[None]) ** 2).sum(-1), 9)
        a = d.argmin(1)
        c = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(3)])
    d = np.round(((x[:, None, :] - c[None]) ** 2).sum(-1), 9)
    for i in range(len(x)):
        got = out[f"r{i:03d}"]
        assert got[0] == d[i].argmin()
        assert math.isclose(got[1], d[i].min(), abs_tol=1e-8)


def test_mllib_fit_meets_its_laws(spark):
    df, x = points(spark, seed=3)
    fit = kmeans.fit_kmeans(df, 3, DIM, max_iter=100, seed=123)
    c = np.array(fit.centres)
    a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    for j in range(len(c)):
        assert (a == j).any()
        assert np.linalg.norm(x[a == j].mean(0) - c[j]) <= 1e-4


def test_statistics_of_many_tasks_equal_numpy(spark):
    df, x = points(spark, n=90)
    df = df.withColumn("cluster", F.when(F.col("title") != "r000", F.substring("title", 2, 3).cast("int") % 4)).repartition(30)
    labels = np.array([-1, *(i % 4 for i in range(1, 90))])
    st = kmeans.cluster_statistics(df, "cluster", DIM)
    assert st.counts == {j: int((labels == j).sum()) for j in range(4)}
    assert all(np.allclose(st.sums[j], x[labels == j].sum(0)) for j in range(4))
    assert all(math.isclose(st.sumsq[j], (x[labels == j] ** 2).sum()) for j in range(4))
    assert kmeans.cluster_statistics(df.limit(0), "cluster", DIM).counts == {}


def brute_silhouette(x, labels):
    ids = sorted(set(labels))
    if len(ids) < 2:
        return None
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        n = own.sum()
        if n == 1:
            s.append(0.0)
            continue
        d = ((x - x[i]) ** 2).sum(1)
        a = d[own].sum() / (n - 1)
        b = min(d[labels == j].mean() for j in ids if j != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_and_cost_match_brute_force(spark):
    df, x = points(spark)
    labels = np.array([i % 4 for i in range(len(x))])
    df = df.withColumn("cluster", (F.substring("title", 2, 3).cast("int") % 4).cast("int"))
    st = kmeans.cluster_statistics(df, "cluster", DIM)
    got = kmeans.silhouette(df, "cluster", st).first()[0]
    assert math.isclose(got, brute_silhouette(x, labels), rel_tol=1e-9, abs_tol=1e-12)
    cost = sum(((x[labels == j] - x[labels == j].mean(0)) ** 2).sum() for j in range(4))
    assert math.isclose(st.cost(), cost, rel_tol=1e-9)
    dist = {r.title: r.distance_to_center for r in kmeans.distance_to_centroid(df, "cluster", DIM).collect()}
    for i in range(len(x)):
        want = np.linalg.norm(x[i] - x[labels == labels[i]].mean(0))
        assert math.isclose(dist[f"r{i:03d}"], want, rel_tol=1e-9, abs_tol=1e-9)


def test_silhouette_one_dimension_example(spark):
    rows = [("a", SparseVector(1, [], []), 0), ("b", SparseVector(1, [0], [2.0]), 0),
            ("c", SparseVector(1, [0], [10.0]), 1)]
    df = spark.createDataFrame(rows, ROW_C)
    df = df.withColumn("_sp", sparse_parts("features")).withColumns(
        {"indices": F.col("_sp.indices"), "values": F.col("_sp.values")})
    st = kmeans.cluster_statistics(df, "cluster", 1)
    assert round(kmeans.silhouette(df, "cluster", st).first()[0], 4) == 0.6325
    single = df.withColumn("cluster", F.lit(0))
    assert kmeans.silhouette(single, "cluster", kmeans.cluster_statistics(single, "cluster", 1)).first()[0] is None


def test_distances_of_a_large_batch_take_little_memory():
    rng = np.random.default_rng(3)
    offsets = np.arange(0, 500_001, 100)
    indices, values, centres = rng.integers(0, 3000, 500_000), rng.random(500_000), rng.random((10, 3000))
    tracemalloc.start()
    found = vectors._sq_distances_batch(centres, (centres * centres).sum(axis=1), offsets, indices, values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape == (10, 5000) and peak < 20_000_000
