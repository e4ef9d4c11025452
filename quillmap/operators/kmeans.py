"""k-means over sparse TF-IDF rows: MLlib fits, fixed-start Lloyd rounds,
assignment, distances, and the cluster statistics behind quality scores.

Rows carry `indices` / `values` (non-zero weights) and, for MLlib, the
`features` vector.  Centres are dense and model-sized; they travel to the
executors as broadcast variables (as MLlib's own do), so assigning and scoring
rows are narrow projections.  Cluster statistics - member count, vector sum and
sum of squared norms per cluster - are added up within each task, which sends
one dense vector per cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillmap.functions.vectors import cluster_sums, dots, nearest_centre, own_sq_distance, squared_norm

TOLERANCE = 1e-4
SAME_ROW = 1e-9  # squared distances up to this are rounding


@dataclass
class ClusterStats:
    """Sufficient statistics of an assignment, keyed by cluster id."""

    counts: dict[int, int]
    sums: dict[int, np.ndarray]
    sumsq: dict[int, float]

    @property
    def clusters(self) -> list[int]:
        return sorted(self.counts)

    def means(self) -> dict[int, np.ndarray]:
        return {c: self.sums[c] / self.counts[c] for c in self.clusters}

    def cost(self) -> float:
        """Within-cluster sum of squared distances to the member means."""
        total = 0.0
        for c in self.clusters:
            total += max(0.0, self.sumsq[c] - float(self.sums[c] @ self.sums[c]) / self.counts[c])
        return total


def _statistics(sums: dict[int, tuple[int, np.ndarray, float]]) -> ClusterStats:
    return ClusterStats(
        counts={c: s[0] for c, s in sums.items()}, sums={c: s[1] for c, s in sums.items()}, sumsq={c: s[2] for c, s in sums.items()})


def cluster_statistics(rows: DataFrame, cluster_col: str, num_features: int) -> ClusterStats:
    """Count, vector sum and sum of squared norms per non-null cluster."""
    return _statistics(cluster_sums(rows, num_features, cluster=F.col(cluster_col)))


def nearest_statistics(
    rows: DataFrame, centres: Sequence[Sequence[float]], num_features: int, digits: int | None = None
) -> ClusterStats:
    """`cluster_statistics` of rows assigned as by `assign_nearest`, in the same pass."""
    return _statistics(cluster_sums(rows, num_features, centres=centres, digits=digits))


def assign_nearest(
    rows: DataFrame,
    centres: Sequence[Sequence[float]],
    out: str = "cluster",
    sq_out: str = "sq_distance",
    digits: int | None = None,
    indices: str = "indices",
    values: str = "values",
) -> DataFrame:
    """Add the nearest centre's number and the squared distance to it.

    Ties go to the lower centre number; with `digits` the squared distances are
    rounded first (and the rounded value is returned).
    """
    best = nearest_centre(rows.sparkSession, F.col(indices), F.col(values), centres, digits)
    return rows.withColumn("_best", best).withColumns(
        {out: F.col("_best.cluster"), sq_out: F.col("_best.d")}
    ).drop("_best")


def distance_to_centroid(
    rows: DataFrame, cluster_col: str, num_features: int, out: str = "distance_to_center"
) -> DataFrame:
    """Add the Euclidean distance from each row to the mean of its cluster."""
    stats = cluster_statistics(rows, cluster_col, num_features)
    means = {c: m.tolist() for c, m in stats.means().items()}
    return distance_to_centres(rows, cluster_col, means, out)


def distance_to_centres(
    rows: DataFrame, cluster_col: str, centres: dict[int, Sequence[float]], out: str = "distance_to_center"
) -> DataFrame:
    """Add the Euclidean distance from each row to the given centre of its cluster."""
    d2 = own_sq_distance(rows.sparkSession, F.col(cluster_col), F.col("indices"), F.col("values"), centres)
    return rows.withColumn(out, F.sqrt(d2))


def lloyd_rounds(
    rows: DataFrame,
    centres: Sequence[Sequence[float]],
    rounds: int,
    num_features: int,
    digits: int | None = 9,
    tol: float | None = None,
) -> list[list[float]]:
    """Run `rounds` assign-then-average rounds; an empty centre keeps its place.

    With `tol`, a round that moves no centre farther is the last.
    """
    current = [list(map(float, c)) for c in centres]
    for _ in range(rounds):
        means = nearest_statistics(rows, current, num_features, digits).means()
        before, current = current, [means[i].tolist() if i in means else current[i] for i in range(len(current))]
        if tol is not None and max(map(math.dist, before, current), default=0.0) <= tol:
            break
    return current


def start_centres(
    rows: DataFrame, k: int, order: Sequence[Column | str], num_features: int
) -> list[list[float]]:
    """Dense vectors of the first `k` rows in `order` (a top-k, not a full sort)."""
    first = rows.orderBy(*order).limit(k).select("indices", "values").collect()
    return [_dense(r, num_features) for r in first]


def kmeans_fixed_start(
    rows: DataFrame,
    k: int,
    rounds: int,
    order: Sequence[Column | str],
    num_features: int,
    digits: int = 9,
) -> DataFrame:
    """Reproducible k-means: start at the first k rows in `order`, run `rounds`
    rounds, then label each row with its final centre and squared distance.

    The rows are persisted for the rounds, which each read them once.
    """
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = lloyd_rounds(cached, start_centres(cached, k, order, num_features), rounds, num_features, digits)
    finally:
        cached.unpersist()
    return assign_nearest(rows, centres, digits=digits)


@dataclass
class KMeansFit:
    """Centres of a fit whose every centre has members and sits at their mean."""

    centres: list[list[float]]
    stats: ClusterStats
    iterations: int


def fit_kmeans(
    rows: DataFrame,
    k: int,
    num_features: int,
    max_iter: int = 100,
    seed: int = 123,
    tol: float = TOLERANCE,
    features_col: str = "features",
) -> KMeansFit:
    """MLlib k-means (k-means|| start, Euclidean), then Lloyd rounds until stable.

    MLlib stops when centres move less than `tol`; the extra rounds make sure
    that, assigning every row to its nearest centre, each centre has members
    and lies within `tol` of their mean.
    """
    cached = rows.select(features_col, "indices", "values")
    own_cache = not rows.is_cached
    if own_cache:
        cached = cached.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(
            k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol=features_col,
            predictionCol="_mllib_cluster", initMode="k-means||",
        ).fit(cached)
        centres = [c.tolist() for c in model.clusterCenters()]
        return polish(cached, centres, num_features, tol)
    finally:
        if own_cache:
            cached.unpersist()


def polish(rows: DataFrame, centres: list[list[float]], num_features: int, tol: float = TOLERANCE) -> KMeansFit:
    """Lloyd rounds from `centres` until every centre is within `tol` of its members' mean.

    A centre without members moves to the row farthest from its own centre, so
    centres are only lost where there are fewer distinct rows.  Either kind of
    move lowers the cost, so the rounds come to an end.
    """
    current, rounds, cost = centres, 0, float("inf")
    while True:
        stats = nearest_statistics(rows, current, num_features)
        means = stats.means()
        empty = len(current) - len(means)
        moved = max((float(np.linalg.norm(means[c] - np.asarray(current[c]))) for c in means), default=0.0)
        last, cost = cost, sum(stats.sumsq[c] - stats.counts[c] * float(means[c] @ means[c]) for c in means)
        if not empty and (moved <= tol or cost >= last):
            return KMeansFit(centres=current, stats=stats, iterations=rounds)
        former, current = current, [means[c].tolist() for c in sorted(means)]
        if empty:
            current += farthest_rows(assign_nearest(rows, former), empty, num_features)
            cost = float("inf")
        rounds += 1


def split_widest(rows: DataFrame, fit: KMeansFit, num_features: int, tol: float = TOLERANCE) -> KMeansFit:
    """A fit with one more centre, started from `fit` with its costliest cluster cut in two.

    The new centre starts at that cluster's farthest row.  Returns `fit` itself
    if no cluster holds different rows.
    """
    stats, means = fit.stats, fit.stats.means()
    cost = {c: stats.sumsq[c] - stats.counts[c] * float(means[c] @ means[c]) for c in stats.clusters}
    members = F.col("cluster") == max(cost, key=cost.get, default=None)
    farthest = farthest_rows(assign_nearest(rows, fit.centres).where(members), 1, num_features)
    return polish(rows, fit.centres + farthest, num_features, tol) if farthest else fit


def farthest_rows(assigned: DataFrame, n: int, num_features: int) -> list[list[float]]:
    """Dense vectors of the `n` rows farthest from their centre; rows at their centre don't count."""
    far = assigned.where(F.col("sq_distance") > SAME_ROW).orderBy(F.desc("sq_distance"), "indices", "values")
    return [_dense(row, num_features) for row in far.select("indices", "values").limit(n).collect()]


def _dense(row: Row, num_features: int) -> list[float]:
    vector = np.zeros(num_features)
    vector[list(row["indices"])] = list(row["values"])
    return vector.tolist()


def centres_frame(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    """(cluster int, center array<double>): a k-row frame of centres."""
    schema = T.StructType([
        T.StructField("cluster", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ])
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)], schema)


def silhouette(rows: DataFrame, cluster_col: str, stats: ClusterStats) -> DataFrame:
    """Mean silhouette under squared Euclidean distance, in closed form.

    For a cluster C with n rows, vector sum Y and sum of squared norms S, the
    mean squared distance from x to C is |x|^2 + S/n - 2 x.Y/n.  That needs k
    dot products per row instead of a pass over all pairs.  A row alone in its
    cluster scores 0; the result is null with fewer than two clusters.
    """
    ids = stats.clusters
    if len(ids) < 2:
        return rows.sparkSession.createDataFrame([(None,)], "silhouette double")
    ys = [stats.sums[c].tolist() for c in ids]
    sizes = F.lit([float(stats.counts[c]) for c in ids])
    mean_sq = F.lit([stats.sumsq[c] / stats.counts[c] for c in ids])
    slot = F.create_map(*[x for pos, c in enumerate(ids) for x in (F.lit(c), F.lit(pos))])[F.col(cluster_col)]
    xx = squared_norm("values")
    scored = (
        rows.where(F.col(cluster_col).isNotNull())
        .withColumn("_slot", slot)
        .withColumn("_xx", xx)
        .withColumn("_dot", dots(rows.sparkSession, F.col("indices"), F.col("values"), ys))
        .withColumn(
            "_mean_d",
            F.transform(
                F.col("_dot"),
                lambda dy, i: F.greatest(
                    F.col("_xx") + F.get(mean_sq, i) - 2.0 * dy / F.get(sizes, i), F.lit(0.0)
                ),
            ),
        )
        .withColumn("_n", F.get(sizes, F.col("_slot")))
        .withColumn("_a", F.try_divide(F.get(F.col("_mean_d"), F.col("_slot")) * F.col("_n"), F.col("_n") - 1.0))
        .withColumn(
            "_b",
            F.array_min(F.filter(F.transform(F.col("_mean_d"), lambda d, i: F.when(i != F.col("_slot"), d)),
                                 lambda d: d.isNotNull())),
        )
        .withColumn(
            "_s",
            F.when(F.col("_n") <= 1.0, F.lit(0.0))
            .when(F.greatest("_a", "_b") <= 0.0, F.lit(0.0))
            .otherwise(F.try_divide(F.col("_b") - F.col("_a"), F.greatest("_a", "_b"))),
        )
    )
    return scored.agg(F.avg("_s").alias("silhouette"))


def stats_cost_frame(spark: SparkSession, stats: ClusterStats) -> DataFrame:
    """One-row (cost) frame from cluster statistics."""
    return spark.createDataFrame([(float(stats.cost()),)], "cost double")
