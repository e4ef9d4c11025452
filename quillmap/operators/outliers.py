"""Distance outliers: threshold, flag (with one fallback), move to cluster k.

The threshold is taken over all rows together:
    min(Q3 + 1.5 (Q3 - Q1), P90)
with exactly interpolated quantiles (or approximate ones for very large
corpora).  When more than 15% of rows would be flagged, P95 is used instead,
once.  Thresholds are one-row aggregates; the flagging itself is a narrow
projection with the chosen threshold as a literal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmap.operators.quantiles import exact_quantiles

IQR_FACTOR = 1.5
CAP_QUANTILE = 0.90
FALLBACK_QUANTILE = 0.95
MAX_OUTLIER_SHARE = 0.15
APPROX_ACCURACY = 10_000


@dataclass
class Thresholds:
    q1: float | None
    q3: float | None
    p90: float | None
    p95: float | None
    fence: float | None
    threshold: float | None


def outlier_thresholds_frame(
    df: DataFrame,
    distance_col: str = "distance_to_center",
    exact: bool = True,
    accuracy: int = APPROX_ACCURACY,
    iqr_factor: float = IQR_FACTOR,
    cap_quantile: float = CAP_QUANTILE,
    fallback_quantile: float = FALLBACK_QUANTILE,
) -> DataFrame:
    """One row: q1, q3, p90, p95, fence and threshold over non-null distances.

    `exact` interpolates between neighbouring distances, which are found by
    counting; otherwise `percentile_approx` with rank error at most n / `accuracy`.
    """
    d = F.col(distance_col).cast("double")
    probs = F.array(*[F.lit(p) for p in (0.25, 0.75, cap_quantile, fallback_quantile)])
    if exact:
        found = exact_quantiles(df, distance_col, (0.25, 0.75, cap_quantile, fallback_quantile))
        quantiles = df.sparkSession.createDataFrame([(found,)], "_q array<double>")
    else:
        quantiles = df.agg(F.percentile_approx(d, probs, accuracy).alias("_q"))
    row = quantiles.select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
        F.col("_q")[2].alias("p90"), F.col("_q")[3].alias("p95"),
    )
    fence = F.col("q3") + F.lit(iqr_factor) * (F.col("q3") - F.col("q1"))
    return row.withColumn("fence", fence).withColumn("threshold", F.least(F.col("fence"), F.col("p90")))


def outlier_thresholds(df: DataFrame, distance_col: str = "distance_to_center", exact: bool = True,
                       accuracy: int = APPROX_ACCURACY) -> Thresholds:
    """The thresholds as driver-side numbers (one row)."""
    r = outlier_thresholds_frame(df, distance_col, exact, accuracy).first()
    return Thresholds(r["q1"], r["q3"], r["p90"], r["p95"], r["fence"], r["threshold"])


def _flagged(distance: str, threshold: float | None):
    d = F.col(distance)
    if threshold is None:
        return d.isNull() | d.isNotNull()
    return d.isNull() | (d > F.lit(float(threshold)))


def flag_outliers(
    df: DataFrame,
    distance_col: str = "distance_to_center",
    thresholds: Thresholds | None = None,
    max_share: float = MAX_OUTLIER_SHARE,
) -> DataFrame:
    """Add is_outlier and threshold_used.

    Flags distance > threshold (a null distance is always flagged); if the
    flagged share is strictly above `max_share`, flags distance > P95 instead,
    once only.  Equal distances are never flagged against themselves.
    """
    t = thresholds or outlier_thresholds(df, distance_col)
    used = t.threshold
    share = df.agg(
        F.try_divide(F.count_if(_flagged(distance_col, used)).cast("double"), F.count(F.lit(1)).cast("double"))
    ).first()[0]
    if share is not None and share > max_share:
        used = t.p95
    return df.withColumns({
        "is_outlier": _flagged(distance_col, used),
        "threshold_used": F.lit(used).cast("double"),
    })


def reassign_outliers(df: DataFrame, k: int, cluster_col: str = "cluster") -> DataFrame:
    """Flagged rows move to cluster `k`; distances still refer to the old centre."""
    return df.withColumn(
        cluster_col, F.when(F.col("is_outlier"), F.lit(k)).otherwise(F.col(cluster_col)).cast("int")
    )
