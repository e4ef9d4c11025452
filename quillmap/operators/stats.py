"""Corpus and clustering statistics: shares, distributions, matrices, summaries.

Everything here is an aggregation over the corpus followed by work on the
small aggregated result (k clusters, a few dozen categories).  Windows without
a partition key only ever see those aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmap.operators.profiles import cluster_purity, cluster_sizes

MATRIX_CATEGORIES = 15
SPECIALIZED_SHARE = 0.5
SPECIALIZED_SHOWN = 3


def cluster_shares(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Clusters by size with rounded share, running total and a dominance verdict.

    position by size descending (ties by cluster); share = 100 * size / rows
    rounded half away from zero to one decimal; cumulative = running sum of
    the unrounded shares, rounded; verdict from the largest rounded share:
    'dominated' over 60, 'balanced' over 40, else 'very balanced'.
    """
    sizes = cluster_sizes(df, cluster_col)
    order = Window.orderBy(F.desc("size"), F.asc("cluster"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sizes.select(
        F.row_number().over(order).cast("int").alias("position"),
        "cluster",
        "size",
        F.round(F.col("percentage"), 1).alias("share"),
        F.round(F.sum("percentage").over(running), 1).alias("cumulative"),
    )
    top = F.max("share").over(Window.partitionBy())
    verdict = F.when(top > 60, F.lit("dominated")).when(top > 40, F.lit("balanced")).otherwise(F.lit("very balanced"))
    return ranked.withColumn("verdict", verdict)


def category_counts(df: DataFrame, category_col: str = "primary_category") -> DataFrame:
    """(category, count) per distinct non-null category."""
    return df.where(F.col(category_col).isNotNull()).groupBy(F.col(category_col).alias("category")).agg(
        F.count(F.lit(1)).cast("long").alias("count")
    )


def category_distribution(df: DataFrame, category_col: str = "primary_category") -> DataFrame:
    """(rank, category, count), largest first, ties by category; uncut."""
    counts = category_counts(df, category_col)
    w = Window.orderBy(F.desc("count"), F.asc("category"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "category", "count")


def top_category_list(df: DataFrame, n: int, category_col: str = "primary_category") -> list[str]:
    """The n most frequent non-null categories (a top-n; n values reach the driver)."""
    rows = category_counts(df, category_col).orderBy(F.desc("count"), F.asc("category")).limit(n).collect()
    return [r["category"] for r in rows]


def cluster_category_matrix(
    df: DataFrame,
    n: int = MATRIX_CATEGORIES,
    row_col: str = "cluster_name",
    category_col: str = "primary_category",
) -> DataFrame:
    """(row value, category, count), zero-filled, for the n most frequent categories.

    One pass counts each of the n categories per row value (a pivot with the
    columns named up front), then the pivot is unpivoted to long form; no
    cross product of the two axes is ever built.
    """
    top = top_category_list(df, n, category_col)
    rows = df.where(F.col(row_col).isNotNull())
    if not top:
        return rows.select(F.col(row_col).alias(row_col), F.lit(None).cast("string").alias("category"),
                           F.lit(0).cast("long").alias("count")).limit(0)
    counts = rows.groupBy(row_col).agg(
        *[F.count_if(F.col(category_col) == F.lit(c)).cast("long").alias(f"_c{i}") for i, c in enumerate(top)]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"_c{i}").alias("count")) for i, c in enumerate(top)])
    return counts.select(row_col, F.inline(pairs))


def specialized_clusters(
    matrix: DataFrame,
    min_share: float = SPECIALIZED_SHARE,
    shown: int = SPECIALIZED_SHOWN,
    row_col: str = "cluster_name",
) -> DataFrame:
    """Row values whose largest matrix cell is over `min_share` of the row.

    Only the matrix columns count toward the row total; all-zero rows and
    even splits are skipped; the first `shown` by value are reported.
    """
    per_row = matrix.groupBy(row_col).agg(
        F.sum("count").alias("_total"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("category").alias("cat"))).alias("_top"),
    )
    top = -F.col("_top.neg")
    picked = per_row.where((F.col("_total") > 0) & (top / F.col("_total") > F.lit(min_share)))
    return picked.orderBy(F.asc(row_col)).limit(shown).select(
        row_col,
        F.col("_top.cat").alias("category"),
        top.cast("long").alias("count"),
        (F.lit(100.0) * top / F.col("_total")).alias("pct"),
    )


def corpus_stats(df: DataFrame, cluster_col: str = "cluster", category_col: str = "primary_category") -> DataFrame:
    """One row: total_papers, clusters, categories and breadth."""
    has_cluster = cluster_col in df.columns
    out = df.agg(
        F.count(F.lit(1)).cast("long").alias("total_papers"),
        (F.countDistinct(cluster_col) if has_cluster else F.lit(0)).cast("long").alias("clusters"),
        F.countDistinct(category_col).cast("long").alias("categories"),
    )
    breadth = (
        F.when(F.col("categories") > 20, F.lit("broad"))
        .when(F.col("categories") > 10, F.lit("mixed"))
        .otherwise(F.lit("narrow"))
    )
    return out.withColumn("breadth", breadth)


def category_balance(df: DataFrame, category_col: str = "primary_category") -> DataFrame:
    """One row: min, max, mean and sample deviation of the per-category counts."""
    counts = category_counts(df, category_col)
    return counts.agg(
        F.min("count").cast("long").alias("min_count"),
        F.max("count").cast("long").alias("max_count"),
        F.avg("count").alias("mean_count"),
        F.stddev_samp("count").alias("std_count"),
    )


def missing_categories(requests: DataFrame, records: DataFrame, modes: Sequence[str] = ("category", "primary")) -> DataFrame:
    """(request_id, category): requested codes that no record of the request has as primary.

    An anti join of the requested (request, code) pairs against the distinct
    (collection, primary category) pairs of the records.
    """
    wanted = (
        requests.where(F.col("mode").isin(*modes))
        .select("request_id", F.explode(F.col("categories")).alias("category"))
        .where(F.col("category").isNotNull())
        .distinct()
    )
    present = records.where(F.col("primary_category").isNotNull()).select(
        F.col("collection_id").alias("request_id"), F.col("primary_category").alias("category")
    ).distinct()
    return wanted.join(present, ["request_id", "category"], "left_anti")


def run_summary(
    df: DataFrame,
    k: int,
    silhouette_value: float | None,
    balance: DataFrame,
    cluster_col: str = "cluster",
) -> DataFrame:
    """One row per non-empty cluster with the run-level scores repeated.

    Run-level values (k, silhouette, total, balance figures) are scalars taken
    from one-row frames, so no cross join is needed.
    """
    b = balance.first()
    sizes = cluster_sizes(df, cluster_col)
    purity = cluster_purity(df, cluster_col=cluster_col)
    outliers = df.where(F.col(cluster_col).isNotNull()).groupBy(F.col(cluster_col).cast("int").alias("cluster")).agg(
        F.count_if(F.coalesce(F.col("is_outlier"), F.lit(False))).cast("long").alias("outlier_count")
    )
    total = sizes.agg(F.sum("size")).first()[0] or 0
    per = sizes.join(purity, "cluster").join(outliers, "cluster")
    return per.select(
        F.lit(k).cast("int").alias("k"),
        F.lit(silhouette_value).cast("double").alias("silhouette"),
        F.lit(int(total)).cast("long").alias("total_papers"),
        F.lit(b["coefficient_variation"]).cast("double").alias("coefficient_variation"),
        F.lit(b["balance_score"]).cast("double").alias("balance_score"),
        F.lit(b["is_balanced"]).cast("boolean").alias("is_balanced"),
        "cluster", "size", "homogeneity", "dominant_category", "category_diversity", "outlier_count",
    )


def topic_trends(df: DataFrame) -> DataFrame:
    """(cluster_name, month, papers, share, change) for every topic and every month between the first and last paper.

    `share` is the topic's part of all papers of that UTC month in percent,
    null in a month without papers; `change` compares with the same month a
    year before, null where that lies before the first month.  Rows without a
    date or a cluster name don't count.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("published") / F.lit(86_400_000_000)).cast("int"))
    dated = df.where(F.col("published").isNotNull() & F.col("cluster_name").isNotNull())
    counts = dated.groupBy("cluster_name", F.trunc(day, "MM").alias("month")).agg(F.count(F.lit(1)).alias("papers"))
    everywhere = Window.partitionBy()
    spans = counts.select(
        "cluster_name", F.min("month").over(everywhere).alias("first"), F.max("month").over(everywhere).alias("last")).distinct()
    months = spans.select("cluster_name", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    filled = months.join(counts, ["cluster_name", "month"], "left").withColumn("papers", F.coalesce("papers", F.lit(0)))
    year_before = F.lag("papers", 12).over(Window.partitionBy("cluster_name").orderBy("month"))
    return filled.select(
        "cluster_name", "month", "papers",
        F.try_divide(100.0 * F.col("papers"), F.sum("papers").over(Window.partitionBy("month"))).alias("share"),
        (F.col("papers") - year_before).alias("change"),
    )
