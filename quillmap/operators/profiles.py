"""Cluster profiles: size, top words and categories, sample titles, purity, spread.

Each part is a grouped aggregation keyed by cluster (or by cluster and value,
aggregated before ranking), so a cluster holding most of the corpus is reduced
map-side before any shuffle; per-cluster top-n cuts run as partial top-n
windows.  Frequency ties break by value ascending, and the combined profile
keeps each part's own order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmap.functions.text import words_of
from quillmap.operators.ranking import top_n_per_group

TOP_WORDS = 10
TOP_CATEGORIES = 5
SAMPLE_TITLES = 3

EXPORTED_WORD_LETTERS = 4
OUTLIER_SHARE = 15.0


def cluster_sizes(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """(cluster, size, percentage) per non-empty cluster; percentage unrounded.

    The total comes from a window over the k aggregated rows, not the corpus.
    """
    sizes = df.where(F.col(cluster_col).isNotNull()).groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("size")
    )
    total = F.sum("size").over(Window.partitionBy())
    return sizes.select(
        F.col(cluster_col).cast("int").alias("cluster"),
        F.col("size").cast("long").alias("size"),
        (F.lit(100.0) * F.col("size") / total).alias("percentage"),
    )


def top_values(df: DataFrame, value: str, n: int, cluster_col: str = "cluster",
               value_name: str = "value") -> DataFrame:
    """(cluster, rank, value, count): the n most frequent non-null values per cluster."""
    counts = (
        df.where(F.col(cluster_col).isNotNull() & F.col(value).isNotNull())
        .groupBy(F.col(cluster_col).alias("cluster"), F.col(value).alias(value_name))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_n_per_group(counts, ["cluster"], [F.desc("count"), F.asc(value_name)], n)
    return ranked.select(
        F.col("cluster").cast("int"), F.col("rank").cast("int"), value_name, F.col("count").cast("long")
    )


def top_words(df: DataFrame, n: int = TOP_WORDS, words_col: str = "filtered_words",
              cluster_col: str = "cluster") -> DataFrame:
    """(cluster, rank, word, count) by raw occurrences of the filtered words."""
    words = df.select(cluster_col, F.explode(F.col(words_col)).alias("_w"))
    return top_values(words, "_w", n, cluster_col, "word")


def top_categories(df: DataFrame, n: int = TOP_CATEGORIES, category_col: str = "primary_category",
                   cluster_col: str = "cluster") -> DataFrame:
    """(cluster, rank, category, count) of the most frequent primary categories."""
    return top_values(df, category_col, n, cluster_col, "category")


def sample_titles(df: DataFrame, n: int = SAMPLE_TITLES, cluster_col: str = "cluster",
                  order=("id", "title")) -> DataFrame:
    """(cluster, rank, title): the first n rows of each cluster in `order`."""
    rows = df.where(F.col(cluster_col).isNotNull()).select(F.col(cluster_col).alias("cluster"), *order)
    ranked = top_n_per_group(rows, ["cluster"], [F.asc(c) for c in order], n)
    return ranked.select(F.col("cluster").cast("int"), F.col("rank").cast("int"), "title")


def cluster_purity(df: DataFrame, category_col: str = "primary_category", cluster_col: str = "cluster") -> DataFrame:
    """(cluster, dominant_category, homogeneity, category_diversity).

    The dominant category has the most rows (ties to the smallest value), or is
    'Unknown' when the cluster has no category; homogeneity is its share of the
    whole cluster in percent, null categories counted in the size only.
    """
    per_value = df.where(F.col(cluster_col).isNotNull()).groupBy(
        F.col(cluster_col).alias("cluster"), F.col(category_col).alias("_cat")
    ).agg(F.count(F.lit(1)).alias("_n"))
    known = F.col("_cat").isNotNull()
    best = F.min(F.when(known, F.struct((-F.col("_n")).alias("neg"), F.col("_cat").alias("cat"))))
    agg = per_value.groupBy("cluster").agg(
        F.sum("_n").alias("_size"),
        best.alias("_best"),
        F.count_if(known).alias("category_diversity"),
    )
    dom_n = F.coalesce(-F.col("_best.neg"), F.lit(0))
    return agg.select(
        F.col("cluster").cast("int"),
        F.coalesce(F.col("_best.cat"), F.lit("Unknown")).alias("dominant_category"),
        (F.lit(100.0) * dom_n / F.col("_size")).alias("homogeneity"),
        F.col("category_diversity").cast("long"),
    )


def cluster_spread(df: DataFrame, cluster_col: str = "cluster", distance_col: str = "distance_to_center",
                   outlier_col: str = "is_outlier") -> DataFrame:
    """(cluster, avg_distance, outlier_count); zeros when the columns are absent."""
    dist = F.col(distance_col) if distance_col in df.columns else F.lit(0.0)
    out = F.col(outlier_col) if outlier_col in df.columns else F.lit(False)
    return df.where(F.col(cluster_col).isNotNull()).groupBy(F.col(cluster_col).cast("int").alias("cluster")).agg(
        F.avg(dist).alias("avg_distance"), F.count_if(F.coalesce(out, F.lit(False))).cast("long").alias("outlier_count")
    )


def _ranked_array(df: DataFrame, value: str, with_count: bool) -> DataFrame:
    entry = F.struct(F.col(value).alias("value"), F.col("count").alias("count")) if with_count else F.col(value)
    return df.groupBy("cluster").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", entry.alias("e")))), lambda s: s["e"]).alias("_arr")
    )


def cluster_profiles(
    df: DataFrame,
    n_words: int = TOP_WORDS,
    n_categories: int = TOP_CATEGORIES,
    n_titles: int = SAMPLE_TITLES,
    words_col: str = "filtered_words",
) -> DataFrame:
    """One row per non-empty cluster combining every profile part.

    The parts are k-row (or k x n-row) frames joined on cluster, so the joins
    never touch corpus-sized data.  Arrays are empty, never null.
    """
    sizes = cluster_sizes(df)
    words = _ranked_array(top_words(df, n_words, words_col), "word", True).withColumnRenamed("_arr", "top_words")
    cats = _ranked_array(top_categories(df, n_categories), "category", True).withColumnRenamed(
        "_arr", "top_categories"
    )
    titles = _ranked_array(sample_titles(df, n_titles), "title", False).withColumnRenamed("_arr", "sample_titles")
    purity = cluster_purity(df)
    spread = cluster_spread(df)
    empty_pairs = F.array().cast("array<struct<value:string,count:bigint>>")
    out = (
        sizes.join(words, "cluster", "left")
        .join(cats, "cluster", "left")
        .join(titles, "cluster", "left")
        .join(purity, "cluster", "left")
        .join(spread, "cluster", "left")
    )
    return out.select(
        "cluster",
        "size",
        F.coalesce("top_words", empty_pairs).alias("top_words"),
        F.coalesce("top_categories", empty_pairs).alias("top_categories"),
        F.coalesce("sample_titles", F.array().cast("array<string>")).alias("sample_titles"),
        "percentage",
        "dominant_category",
        "homogeneity",
        "avg_distance",
        "outlier_count",
        "category_diversity",
    )


def exported_profiles(results: DataFrame) -> DataFrame:
    """One profile per cluster of exported results, which hold text but no tokens, distances or outlier flags.

    Words are those of `combined_text` with four letters or more, stop words
    included. `maybe_outliers` guesses that the highest cluster holds the
    outliers if it has less than 15 % of the rows; a small real cluster looks
    the same.
    """
    words = results.withColumn("_words", words_of("combined_text", EXPORTED_WORD_LETTERS))
    names = results.groupBy("cluster").agg(F.max("cluster_name").alias("cluster_name"))
    highest = F.max("cluster").over(Window.partitionBy())
    return cluster_profiles(words, words_col="_words").join(names, "cluster").select(
        "cluster", "cluster_name", "size", "percentage", "top_words", "top_categories", "sample_titles",
        "dominant_category", "homogeneity", "category_diversity",
        ((F.col("cluster") == highest) & (F.col("percentage") < OUTLIER_SHARE)).alias("maybe_outliers"),
    )
