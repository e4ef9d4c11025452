"""Cluster profiles from counts that are stored for each batch and added up on reading.

Words, categories and sizes are counts, so a batch only adds those of its own
rows and takes off those of the rows it replaced; old papers aren't read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.operators.profiles import TOP_CATEGORIES, TOP_WORDS
from quillmap.operators.ranking import top_n_per_group

ENTRY = "struct<kind:string,value:string,n:bigint>"


def row_counts(weight: Column, words: str = "filtered_words", category: str = "primary_category") -> Column:
    """What one row adds: its size, its category if it has one and each of its words, all times `weight`."""
    def entry(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), weight.alias("n")).cast(ENTRY)

    single = F.array(entry("size", F.lit("")), entry("category", F.col(category)))
    return F.filter(F.concat(single, F.transform(words, lambda w: entry("word", w))), lambda e: e["value"].isNotNull())


def add_up(counts: DataFrame) -> DataFrame:
    """(cluster, kind, value, n) with equal keys added up and what came to nothing left out."""
    return counts.groupBy("cluster", "kind", "value").agg(F.sum("n").alias("n")).where("n != 0")


def count_rows(df: DataFrame, weight: Column) -> DataFrame:
    """The counts of clustered rows with tokens."""
    return add_up(df.select("cluster", F.explode(row_counts(weight)).alias("e")).select("cluster", "e.*"))


def _top(counts: DataFrame, kind: str, n: int, name: str) -> DataFrame:
    top = top_n_per_group(counts.where(F.col("kind") == kind), ["cluster"], [F.desc("n"), F.asc("value")], n)
    entry = F.struct("rank", F.struct("value", F.col("n").alias("count")).alias("e"))
    return top.groupBy("cluster").agg(F.transform(F.sort_array(F.collect_list(entry)), lambda s: s["e"]).alias(name))


def profiles_of_counts(counts: DataFrame, n_words: int = TOP_WORDS, n_categories: int = TOP_CATEGORIES) -> DataFrame:
    """(cluster, size, percentage, top_words, top_categories, dominant_category, homogeneity, category_diversity).

    `counts` are added up; the columns mean what they do in `cluster_profiles`.
    """
    sizes = counts.where("kind = 'size'").select("cluster", F.col("n").alias("size"))
    diversity = counts.where("kind = 'category'").groupBy("cluster").agg(F.count(F.lit(1)).alias("category_diversity"))
    joined = sizes.join(_top(counts, "word", n_words, "top_words"), "cluster", "left").join(
        _top(counts, "category", n_categories, "top_categories"), "cluster", "left").join(diversity, "cluster", "left")
    none = F.array().cast("array<struct<value:string,count:bigint>>")
    first = F.get("top_categories", F.lit(0))
    return joined.select(
        "cluster", "size", F.expr("100.0D * size / sum(size) over ()").alias("percentage"),
        F.coalesce("top_words", none).alias("top_words"), F.coalesce("top_categories", none).alias("top_categories"),
        F.coalesce(first["value"], F.lit("Unknown")).alias("dominant_category"),
        (100.0 * F.coalesce(first["count"], F.lit(0)) / F.col("size")).alias("homogeneity"),
        F.coalesce("category_diversity", F.lit(0)).cast("long").alias("category_diversity"),
    )
