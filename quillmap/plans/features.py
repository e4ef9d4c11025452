"""Feature and k-means jobs over a folder of tables.

Corpus rows are keyed by their cleaned title (one row per title after
preparation).  Features use 3,000 hash buckets and a minimum document
frequency of 2 unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmap.operators import features as feat
from quillmap.operators import kmeans, quality, related
from quillmap.plans.corpus import corpus
from quillmap.sources.tables import read_table

KEY = "title"


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    """The stop-word dictionary of the folder."""
    return feat.stop_word_list(read_table(spark, folder, "stop_words"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows with combined_text, words and filtered_words."""
    return feat.with_tokens(corpus(spark, folder), stop_words(spark, folder))


def features(
    spark: SparkSession, folder: str, num_features: int = feat.NUM_FEATURES, min_df: int = feat.MIN_DF,
    normalize: bool = False,
) -> feat.TfidfFeatures:
    """TF-IDF features of the corpus (fits the IDF)."""
    return feat.tfidf(corpus(spark, folder), stop_words(spark, folder), num_features, min_df, normalize)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """(id, title, combined_text) per corpus row."""
    return feat.normalize_text(corpus(spark, folder)).select("id", "title", "combined_text")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """(id, title, words) per corpus row."""
    return feat.tokenize(feat.normalize_text(corpus(spark, folder))).select("id", "title", "words")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """(id, title, filtered_words) per corpus row."""
    return tokens(spark, folder).select("id", "title", "filtered_words")


def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """(title, bucket, tf) with MLlib hash buckets."""
    return feat.hashed_tf(feat.term_frequencies(tokens(spark, folder)), [KEY])


def hashed_tf_portable(spark: SparkSession, folder: str) -> DataFrame:
    """(title, bucket, tf) with portable MD5 buckets."""
    return feat.hashed_tf_portable(tokens(spark, folder), [KEY])


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket, df, idf) per bucket seen in the corpus."""
    return feat.idf_weights(features(spark, folder))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """(title, bucket, weight) for every non-zero TF-IDF weight."""
    return feat.tfidf_long(features(spark, folder), [KEY])


def tfidf_l2(spark: SparkSession, folder: str) -> DataFrame:
    """(title, bucket, weight_l2): TF-IDF scaled to unit length per row."""
    return feat.tfidf_l2_long(features(spark, folder), [KEY])


def kmeans_centers(spark: SparkSession, folder: str, k: int = 5, max_iter: int = 100, seed: int = 123) -> DataFrame:
    """(cluster, center) of an MLlib k-means fit on the corpus TF-IDF vectors."""
    f = features(spark, folder)
    fit = kmeans.fit_kmeans(f.rows.select("features", "indices", "values"), k, f.num_features, max_iter, seed)
    return kmeans.centres_frame(spark, fit.centres)


def kmeans_fixed_start(spark: SparkSession, folder: str, k: int = 5, rounds: int = 3) -> DataFrame:
    """(title, cluster, sq_distance) of reproducible k-means from the k smallest titles."""
    f = features(spark, folder)
    rows = f.rows.select(KEY, "indices", "values")
    out = kmeans.kmeans_fixed_start(rows, k, rounds, [F.col(KEY).asc()], f.num_features)
    return out.select(KEY, F.col("cluster").cast("int"), F.col("sq_distance").cast("double"))


def sweep_k(spark: SparkSession, folder: str) -> DataFrame:
    """(k, cost, silhouette, balance, composite) for k = 2..10."""
    f = features(spark, folder)
    return quality.sweep_k(f.rows, f.num_features)


def choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """(k, composite): the best k of the sweep."""
    return quality.choose_k(sweep_k(spark, folder))


def related_papers(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank, related_title, similarity): the five papers most similar to each paper of the corpus."""
    f = features(spark, folder, normalize=True)
    return related.related_papers(f.rows, f.num_features)
