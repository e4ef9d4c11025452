"""Text features: normalised text, tokens, stop words, hashed TF and TF-IDF.

Term frequencies use MLlib's `HashingTF` (MurmurHash3 x86 32-bit, seed 42, on
the UTF-8 bytes of each term), so buckets match any other MLlib user; the IDF
is MLlib's `IDF` with a minimum document frequency.  Both run as JVM-side
transforms, and the IDF fit is a single tree aggregation of one document
frequency vector, so nothing corpus-sized reaches the driver.

The long-form outputs (one row per row and bucket) come from exploding each
row's own sparse vector, which needs no shuffle.  A portable variant hashes
with MD5, which any SQL engine can reproduce.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.functions.text import normalized, words_of
from quillmap.functions.vectors import sparse_parts

NUM_FEATURES = 3000
MIN_DF = 2


def normalize_text(
    df: DataFrame, cols: Sequence[str] = ("title", "summary"), out: str = "combined_text"
) -> DataFrame:
    """Add `out`: the parts joined, lower-cased, with only a-z and single spaces."""
    return df.withColumn(out, normalized(*cols))


def tokenize(df: DataFrame, text_col: str = "combined_text", out: str = "words", min_len: int = 3) -> DataFrame:
    """Add `out`: the words of `text_col` with at least `min_len` letters, in order."""
    return df.withColumn(out, words_of(text_col, min_len))


def stop_word_list(stop_words: DataFrame, col: str = "word") -> list[str]:
    """The stop words of a dictionary table."""
    rows = stop_words.select(col).where(F.col(col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def remove_stop_words(
    df: DataFrame, stop_words: Sequence[str], words_col: str = "words", out: str = "filtered_words"
) -> DataFrame:
    """Add `out`: `words_col` without the stop words, order and repeats kept."""
    stops = F.lit(sorted(set(stop_words))) if stop_words else F.array().cast("array<string>")
    return df.withColumn(out, F.filter(F.col(words_col), lambda w: ~F.array_contains(stops, w)))


def with_tokens(
    df: DataFrame, stop_words: Sequence[str], cols: Sequence[str] = ("title", "summary"), min_len: int = 3
) -> DataFrame:
    """normalize_text, tokenize and remove_stop_words in one projection."""
    df = normalize_text(df, cols)
    df = tokenize(df, min_len=min_len)
    return remove_stop_words(df, stop_words)


def term_frequencies(
    df: DataFrame, words_col: str = "filtered_words", out: str = "tf", num_features: int = NUM_FEATURES
) -> DataFrame:
    """Add `out`: raw counts per hash bucket as a sparse ML vector."""
    return HashingTF(inputCol=words_col, outputCol=out, numFeatures=num_features).transform(df)


def fit_idf(df: DataFrame, tf_col: str = "tf", min_df: int = MIN_DF) -> IDFModel:
    """Fit IDF: ln((N + 1) / (df + 1)) per bucket, 0 below `min_df` documents."""
    return IDF(inputCol=tf_col, outputCol="features", minDocFreq=max(0, min_df)).fit(df)


@dataclass
class TfidfFeatures:
    """TF-IDF vectors of a corpus and the IDF model they came from."""

    rows: DataFrame
    idf: IDFModel
    num_features: int
    cached: DataFrame | None = None

    def release(self) -> None:
        """Free the persisted term-frequency rows."""
        if self.cached is not None:
            self.cached.unpersist()


def tfidf(
    df: DataFrame,
    stop_words: Sequence[str],
    num_features: int = NUM_FEATURES,
    min_df: int = MIN_DF,
    normalize: bool = False,
    cols: Sequence[str] = ("title", "summary"),
) -> TfidfFeatures:
    """TF-IDF `features` (not length-normalised unless asked) plus sparse parts.

    Adds combined_text, words, filtered_words, tf, features, and `indices` /
    `values` (the non-zero weights).  The IDF fit is the one action here; the
    term-frequency rows it reads stay persisted for the jobs that follow
    (`TfidfFeatures.release` frees them).
    """
    toks = with_tokens(df, stop_words, cols)
    tf = term_frequencies(toks, num_features=num_features).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_idf(tf, min_df=min_df)
    rows = model.transform(tf)
    if normalize:
        rows = Normalizer(inputCol="features", outputCol="_unit", p=2.0).transform(rows)
        rows = rows.drop("features").withColumnRenamed("_unit", "features")
    parts = sparse_parts("features")
    rows = rows.withColumn("_sp", parts).withColumns(
        {"indices": F.col("_sp.indices"), "values": F.col("_sp.values")}
    ).drop("_sp")
    return TfidfFeatures(rows=rows, idf=model, num_features=num_features, cached=tf)


def explode_sparse(df: DataFrame, keys: Sequence[str], indices: Column, values: Column,
                   bucket: str = "bucket", value: str = "value") -> DataFrame:
    """Long form: one row per key and non-zero bucket (no shuffle)."""
    pairs = F.arrays_zip(indices.alias("b"), values.alias("v"))
    return df.select(*keys, F.explode(pairs).alias("_p")).select(
        *keys, F.col("_p.b").cast("int").alias(bucket), F.col("_p.v").cast("double").alias(value)
    )


def hashed_tf(df: DataFrame, keys: Sequence[str], tf_col: str = "tf") -> DataFrame:
    """(keys, bucket, tf) for every non-zero term count of a `term_frequencies` output."""
    sp = sparse_parts(tf_col)
    return explode_sparse(df, keys, sp["indices"], sp["values"], value="tf")


def portable_bucket(term: Column, num_features: int = NUM_FEATURES) -> Column:
    """(First 8 hex digits of md5(term), read unsigned) mod n: reproducible anywhere."""
    return F.pmod(F.conv(F.substring(F.md5(term), 1, 8), 16, 10).cast("long"), F.lit(num_features)).cast("int")


def hashed_tf_portable(
    df: DataFrame, keys: Sequence[str], words_col: str = "filtered_words", num_features: int = NUM_FEATURES
) -> DataFrame:
    """(keys, bucket, tf) with MD5 buckets; colliding terms add up.

    Counting is one aggregation on (keys, bucket): map-side partial counts
    leave at most one row per row and bucket for the shuffle.
    """
    toks = df.select(*keys, F.explode(F.col(words_col)).alias("_t"))
    return (
        toks.groupBy(*keys, portable_bucket(F.col("_t"), num_features).alias("bucket"))
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


def idf_weights(features: TfidfFeatures, min_df: int = MIN_DF) -> DataFrame:
    """(bucket, df, idf) for every bucket seen in at least one row.

    Document frequencies are one grouped count over each row's distinct
    buckets (partial counts map-side, at most `num_features` groups); N is the
    fitted model's row count, rows without tokens included.
    """
    n_docs = int(features.idf.numDocs)
    buckets = features.rows.select(F.explode(F.unwrap_udt(F.col("tf"))["indices"]).alias("bucket"))
    df = buckets.groupBy("bucket").agg(F.count(F.lit(1)).cast("long").alias("df"))
    weight = F.when(
        F.col("df") >= F.lit(max(1, min_df)), F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1.0))
    ).otherwise(F.lit(0.0))
    return df.select(F.col("bucket").cast("int"), "df", weight.alias("idf"))


def tfidf_long(features: TfidfFeatures, keys: Sequence[str], value: str = "weight") -> DataFrame:
    """(keys, bucket, weight) for every non-zero TF-IDF weight."""
    return explode_sparse(features.rows, keys, F.col("indices"), F.col("values"), value=value)


def tfidf_l2_long(features: TfidfFeatures, keys: Sequence[str], value: str = "weight_l2") -> DataFrame:
    """(keys, bucket, weight / row norm) for rows with a non-zero weight."""
    norm = F.sqrt(F.aggregate(F.col("values"), F.lit(0.0), lambda a, x: a + x * x))
    scaled = (
        features.rows.filter(F.size("values") > 0)
        .withColumn("_norm", norm)
        .withColumn("_unit", F.transform(F.col("values"), lambda x: x / F.col("_norm")))
    )
    return explode_sparse(scaled, keys, F.col("indices"), F.col("_unit"), value=value)
