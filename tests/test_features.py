"""Normalising, tokens, stop words, hash buckets and IDF on small made-up rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quillmap.operators import features as feat
from tests.helpers import murmur3_32


def test_normalize_and_tokenize(spark):
    df = spark.createDataFrame([("GPT-4 naïve co-op models", None)], "title string, summary string")
    out = feat.tokenize(feat.normalize_text(df)).first()
    assert out.combined_text == "gpt na ve co op models"
    assert out.words == ["gpt", "models"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "data", "and", "data"],), ([],)], "words array<string>")
    out = [r.filtered_words for r in feat.remove_stop_words(df, ["the", "and"]).collect()]
    assert out == [["data", "data"], []]


def test_hashing_tf_buckets_match_murmur3(spark):
    words = ["data", "model", "neural", "naïve", "a", "ab", "abc", "optimization"]
    df = spark.createDataFrame([(words,)], "filtered_words array<string>").withColumn("title", F.lit("t"))
    got = {r.bucket for r in feat.hashed_tf(feat.term_frequencies(df), ["title"]).collect()}
    want = {murmur3_32(w.encode("utf-8")) % 3000 for w in words}
    assert got == want
    assert {"data": 2695, "model": 102, "neural": 1376} == {
        w: murmur3_32(w.encode()) % 3000 for w in ("data", "model", "neural")
    }


def test_portable_bucket(spark):
    df = spark.createDataFrame([("model",)], "w string")
    assert df.select(feat.portable_bucket(F.col("w"))).first()[0] == 1323


def test_idf_min_df_example(spark):
    rows = [("d1", "data data model"), ("d2", "data neural"), ("d3", "data model"), ("d4", "data")]
    df = spark.createDataFrame(rows, "title string, summary string").withColumn("title", F.col("title"))
    f = feat.tfidf(df.select(F.col("title"), F.col("summary")), [], min_df=2, cols=("summary",))
    weights = {r.bucket: r.idf for r in feat.idf_weights(f).collect()}
    b = {w: murmur3_32(w.encode()) % 3000 for w in ("data", "model", "neural")}
    assert weights[b["data"]] == 0.0
    assert math.isclose(weights[b["model"]], math.log(5 / 3), rel_tol=1e-12)
    assert weights[b["neural"]] == 0.0
    long = {(r.title, r.bucket): r.weight for r in feat.tfidf_long(f, ["title"]).collect()}
    assert long == {("d1", b["model"]): math.log(5 / 3), ("d3", b["model"]): math.log(5 / 3)}


def test_l2_rows_have_unit_length(spark):
    rows = [("a", "graph graph spectral learning"), ("b", "graph kernel"), ("c", "kernel spectral")]
    df = spark.createDataFrame(rows, "title string, summary string")
    f = feat.tfidf(df, [], min_df=1)
    sums = {}
    for r in feat.tfidf_l2_long(f, ["title"]).collect():
        sums[r.title] = sums.get(r.title, 0.0) + r.weight_l2 ** 2
    assert sums and all(math.isclose(v, 1.0, rel_tol=1e-12) for v in sums.values())
