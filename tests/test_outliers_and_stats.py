"""Thresholds, flags, balance, shares, purity, naming rules and the k choice."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quillmap.operators import naming, outliers, profiles, stats


def distances(spark, values):
    return spark.createDataFrame([(f"t{i}", float(v)) for i, v in enumerate(values)],
                                 "title string, distance_to_center double")


def flagged(spark, values):
    out = outliers.flag_outliers(distances(spark, values)).collect()
    return sum(r.is_outlier for r in out), out[0].threshold_used


def test_threshold_example(spark):
    t = outliers.outlier_thresholds(distances(spark, list(range(1, 10)) + [100]))
    assert math.isclose(t.fence, 14.5) and math.isclose(t.p90, 18.1) and math.isclose(t.threshold, 14.5)
    assert flagged(spark, list(range(1, 10)) + [100]) == (1, 14.5)


def test_fallback_to_p95_once(spark):
    n, used = flagged(spark, [1] * 16 + [10, 20, 30, 40])
    assert n == 1 and math.isclose(used, 30.5)
    n, used = flagged(spark, [1, 2, 3, 4, 5])
    assert n == 1 and math.isclose(used, 4.8)


def test_equal_distances_flag_nothing_and_no_outlier_cluster(spark):
    df = outliers.flag_outliers(distances(spark, [2.0] * 6)).withColumn("cluster", F.lit(1))
    out = outliers.reassign_outliers(df, 5).collect()
    assert not any(r.is_outlier for r in out) and {r.cluster for r in out} == {1}


def test_approx_quantiles_within_rank_tolerance(spark):
    vals = [float(i * i % 997) for i in range(5000)]
    t = outliers.outlier_thresholds(distances(spark, vals), exact=False)
    s = sorted(vals)
    for p, q in ((0.25, t.q1), (0.75, t.q3), (0.9, t.p90), (0.95, t.p95)):
        lo = s.index(q)
        hi = len(s) - 1 - s[::-1].index(q)
        target = p * (len(s) - 1)
        assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s)


def sized(spark, sizes):
    rows = [(c,) for c, n in enumerate(sizes) for _ in range(n)]
    return spark.createDataFrame(rows, "cluster int")


def test_purity_example(spark):
    df = spark.createDataFrame([(0, "a"), (0, "a"), (0, "b"), (0, None), (1, None)],
                               "cluster int, primary_category string")
    out = {r.cluster: r for r in profiles.cluster_purity(df).collect()}
    assert (out[0].dominant_category, out[0].homogeneity, out[0].category_diversity) == ("a", 50.0, 2)
    assert (out[1].dominant_category, out[1].homogeneity, out[1].category_diversity) == ("Unknown", 0.0, 0)


def test_specialized_skips_even_split_and_zero_rows(spark):
    m = spark.createDataFrame(
        [("even", "x", 5), ("even", "y", 5), ("zero", "x", 0), ("zero", "y", 0), ("one", "x", 6), ("one", "y", 4)],
        "cluster_name string, category string, count bigint",
    )
    out = stats.specialized_clusters(m).collect()
    assert [(r.cluster_name, r.category, r["count"], r.pct) for r in out] == [("one", "x", 6, 60.0)]


def test_naming_rule_order_and_outlier_cluster(spark):
    prof = spark.createDataFrame(
        [(0, [("model", 9), ("data", 5), ("neural", 4)], [("cs.CL", 3), ("cs.CV", 2)]),
         (1, [("der", 9), ("und", 3)], [("cs.XX", 3)]),
         (2, [("x", 1)], []),
         (5, [("model", 1)], [("cs.CV", 1)])],
        "cluster int, top_words array<struct<value:string,count:bigint>>, "
        "top_categories array<struct<value:string,count:bigint>>",
    )
    labels = spark.createDataFrame([("cs.CL", " Language ", "cs", "backend_short")],
                                   "code string, label string, group_name string, dictionary string")
    out = {r.cluster: r for r in naming.name_clusters(prof, labels, outlier_cluster=5).collect()}
    assert out[0].cluster_name == "Language and Vision Models" and out[0].cluster_keywords == "Model, Data"
    assert out[1].cluster_name == "cs.XX (Der, Und)"
    assert out[2].cluster_theme == "General" and out[2].cluster_name == "General (X)"
    assert (out[5].cluster_name, out[5].cluster_theme, out[5].cluster_keywords) == (
        "Mixed/Other Fields", "Mixed", "Various Topics")
