"""Summaries of collections and clusters: hand-worked cases, and the whole jobs recounted from what they write."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from quillmap.operators import profiles, stats
from quillmap.plans import clustering, collection
from quillmap.plans.corpus import corpus

#: (cluster, name, category, distance, outlier); clusters 0 and 1 share a name, one paper has no cluster.
PAPERS = [
    (0, "A", "x", 1.0, False), (0, "A", "y", 2.0, False), (0, "A", "y", None, None), (0, "A", "x", 3.0, False),
    (1, "A", "x", 4.0, False), (1, "A", None, 4.0, False),
    (2, "B", "z", 9.0, True),
    (None, None, "z", 5.0, False),
]


@pytest.fixture(scope="module")
def papers(spark):
    return spark.createDataFrame(
        PAPERS, "cluster int, cluster_name string, primary_category string, distance_to_center double, is_outlier boolean")


def test_spread_skips_missing_distances(papers):
    got = {tuple(r) for r in profiles.cluster_spread(papers).collect()}
    assert got == {(0, 2.0, 0), (1, 4.0, 0), (2, 9.0, 1)}
    bare = {tuple(r) for r in profiles.cluster_spread(papers.select("cluster")).collect()}
    assert bare == {(0, 0.0, 0), (1, 0.0, 0), (2, 0.0, 0)}


def test_matrix_adds_up_clusters_of_one_name_and_fills_zeros(papers):
    got = {tuple(r) for r in stats.cluster_category_matrix(papers, n=2).collect()}
    assert got == {("A", "x", 3), ("A", "y", 2), ("B", "x", 0), ("B", "y", 0)}  # y and z both have two papers
    assert stats.cluster_category_matrix(papers.where("false")).count() == 0


def test_collection_stats_count_found_and_missing_codes(spark):
    found = spark.createDataFrame(
        [(1, "x"), (1, "x"), (1, "other"), (1, None), (2, "y")], "request_id long, primary_category string")
    asked = spark.createDataFrame(
        [(1, ["x", "y", "y", None], True), (2, ["y"], True), (3, ["x"], True), (4, ["x"], False)],
        "request_id long, categories array<string>, valid boolean")
    got = Counter(tuple(r) for r in collection.collection_stats_of(found, asked).collect())
    assert got == Counter([
        (1, "x", 2, False, 4, 2), (1, "other", 1, False, 4, 2), (1, None, 1, False, 4, 2), (1, "y", 0, True, 4, 2),
        (2, "y", 1, False, 1, 1)])


def test_summary_of_the_whole_job_can_be_recounted_from_its_results(spark, odd, tmp_path):
    rows = clustering.cluster_corpus_summary(spark, odd, str(tmp_path)).collect()
    members = defaultdict(list)
    for r in spark.read.parquet(str(tmp_path / "results")).select("cluster", "title", "id", "primary_category").collect():
        members[r.cluster].append(r)
    k, total = rows[0].k, corpus(spark, odd).count()
    assert 2 <= k <= 10 and {r.k for r in rows} == {k} and {r.total_papers for r in rows} == {total}
    scores = {r.k: r.composite for r in spark.read.parquet(str(tmp_path / "sweep")).collect()}
    assert sorted(scores) == list(range(2, 11)) and scores[k] == max(scores.values()) == rows[0].composite
    assert {r.cluster: r.size for r in rows} == {c: len(m) for c, m in members.items()} and set(members) <= set(range(k + 1))
    for r in rows:
        codes = Counter(m.primary_category for m in members[r.cluster] if m.primary_category is not None)
        assert [tuple(c) for c in r.top_categories] == sorted(codes.items(), key=lambda c: (-c[1], c[0]))[:len(r.top_categories)]
        assert r.percentage == pytest.approx(100 * r.size / total)
        assert r.outlier_count == (r.size if r.cluster == k else 0)


def test_default_run_labels_every_collected_paper_once(spark, sf001, tmp_path):
    rows = clustering.collect_and_cluster(spark, sf001, str(tmp_path)).collect()
    found = spark.read.parquet(str(tmp_path / "collection" / "corpus"))
    assert Counter(r.title for r in rows) == Counter(r.title for r in found.select("title").collect())
    assert all(0 <= r.cluster <= 5 and r.cluster_name for r in rows)
    assert {r.primary_category for r in rows} - {None}
