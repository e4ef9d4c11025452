"""Collections, resumed harvests, browse logs, exported profiles and labelling, against plain SQL and small cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from quillmap.operators import feed, profiles, requests
from quillmap.plans import clustering, collection
from quillmap.sources.schemas import FEED_ENTRIES, HARVEST_BATCHES
from tests.conftest import duck

T0 = dt.datetime(2024, 1, 1)


def entry(paper, harvest, day, codes, version=1):
    return (f"{paper}v{version}", harvest, T0, codes[0], f"title {paper}", "text", None, T0 + dt.timedelta(days=day), T0,
            codes, codes[0], None, None)


def test_resumed_harvest_keeps_landed_papers_adds_missing_ones_and_leaves_nothing_pending(spark, tmp_path):
    batches = spark.createDataFrame([
        (1, 7, "cs.AI", 2, T0, None, "failed", 1, "stopped"),
        (2, 7, "cs.AI", 2, T0 + dt.timedelta(hours=1), None, "running", None, None),
        (3, 7, "cs.LG", 5, T0, T0, "completed", 1, None),
        (4, 8, "a phrase", 5, T0, None, "failed", 0, None),
    ], HARVEST_BATCHES)
    entries = spark.createDataFrame([
        entry("old", 1, 0, ["cs.AI"]), entry("new", 3, 9, ["cs.LG", "cs.AI"]), entry("newer", 3, 10, ["cs.AI"], 2),
        entry("third", 3, 5, ["cs.AI"]),
    ], FEED_ENTRIES)
    paths = collection.resume_collection_job(batches, entries, str(tmp_path))
    found = {tuple(r) for r in spark.read.parquet(paths["papers"]).collect()}
    assert found == {(7, "cs.AI", "old", "oldv1", True), (7, "cs.AI", "new", "newv1", False),
                     (7, "cs.AI", "newer", "newerv2", False)}
    done = batches.unionByName(spark.read.parquet(paths["batches"]))
    assert requests.pending_harvests(done).count() == 0
    assert done.select("harvest_id").distinct().count() == done.count() == 6
    added = spark.read.parquet(paths["entries"])
    assert sorted(r.entry_id for r in added.collect()) == ["newerv2", "newv1"]
    assert feed.latest_entries(entries.unionByName(added)).count() == 4


def test_strict_primary_corpus_holds_requested_categories_only(spark, sf001, tmp_path):
    rows = collection.collect_strict_primary_corpus(spark, sf001, str(tmp_path)).collect()
    again = collection.collect_strict_primary_corpus(spark, sf001, str(tmp_path)).collect()
    assert Counter(rows) == Counter(again)
    asked = dict(duck(sf001).execute("SELECT request_id, any_value(categories) FROM collection_requests GROUP BY 1").fetchall())
    assert rows and all(r.primary_category in asked[r.request_id] for r in rows)
    assert len({(r.request_id, r.title) for r in rows}) == len(rows)
    log = {r.request_id: r for r in spark.read.parquet(f"{tmp_path}/run_log").collect()}
    assert {i for i, r in log.items() if r.status == "completed"} == {r.request_id for r in rows}


def test_keyword_corpus_lists_a_paper_once_under_its_phrase(spark, sf001, tmp_path):
    rows = collection.collect_keyword_corpus(spark, sf001, str(tmp_path)).collect()
    assert rows and len({(r.request_id, r.title) for r in rows}) == len(rows)
    listed = {e.entry_id: e for e in collection.listing(spark, sf001).collect()}
    for r in rows:
        e = listed[r.id]  # phrases are looked up before the text is cleaned
        text = "\n".join([e.title or "", e.summary or "", ", ".join(a.name for a in e.authors or [] if a.name)]).lower()
        assert r.search_keyword.lower() in text


def browse_rows(spark):
    corpus = spark.createDataFrame(
        [(f"id{i:04d}", f"paper {i}", "text", None, i % 3, "name", "cs.AI") for i in range(2500)],
        "id string, title string, summary string, authors string, cluster int, cluster_name string, primary_category string")
    asked = [(i, None, None, None, None, None, i, 7) for i in range(1, 200)] + [
        (1000, "paper", "", None, None, None, 24, 100), (1001, "[", None, None, None, None, 1, 1),
        (1002, "c++", None, None, None, None, None, None), (1003, None, None, 1, None, None, 0, 5),
        (1004, None, None, None, None, None, 1, -1), (1005, None, None, None, None, None, 99, 1000),
        *[(2000 + i, f"paper {i}$", None, None, None, None, None, None) for i in range(600)]]
    return corpus, spark.createDataFrame(
        asked, "browse_id long, search string, term string, cluster int, cluster_name string, category string, "
               "page int, per_page int")


def test_exported_profiles_count_longer_words_and_guess_the_outliers(spark):
    rows = spark.createDataFrame(
        [(f"i{n}", f"t{n}", "cs.AI", 0, "deep deep nets the", "A") for n in range(9)] + [("x", "x", None, 4, "odd", "B")],
        "id string, title string, primary_category string, cluster int, combined_text string, cluster_name string")
    first, last = sorted(profiles.exported_profiles(rows).collect(), key=lambda r: r.cluster)
    assert [tuple(w) for w in first.top_words] == [("deep", 18), ("nets", 9)] and not first.maybe_outliers
    assert last.top_words == [] and last.cluster_name == "B" and last.maybe_outliers


def test_labels_of_new_papers_do_not_depend_on_the_others(spark, sf001, tmp_path):
    all_rows = {r.paper_id: r for r in clustering.label_new_papers(spark, sf001, str(tmp_path)).collect()}
    assert all(0 <= r.cluster < 5 for r in all_rows.values())
    some = feed.latest_entries(collection.read_table(spark, sf001, "feed_arrivals").where(
        F.col("entry_id").rlike(feed.VERSION_SUFFIX))).orderBy("paper_id").limit(3)
    words = clustering.stop_words(spark, sf001)
    for r in clustering.label_papers(some, words, str(tmp_path)).collect():
        assert (r.cluster, r.sq_distance) == (all_rows[r.paper_id].cluster, all_rows[r.paper_id].sq_distance)


def test_first_pick_of_a_title_decides_before_texts_join(spark):
    """Made-up entries whose titles are equal once cleaned: an invalid first pick removes the title."""
    long = "word " * 40
    entries = spark.createDataFrame(
        [("a", "av1", "<b>One</b>", long), ("b", "bv1", " One ", long), ("c", "cv1", "Two", "short"), ("d", "dv1", "Two", long)],
        "paper_id string, entry_id string, title string, summary string",
    ).selectExpr("*", "null :: array<struct<name: string>> as authors", "now() as published", "now() as updated", "array('x') as categories",
                 "'x' as primary_category", "'' as pdf_url", "'' as doi")
    picks = spark.createDataFrame(
        [(1, 2, 1, "a"), (1, 1, 2, "b"), (1, 1, 1, "c"), (1, 1, 3, "d"), (2, 1, 1, "a"), (2, 1, 2, "d")],
        "request_id long, position int, rank int, paper_id string")
    for prepare in (collection.prepared_picks, collection.shared_picks):
        got = {(r.request_id, r.id, r.title) for r in prepare(picks, entries).collect()}
        assert got == {(1, "bv1", "One"), (2, "av1", "One"), (2, "dv1", "Two")}


def test_a_text_is_sent_once_to_requests_of_one_group(spark, monkeypatch):
    """Made-up links: requests 1 to 5 want the same 60 papers, which are spread over several partitions; request 6 wants one."""
    monkeypatch.setattr(collection, "FILE_ROWS", 20)
    records = spark.range(60).selectExpr("cast(id as string) as _paper", *[f"'x' as {c}" for c in feed.FLAT_COLUMNS])
    links = spark.range(300).selectExpr("id div 60 + 1 as request_id", "cast(id % 60 as string) as paper_id").union(
        spark.createDataFrame([(6, "7")], "request_id long, paper_id string"))
    dealt = collection.dealt_to_requests(links, records.withColumn("id", F.col("_paper")))
    rows = dealt.withColumn("part", F.spark_partition_id()).collect()
    assert Counter((r.request_id, r.id) for r in rows) == Counter((r.request_id, r.paper_id) for r in links.collect())
    assert len({(r.id, r.part) for r in rows if r.request_id < 6}) == 60
    assert 1 < len({r.part for r in rows if r.request_id == 1}) <= 4
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("RepartitionByExpression")


def test_every_group_of_requests_has_a_partition_of_its_own(spark, monkeypatch):
    """Made-up links: 80 requests for 10 papers each, of which a partition should hold about 40 rows."""
    monkeypatch.setattr(collection, "TASK_ROWS", 40)
    records = spark.range(10).selectExpr("cast(id as string) as _paper", *[f"'x' as {c}" for c in feed.FLAT_COLUMNS])
    links = spark.range(800).selectExpr("id div 10 as request_id", "cast(id % 10 as string) as paper_id")
    rows = collection.dealt_to_requests(links, records).select(
        "request_id", F.pmod(F.xxhash64("request_id"), F.lit(20)).alias("group"), F.spark_partition_id().alias("part")).collect()
    assert Counter(r.request_id for r in rows) == dict.fromkeys(range(80), 10)
    assert len({r.part for r in rows}) == len({r.group for r in rows}) == len({(r.group, r.part) for r in rows})
