"""Selection, ranking and browsing against brute-force Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from quillmap.operators import ranking, selection

BASE = dt.datetime(2024, 1, 1)


def listing(spark, n=3000):
    rows = []
    for i in range(n):
        cats = ["cs.LG"] if i % 10 else ["cs.LG", "math.ST"]
        if i % 7 == 0:
            cats = ["math.ST", "cs.LG"]
        primary = "cs.LG" if i % 5 else ("q-bio.NC" if i % 2 else "math.ST")
        published = BASE + dt.timedelta(hours=(i * 37) % 500)
        rows.append((f"p{i:05d}", f"p{i:05d}v1", f"title {i}", "s", published, cats, primary))
    return spark.createDataFrame(
        rows, "paper_id string, entry_id string, title string, summary string, published timestamp, "
              "categories array<string>, primary_category string")


def requests(spark):
    rows = [(1, "category", ["cs.LG", "math.ST", "cs.LG"], 12), (2, "category", ["math.ST"], 5000),
            (3, "primary", ["cs.LG"], 1000), (4, "category", ["nope"], 50)]
    return spark.createDataFrame(rows, "request_id long, mode string, categories array<string>, max_results int") \
        .withColumn("valid", F.lit(True))


def brute(list_rows, reqs, allowed, mode):
    out = []
    for r in reqs:
        if r.mode != mode:
            continue
        n = len(r.categories)
        q = max(10, r.max_results // n)
        window = 2 * q if mode == "category" else min(3 * q, 500)
        for pos, code in enumerate(r.categories, start=1):
            listed = sorted((x for x in list_rows if code in x.categories),
                            key=lambda x: (-x.published.timestamp(), x.paper_id))[:window]
            kept = [x for x in listed if x.primary_category in allowed][:q]
            out += [(r.request_id, pos, code, rank, x.paper_id) for rank, x in enumerate(kept, start=1)]
    return sorted(out)


def test_selection_matches_brute_force_including_deep_windows(spark):
    lst, reqs = listing(spark), requests(spark)
    allowed = spark.createDataFrame([("cs.LG",), ("math.ST",)], "code string")
    lrows, rrows = lst.collect(), reqs.collect()
    for mode, fn in (("category", selection.select_by_category), ("primary", selection.select_by_primary_category)):
        got = sorted((r.request_id, r.position, r.category, r.rank, r.paper_id)
                     for r in fn(lst, reqs, allowed).collect())
        assert got == brute(lrows, rrows, {"cs.LG", "math.ST"}, mode)


def test_quota_examples():
    assert max(10, 12 // 3) == 10
    assert min(3 * max(10, 1000 // 1), 500) == 500


def test_keyword_selection_matches_brute_force(spark):
    rows = [("p1", BASE, "Graph graph GRAPH", "a graphgraph", [("Ann Graph", None)]),
            ("p2", BASE + dt.timedelta(days=1), "naïve NAÏVE", None, None),
            ("p3", BASE, "nothing", "aaaa", [(None, "x")]),
            ("p4", BASE + dt.timedelta(days=2), "graph", "", [])]
    lst = spark.createDataFrame(rows, "paper_id string, published timestamp, title string, summary string, "
                                      "authors array<struct<name:string,affiliation:string>>")
    reqs = spark.createDataFrame(
        [(9, "keywords", ["graph", "naïve", "aa"], 7)],
        "request_id long, mode string, keywords array<string>, max_results int",
    ).withColumn("valid", F.lit(True))
    got = sorted(tuple(r) for r in selection.select_by_keywords(lst, reqs).collect())
    assert got == [
        (9, 1, "graph", 1, "p1", 6), (9, 1, "graph", 2, "p4", 1),
        (9, 2, "naïve", 1, "p2", 2),
        (9, 3, "aa", 1, "p3", 2),
    ]


def test_sort_based_ranks_equal_window_ranks_on_skewed_groups(spark):
    rows = [("hot" if i % 3 else f"g{i % 11}", i, (i * 7919) % 1000) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = ranking.rank_within_groups(df, ["g"], order, rank_col="r", limit=F.lit(1500), limit_max=1500)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("r <= 1500")
    assert sorted(map(tuple, got.select("g", "id", "r").collect())) == \
        sorted(map(tuple, want.select("g", "id", "r").collect()))


def corpus(spark):
    rows = []
    for i in range(250):
        title = ["Graph methods", "ABC study", "Recurrent nets", "Convolutional nets", "plain"][i % 5]
        rows.append((f"id{i:04d}", f"{title} {i}", "summary naïve" if i % 4 == 0 else "summary",
                     "A, B" if i % 3 else None, i % 3, ["x", "y"][i % 2], ["cs.LG", "cs.AI"][i % 2]))
    return spark.createDataFrame(rows, "id string, title string, summary string, authors string, cluster int, "
                                       "cluster_name string, primary_category string")
