"""Topic trends, renamed results and the untested parts of browsing, on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from quillmap.operators import naming, stats
from quillmap.sources import papers
from quillmap.sources.schemas import RESULTS


def rows(spark, items):
    names = RESULTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in items], RESULTS)


def day(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_trends_fill_gaps_and_compare_with_the_year_before(spark):
    df = rows(spark, [
        {"cluster": 0, "cluster_name": "A", "published": day("2024-01-31T23:59:59")},
        {"cluster": 1, "cluster_name": "A", "published": day("2024-01-01")},
        {"cluster": 2, "cluster_name": "B", "published": day("2024-01-15")},
        {"cluster": 2, "cluster_name": "B", "published": day("2025-02-01")},
        {"cluster": 2, "cluster_name": "B", "published": day("2025-02-28T23:00:00")},
        {"cluster": 2, "cluster_name": "B"},
    ])
    got = {(r.cluster_name, r.month.isoformat()): (r.papers, r.share, r.change) for r in stats.topic_trends(df).collect()}
    assert len(got) == 2 * 14
    assert got["A", "2024-01-01"] == (2, 200 / 3, None) and got["B", "2024-01-01"] == (1, 100 / 3, None)
    assert got["A", "2024-12-01"] == (0, None, None) and got["A", "2025-01-01"] == (0, None, -2)
    assert got["B", "2025-02-01"] == (2, 100.0, 2)
    assert stats.topic_trends(df.limit(0)).count() == 0


def test_names_reach_every_row(spark):
    df = spark.createDataFrame([(0, "a"), (1, "b"), (None, "c")], "cluster int, id string")
    names = spark.createDataFrame([(0, "Same", "T", "K")], "cluster int, cluster_name string, cluster_theme string, cluster_keywords string")
    got = {r.id: (r.cluster_name, r.cluster_theme, r.cluster_keywords) for r in naming.attach_names(df, names).collect()}
    assert got["a"] == ("Same", "T", "K") and got["b"] == ("Cluster 1", "", "")
