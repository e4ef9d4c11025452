"""File round trips and the restartable feed ingest, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quillmap.operators.feed import latest_entries
from quillmap.sources import papers
from quillmap.sources.schemas import FEED_ENTRIES
from quillmap.streaming import feed_stream
from tests.helpers import T0, records

# Made-up values chosen to stress CSV quoting, not real records.
AWKWARD = ['a, b', 'say "hi"', "line1\nline2", "back\\slash", "NA", "", None, "naïve Erdős α", "  padded  "]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_records_round_trip_exactly(spark, fmt):
    rows = [{"id": f"i{n}", "title": v, "summary": v, "authors": v, "published": T0, "updated": T0,
             "collection_id": n} for n, v in enumerate(AWKWARD)]
    df = records(spark, rows)
    out = tempfile.mkdtemp(prefix="rt-")
    back = papers.write_papers(df, os.path.join(out, "papers"), fmt)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_read_papers_keeps_present_columns_and_rejects_empty(spark):
    out = tempfile.mkdtemp(prefix="rp-")
    df = records(spark, [{"id": "1", "title": "t", "summary": "s", "published": T0}]).select("id", "title", "summary")
    df.write.parquet(os.path.join(out, "some"))
    assert papers.read_papers(spark, os.path.join(out, "some")).columns == ["id", "title", "summary"]
    df.limit(0).write.parquet(os.path.join(out, "none"))
    with pytest.raises(ValueError):
        papers.read_papers(spark, os.path.join(out, "none"))
    with pytest.raises(Exception):
        papers.read_papers(spark, os.path.join(out, "missing"))


def entry(paper, version, fetched_hours, title="t", entry_id=None):
    at = dt.datetime(2025, 11, 1) + dt.timedelta(hours=fetched_hours)
    return (entry_id if entry_id is not None else f"https://x.org/abs/{paper}v{version}", 1, at, "cs.LG", title,
            "s", [("A", None)], at, at, ["cs.LG"], "cs.LG", None, None)


def land(spark, folder, rows):
    """Append one landed file to the source folder."""
    spark.createDataFrame(rows, FEED_ENTRIES).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_is_newest_per_paper_across_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    src, table, quarantine, ckpt = (os.path.join(base, d) for d in ("src", "table", "quarantine", "ckpt"))
    first = [entry("p1", 2, 1), entry("p2", 1, 2), entry("p2", 1, 2), entry("p3", 1, 3, entry_id="https://x.org/abs/p3")]
    land(spark, src, first)
    feed_stream.ingest(spark, src, table, quarantine, ckpt)
    late = [entry("p1", 1, 9, title="older version arriving late"), entry("p2", 3, 4), entry("p4", 1, 5)]
    land(spark, src, late)
    feed_stream.ingest(spark, src, table, quarantine, ckpt)
    feed_stream.ingest(spark, src, table, quarantine, ckpt)
    got = sorted((r.paper_id, r.version) for r in feed_stream.read_table(spark, table).collect())
    all_rows = spark.createDataFrame(first + late, FEED_ENTRIES).where(F.col("entry_id").rlike("v[0-9]+$"))
    want = sorted((r.paper_id, r.version) for r in latest_entries(all_rows).collect())
    assert got == want == [("https://x.org/abs/p1", 2), ("https://x.org/abs/p2", 3), ("https://x.org/abs/p4", 1)]
    assert [r.entry_id for r in feed_stream.read_quarantine(spark, quarantine).collect()] == ["https://x.org/abs/p3"]


def test_compacted_table_stores_each_paper_once_and_ingest_goes_on(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src, table, quarantine, ckpt = (os.path.join(base, d) for d in ("src", "table", "quarantine", "ckpt"))

    def stored():
        return sorted((r.paper_id[-2:], r.version) for r in feed_stream.read_stored(spark, table).collect())

    land(spark, src, [entry("p1", 2, 1), entry("p2", 1, 2)])
    feed_stream.ingest(spark, src, table, quarantine, ckpt)
    land(spark, src, [entry("p1", 3, 3), entry("p3", 1, 4)])
    feed_stream.ingest(spark, src, table, quarantine, ckpt)
    assert stored() == [("p1", 2), ("p1", 3), ("p2", 1), ("p3", 1)]
    for _ in range(2):
        feed_stream.compact(spark, table)
        assert stored() == [("p1", 3), ("p2", 1), ("p3", 1)]
    land(spark, src, [entry("p1", 1, 9), entry("p2", 2, 9)])
    got = feed_stream.ingest(spark, src, table, quarantine, ckpt)
    assert sorted((r.paper_id[-2:], r.version) for r in got.collect()) == [("p1", 3), ("p2", 2), ("p3", 1)]
    feed_stream.compact(spark, table)
    assert stored() == [("p1", 3), ("p2", 2), ("p3", 1)]


def test_single_file_source_and_rejection_reasons(spark):
    base = tempfile.mkdtemp(prefix="single-")
    ids = [None, "", "x/p1v1", "x/p1V1", "x/p1v1 ", "x/p1v1\n", "x/p1v", "x/p1v\u0661"]  # made up, mostly malformed
    rows = [entry("p", 1, n)[1:] for n in range(len(ids))]
    spark.createDataFrame([(i, *r) for i, r in zip(ids, rows)], FEED_ENTRIES).coalesce(1).write.parquet(f"{base}/all")
    name = next(f for f in os.listdir(f"{base}/all") if f.endswith(".parquet"))
    table = feed_stream.ingest(spark, f"{base}/all/{name}", f"{base}/t", f"{base}/q", f"{base}/c")
    assert [r.entry_id for r in table.collect()] == ["x/p1v1"]
    aside = {r.entry_id: r.reason for r in feed_stream.read_quarantine(spark, f"{base}/q").collect()}
    assert aside == {i: "missing entry id" if i is None else "unversioned entry id" for i in ids if i != "x/p1v1"}


def test_a_second_write_replaces_the_first(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="again-"), "papers")
    for n in (1, 2):
        back = papers.write_papers(records(spark, [{"id": str(n), "title": "t", "published": T0}]), out, mode="overwrite")
        assert [r.id for r in back.collect()] == [str(n)]
    with pytest.raises(ValueError):
        papers.write_papers(back, out, mode="overwrite")
