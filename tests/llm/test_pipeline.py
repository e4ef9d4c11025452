"""The corpus pipeline, stage by stage, on a small table with nulls and repeated rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import corpus_pipeline
from quillmap.llm import jobs
from quillmap.llm.benchmark_leaks import find_leaks
from quillmap.llm.near_duplicates import near_duplicates
from quillmap.sources.storage import stored
from quillmap.sources.tables import read_table


def test_every_stage_acts_on_what_the_one_before_it_kept(spark, odd):
    before = docs = read_table(spark, odd, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, before, odd), "stage")
        assert docs.columns == before.columns
        rows = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert not rows - Counter(r.doc_id for r in before.select("doc_id").collect())
        kept[name], before = docs, docs
    assert kept["repeated passages"].count() == kept["near duplicates"].count() > 0
    assert near_duplicates(kept["near duplicates"]).where("not kept").count() == 0
    assert find_leaks(docs, read_table(spark, odd, "benchmark")).count() == 0

    sequences, pieces = defaultdict(list), corpus_pipeline.STAGES[-1][1](spark, docs, odd).collect()
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_held_out_documents_and_limits(spark, odd):
    quality = jobs.document_quality(spark, odd).collect()
    assert {r.held_out for r in quality} == {True, False}
    for r in quality:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3)
    for r in jobs.document_languages(spark, odd).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
    tokens = jobs.document_tokens(spark, odd).collect()
    assert all(r.over_limit == (r.n_tokens > 1024) for r in tokens)
