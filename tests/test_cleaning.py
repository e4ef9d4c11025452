"""Cleaning, de-duplication, validation and rejection on small made-up rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from quillmap.functions.text import clean
from quillmap.operators import cleaning
from tests.helpers import long_text, records


def cleaned(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(clean("x")).collect()]


def test_clean_edge_cases(spark):
    got = cleaned(spark, [None, "a<br>b", "a < b and c > d", "&amp;", "  pad  ", "<>>"])
    assert got == ["", "ab", "a d", "&amp;", "pad", "<>>"]


def test_clean_folds_unicode_white_space(spark):
    seps = [" ", "\u000b", "\u001c", " ", "\u0085", "\t\n "]
    got = cleaned(spark, [f"a{s}b" for s in seps])
    assert got == ["a b"] * len(seps)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab <>\t  \u0085x", max_size=20), min_size=1, max_size=8))
def test_clean_is_idempotent(spark, values):
    once = cleaned(spark, values)
    assert cleaned(spark, once) == once
    for v in once:
        assert "  " not in v and v == v.strip(" ")


def test_dedup_is_case_sensitive_and_keeps_first(spark):
    df = records(spark, [
        {"id": "3", "title": "Graph", "summary": long_text(120)},
        {"id": "1", "title": "graph", "summary": long_text(120)},
        {"id": "2", "title": "Graph", "summary": long_text(120)},
    ])
    out = sorted((r.id, r.title) for r in cleaning.dedup_titles(df).collect())
    assert out == [("1", "graph"), ("2", "Graph")]


def test_filter_valid_boundary(spark):
    df = records(spark, [
        {"id": "a", "title": "t1", "summary": long_text(99)},
        {"id": "b", "title": "t2", "summary": long_text(100)},
        {"id": "c", "title": "  ", "summary": long_text(150)},
        {"id": "d", "title": "NA", "summary": long_text(150)},
    ])
    assert sorted(r.id for r in cleaning.filter_valid(df).collect()) == ["b", "d"]


def test_invalid_first_copy_removes_title_and_rejections_add_up(spark):
    df = records(spark, [
        {"id": "1", "title": "Same", "summary": "short"},
        {"id": "2", "title": "Same", "summary": long_text(200)},
        {"id": "3", "title": "Kept", "summary": long_text(200)},
        {"id": "3", "title": "Kept", "summary": long_text(200)},
        {"id": "4", "title": None, "summary": long_text(200)},
        {"id": "5", "title": "NoSummary", "summary": "  "},
    ])
    kept = cleaning.prepare_corpus(df).collect()
    assert [r.title for r in kept] == ["Kept"]
    rejected = sorted((r.id, r.reason) for r in cleaning.rejected_records(df).collect())
    assert rejected == [
        ("1", "short summary"), ("2", "duplicate title"), ("3", "duplicate title"),
        ("4", "missing title"), ("5", "missing summary"),
    ]
    assert len(kept) + len(rejected) == df.count()


def test_prepare_corpus_plan_has_partial_top1_before_shuffle(spark):
    df = records(spark, [{"id": "1", "title": "x", "summary": long_text(120)}])
    plan = cleaning.prepare_corpus(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
