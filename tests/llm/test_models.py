"""Accuracy of the learned models on documents that they did not learn from."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quillmap.llm.languages import identify_languages
from quillmap.llm.quality_model import SLOTS, index_vectors, neighbour_sums, pooled, score_quality, token_slots
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return tuple(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))


def test_languages_of_unseen_texts(tables, documents):
    table = tables[0]
    found = identify_languages(table, table.where("doc_id % 4 != 1")).join(table.select("doc_id", "lang"), "doc_id")
    right = [r.lang == r.lang_pred for r in found.where("doc_id % 4 = 1").collect()]
    assert sum(right) >= 0.98 * len(right)
    odd = {r.doc_id: r for r in identify_languages(documents([*ODD_TEXTS, "1 2 3!", "½ ² ⅷ ① 3"]), table).collect()}
    assert [i for i, r in odd.items() if r.lang_pred == "und"] == [0, 1, 2, len(ODD_TEXTS), len(ODD_TEXTS) + 1]
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in identify_languages(documents(ODD_TEXTS), table.limit(0)).collect()} == {"und"}


def test_quality_of_unseen_texts(tables, documents):
    table, labels = tables
    scores = score_quality(table, labels.where("doc_id % 5 != 0")).join(labels, "doc_id").where("doc_id % 5 = 0")
    right = [(r.score >= 0.3) == bool(r.quality) for r in scores.collect()]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 for r in score_quality(documents(ODD_TEXTS), labels).collect())
    assert {r.score for r in score_quality(documents(ODD_TEXTS), labels.where("quality = 1")).collect()} == {0.5}
    assert score_quality(documents([]), labels).count() == 0


def test_a_long_text_takes_bounded_memory():
    slots, index = np.arange(400_000) % 1000, index_vectors()
    tracemalloc.start()
    try:
        sums = neighbour_sums(slots, np.array([0, len(slots)]), index)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
    assert np.array_equal(sums[500], 400 * index[[498, 499, 501, 502]].sum(axis=0))


def test_many_texts_take_bounded_memory():
    texts, index = pa.array(["one two three", None, "", *["four five, five"] * 297]), index_vectors()
    pooled(texts[:1], index)
    tracemalloc.start()
    try:
        means = pooled(texts, index)
        assert tracemalloc.get_traced_memory()[1] < 16e6
    finally:
        tracemalloc.stop()
    assert 300 * SLOTS * 4 > 16e6
    assert not means[1:3].any()
    assert np.allclose(means[[0, 299]], [index[token_slots(texts[i: i + 1])[0]].mean(axis=0) for i in (0, 299)])
