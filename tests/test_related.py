"""Related papers against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from quillmap.plans import features

SCHEMA = "title string, indices array<int>, values array<double>"


def unit(weights: dict[int, float]) -> tuple[list[int], list[float]]:
    norm = sum(w * w for w in weights.values()) ** 0.5
    return sorted(weights), [weights[b] / norm for b in sorted(weights)]


def best_of_all(rows: list[tuple], buckets: int, n: int = 5) -> dict[str, list[tuple[float, str]]]:
    dense = np.zeros((len(rows), buckets))
    for i, (_, b, w) in enumerate(rows):
        dense[i, b or []] = w or []
    near = np.round(dense @ dense.T, 9)
    return {
        rows[i][0]: sorted((-near[i, j], rows[j][0]) for j in range(len(rows)) if j != i and near[i, j] > 0)[:n]
        for i in range(len(rows)) if rows[i][2]}


def found(df) -> dict[str, list[tuple[float, str]]]:
    got: dict[str, list[tuple[float, str]]] = {}
    for r in sorted(df.collect(), key=lambda r: (r.title, r.rank)):
        mine = got.setdefault(r.title, [])
        mine.append((-r.similarity, r.related_title))
        assert r.rank == len(mine)
    return got


def test_corpus(spark, sf001):
    f = features.features(spark, sf001, normalize=True)
    rows = [tuple(r) for r in f.rows.select("title", "indices", "values").collect()]
    want, got = best_of_all(rows, f.num_features), found(features.related_papers(spark, sf001))
    assert got.keys() == want.keys()
    for title, related in want.items():
        assert [s for s, _ in got[title]] == pytest.approx([s for s, _ in related], abs=2e-9)
