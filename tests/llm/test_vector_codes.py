"""Vector codes against plain Lloyd rounds over all parts and entries."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from quillmap.llm.vector_codes import compress, label_errors

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def plain_codes(vectors: dict[int, list[float]], positions: int, size: int, rounds: int):
    ids = sorted(vectors)
    points = np.floor(np.array([np.float32(vectors[i]) for i in ids], dtype=np.float64) * 256).astype(np.int64).reshape(len(ids), positions, -1)
    books = points[:size].copy()
    for step in range(rounds + 1):
        apart = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=1)
        if step < rounds:
            for p in range(positions):
                for e in range(len(books)):
                    members = points[code[:, p] == e, p]
                    if len(members):
                        books[e, p] = members.sum(axis=0) // len(members)
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).reshape(-1).tolist())).encode()).hexdigest()
    return {i: (bytes(code[n].tolist()).hex(), int(apart[n].min(axis=0).sum())) for n, i in enumerate(ids)}, digest


@pytest.mark.parametrize(("rows", "size", "spread"), [(5000, 64, 0.15), (700, 20, 0.01), (9, 64, 1.0)])
def test_equals_plain_rounds(spark, rows, size, spread):
    rng = np.random.default_rng(rows)
    vectors = rng.normal(0, spread, (rows, 32)).astype(np.float32)
    vectors[rng.random(rows) < 0.3] = vectors[0]
    table = {int(i) * 3: v.tolist() for i, v in enumerate(vectors)}
    labels = {i: None if i % 4 == 0 else i % 3 for i in table}
    frame = spark.createDataFrame([(i, labels[i], v, "other") for i, v in table.items()], SCHEMA).repartition(3)
    want, digest = plain_codes(table, 8, size, 2)
    got = label_errors(compress(frame, positions=8, size=size)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want and len(got) == rows
    assert {r["codebooks_sha256"] for r in got} == {digest}
    sums = Counter()
    for i, (_, error) in want.items():
        sums[labels[i]] += error
    assert all(r["label_error"] == sums[r["label"]] for r in got)


def test_unusable_vectors_are_left_out(spark):
    good = [0.5, -0.25]
    rows = [(1, 1, good), (2, 1, None), (3, None, [0.5, None]), (4, 2, [float("nan"), 1.0]), (5, 2, [1.0, float("-inf")]),
            (6, 2, []), (7, 2, [1.0]), (None, None, [0.5, 0.0]), (1, 1, good)]
    frame = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = compress(frame, positions=2).collect()
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in got) == [(0, "0000", 0), (1, "0001", 0), (1, "0001", 0)]
    assert compress(frame.limit(0)).count() == 0 and compress(frame.where("embedding is null")).count() == 0
